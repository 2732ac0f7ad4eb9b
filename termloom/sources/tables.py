"""Schemas that the named queries use to read each Parquet table, stored at ``<table_dir>/<name>.parquet``."""

CORPUS_LINES = "file_id bigint, byte_offset bigint, line string, written_at timestamp, landed_at timestamp"
CORPUS_FILES = "file_id bigint, file_name string, feed string"
RAW_FILES = "file_name string, file_bytes binary"
DOC_LINES = "line_id bigint, file_name string, line string, landed_at timestamp"
DOC_RECORDS = "doc_id bigint, text string"
DOC_CHANGES = "change_id bigint, doc_id bigint, change_kind string, text string, changed_at timestamp, landed_at timestamp"
DOC_TOPICS = "doc_id bigint, topic string"
DOCUMENTS = "doc_id bigint, text string, lang string"
CONVERSATIONS = "conv_id bigint, text string"
KEYED_COUNTS = "run_id bigint, count_key string, cnt bigint"
KEYED_STRIPES = (
    "run_id bigint, w1 string, stripe array<struct<w2: string, cnt: bigint>>"
)
SAVED_SEARCHES = "search_id bigint, search_text string"
WATCH_TERMS = "watch_id bigint, term string"

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "corpus_files": CORPUS_FILES,
    "raw_files": RAW_FILES,
    "doc_lines": DOC_LINES,
    "doc_records": DOC_RECORDS,
    "doc_changes": DOC_CHANGES,
    "doc_topics": DOC_TOPICS,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
    "keyed_counts": KEYED_COUNTS,
    "keyed_stripes": KEYED_STRIPES,
    "saved_searches": SAVED_SEARCHES,
    "watch_terms": WATCH_TERMS,
}
