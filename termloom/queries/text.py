"""Queries that parse raw text into lines, records and tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import tokens_after, sum_if
from termloom.functions.tokens import index_terms, initial_letter, terms, words
from termloom.operators.counts import terms_in_context, normalize_watch_list
from termloom.plans.joins import lookup_join
from termloom.plans.sized import scratch_path, repartition_small_input
from termloom.queries import sql
from termloom.sources import files
from termloom.sources.tables import (
    CORPUS_FILES,
    CORPUS_LINES,
    DOC_LINES,
    DOC_RECORDS,
    DOCUMENTS,
    WATCH_TERMS,
)
from termloom.sources.text import BAD_ID, BLANK, RECORD, classify_lines, to_lines

LINE_KEY = ["file_id", "byte_offset"]
TOKENIZERS = {"word": words, "term": terms, "document": index_terms}


def split_text_into_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split each text in ``documents`` into numbered lines, as if it were read from a file."""
    documents = spark.read.schema(DOCUMENTS).parquet(f"{table_dir}/documents.parquet")
    return to_lines(documents.select("doc_id", "text"))


SPLIT_TEXT_INTO_LINES_SQL = r"""
SELECT doc_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM documents WHERE text <> ''
)
"""


def parse_document_lines(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid ``doc_lines`` records to ``<output>/records`` and lines with invalid ids to ``<output>/quarantine``.

    Returns the written records: ``[line_id, doc_id, text]``.
    """
    output = output or scratch_path(spark, "documents")
    files.require_not_exists(spark, output)
    lines = spark.read.schema(DOC_LINES).parquet(f"{table_dir}/doc_lines.parquet")
    classified = classify_lines(lines)
    classified.where(F.col("status") == BAD_ID).select("line_id", "line").write.parquet(
        f"{output}/quarantine"
    )
    records = classified.where(F.col("status") == RECORD).select(
        "line_id", "doc_id", "text"
    )
    records.write.parquet(f"{output}/records")
    return spark.read.schema(records.schema).parquet(f"{output}/records")


PARSE_DOCUMENT_LINES_SQL = f"SELECT line_id, doc_id, text FROM {sql.PARSED_RECORDS}"


def document_line_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the lines that indexing would skip or merge, per export file in ``doc_lines``.

    ``id_only_records`` counts records with no text. ``shared_id_records`` counts records whose id is
    duplicated, either within the file or across files.
    """
    lines = spark.read.schema(DOC_LINES).parquet(f"{table_dir}/doc_lines.parquet")
    classified = classify_lines(lines)
    is_record = F.col("status") == RECORD
    per_file = classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == BLANK).alias("blank_lines"),
        F.count_if(F.col("status") == BAD_ID).alias("bad_id_lines"),
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_record & (F.col("text") == "")).alias("id_only_records"),
    )
    # Count the ids that occur once to avoid joining back to the records, where a placeholder id would cause skew.
    per_id = (
        classified.where(is_record)
        .groupBy("doc_id")
        .agg(F.count("*").alias("uses"), F.any_value("file_name").alias("file_name"))
    )
    unique_id_counts = per_id.groupBy("file_name").agg(
        sum_if(F.col("uses") == 1, "uses").alias("unshared")
    )
    return per_file.join(unique_id_counts, "file_name", "left").select(
        *per_file.columns,
        (F.col("n_records") - F.zeroifnull("unshared")).alias("shared_id_records"),
    )


DOCUMENT_LINE_AUDIT_SQL = f"""
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND doc_id IS NULL) AS bad_id_lines,
       count(doc_id) AS n_records,
       count(doc_id) FILTER (text = '') AS id_only_records,
       count(doc_id) FILTER (uses > 1) AS shared_id_records
FROM (SELECT *, count(*) OVER (PARTITION BY doc_id) AS uses FROM {sql.CLASSIFIED_LINES})
GROUP BY file_name
"""


def word_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """List every word of the corpus with its 0-based position on its line and its initial letter, if any."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    tokens = lines.select(*LINE_KEY, F.posexplode(words("line")).alias("pos", "word"))
    return tokens.withColumn("letter", initial_letter("word"))


WORD_TOKENS_SQL = f"SELECT file_id, byte_offset, pos, word, {sql.initial_letter('word')} AS letter FROM {sql.WORDS}"


def term_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """List every co-occurrence term of the corpus with its 0-based position on its line."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return lines.select(*LINE_KEY, F.posexplode(terms("line")).alias("pos", "term"))


TERM_TOKENS_SQL = f"SELECT file_id, byte_offset, pos, term FROM {sql.TERMS}"


def document_term_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """List every index term of ``doc_records`` with its 0-based position in its record."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    return docs.select("doc_id", F.posexplode(index_terms("text")).alias("pos", "term"))


DOCUMENT_TERM_TOKENS_SQL = f"SELECT doc_id, pos, term FROM {sql.INDEX_TERMS}"


def record_distinct_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the distinct index terms of each record. Document frequency is the count of these rows per term."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    return docs.select(
        "doc_id", F.explode(F.array_distinct(index_terms("text"))).alias("term")
    )


RECORD_DISTINCT_TERMS_SQL = (
    f"SELECT doc_id, term FROM {sql.INDEX_TERMS} GROUP BY row_id, doc_id, term"
)


def tokenizer_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the output of the three tokenizers: ``[tokenizer, n_tokens, vocabulary, singletons, only_here]``.

    ``singletons`` counts tokens that occur once; ``only_here`` counts distinct tokens no other tokenizer produces.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    token_arrays = F.array(*(tokenize("line") for tokenize in TOKENIZERS.values()))
    tokens = lines.select(F.posexplode(token_arrays).alias("which", "tokens")).select(
        "which", F.explode("tokens").alias("token")
    )
    counts = tokens.groupBy("token").agg(
        F.count("*").alias("anywhere"),
        *(
            F.count_if(F.col("which") == i).alias(name)
            for i, name in enumerate(TOKENIZERS)
        ),
    )

    def summarize_tokenizer(name: str) -> Column:
        count = F.col(name)
        return F.struct(
            F.lit(name).alias("tokenizer"),
            F.zeroifnull(F.sum(count)).alias("n_tokens"),
            F.count_if(count > 0).alias("vocabulary"),
            F.count_if(count == 1).alias("singletons"),
            F.count_if(count == F.col("anywhere")).alias("only_here"),
        )

    return counts.agg(
        F.array(*map(summarize_tokenizer, TOKENIZERS)).alias("rows")
    ).select(F.inline("rows"))


TOKENIZER_COMPARISON_SQL = f"""
WITH tokens AS (
    SELECT 'word' AS tokenizer, unnest({sql.words("line")}) AS token FROM corpus_lines
    UNION ALL SELECT 'term', unnest({sql.terms("line")}) FROM corpus_lines
    UNION ALL SELECT 'document', unnest({sql.index_terms("line")}) FROM corpus_lines
), counts AS (
    SELECT tokenizer, count(*) AS cnt, count(*) OVER (PARTITION BY token) AS tokenizers
    FROM tokens GROUP BY tokenizer, token
)
SELECT tokenizer, coalesce(sum(cnt), 0)::BIGINT AS n_tokens, count(cnt) AS vocabulary,
       count(*) FILTER (cnt = 1) AS singletons, count(*) FILTER (tokenizers = 1) AS only_here
FROM (SELECT unnest(['word', 'term', 'document']) AS tokenizer) LEFT JOIN counts USING (tokenizer)
GROUP BY tokenizer
"""


def file_text_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the co-occurrence workload of each file, including uncatalogued files and files with no lines.

    Rows with the same `LINE_KEY` are duplicates of one line.
    Returns ``[file_id, file_name, n_lines, repeated_rows, empty_lines, n_tokens, n_terms, longest_line, n_pairs]``.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    catalogue = spark.read.schema(CORPUS_FILES).parquet(
        f"{table_dir}/corpus_files.parquet"
    )
    distinct_lines = lines.groupBy(
        "file_id", "byte_offset", F.size(terms("line")).cast("long").alias("n")
    ).agg(F.count("*").alias("copies"))
    n_tokens, n_copies = F.col("n"), F.col("copies")
    file_stats = distinct_lines.groupBy("file_id").agg(
        F.sum(n_copies).alias("n_lines"),
        F.sum(n_copies - 1).alias("repeated_rows"),
        sum_if(n_tokens == 0, n_copies).alias("empty_lines"),
        F.sum(n_copies * n_tokens).alias("n_tokens"),
        F.max(n_tokens).alias("longest_line"),
        F.sum(n_copies * F.shiftright(n_tokens * (n_tokens - 1), 1)).alias("n_pairs"),
    )
    vocabulary_sizes = (
        lines.select("file_id", F.explode(terms("line")).alias("term"))
        .groupBy("file_id")
        .agg(F.count_distinct("term").alias("n_terms"))
    )
    profile = file_stats.join(vocabulary_sizes, "file_id", "left").join(
        catalogue, "file_id", "full"
    )
    metric_cols = [
        "n_lines",
        "repeated_rows",
        "empty_lines",
        "n_tokens",
        "n_terms",
        "longest_line",
        "n_pairs",
    ]
    return profile.select(
        "file_id",
        "file_name",
        *(F.zeroifnull(name).alias(name) for name in metric_cols),
    )


FILE_TEXT_PROFILE_SQL = f"""
WITH lines AS (SELECT file_id, byte_offset, {sql.terms("line")} AS terms, len(terms) AS n FROM corpus_lines)
SELECT file_id, file_name,
       count(n) AS n_lines,
       count(n) - count(DISTINCT byte_offset) AS repeated_rows,
       count(*) FILTER (n = 0) AS empty_lines,
       coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(list_unique(flatten(list(terms))), 0)::BIGINT AS n_terms,
       coalesce(max(n), 0) AS longest_line,
       coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs
FROM lines FULL JOIN corpus_files USING (file_id)
GROUP BY file_id, file_name
"""


def watch_term_concordance(
    spark: SparkSession, table_dir: str, context: int = 5
) -> DataFrame:
    """Return every occurrence of a watch list term with up to `context` terms on each side."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    watch_list = spark.read.schema(WATCH_TERMS).parquet(
        f"{table_dir}/watch_terms.parquet"
    )
    pos = F.col("pos")
    n_before = F.least(pos, F.lit(context))
    left = F.slice("terms", pos - n_before + 1, n_before)
    right = tokens_after("terms", pos, context)
    spans = terms_in_context(lines, LINE_KEY).select(
        "term", *LINE_KEY, pos, left.alias("left"), right.alias("right")
    )
    return lookup_join(spans, normalize_watch_list(watch_list), "term").select(
        "term",
        *LINE_KEY,
        pos,
        F.array_join("left", " ").alias("left_context"),
        F.array_join("right", " ").alias("right_context"),
    )


WATCH_TERM_CONCORDANCE_SQL = f"""
SELECT * FROM (
    SELECT term, file_id, byte_offset, pos,
           coalesce(string_agg(term, ' ') OVER (on_line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS left_context,
           coalesce(string_agg(term, ' ') OVER (on_line ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS right_context
    FROM {sql.TERMS}
    WINDOW on_line AS (PARTITION BY row_id ORDER BY pos)
) SEMI JOIN {sql.WATCHED_TERMS} USING (term)
"""
