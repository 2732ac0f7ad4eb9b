"""Shared SQL fragments for the query definitions. Each public constant is a parenthesised subquery."""

from __future__ import annotations

from termloom.functions.tokens import (
    INDEX_TERM_DELIMITERS,
    TERM_DELIMITERS,
    WORD_DELIMITERS,
)

# Unicode cased letters, and the case-ignorable characters that the final-sigma rule skips.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x27.:\x{b7}\x{2018}\x{2019}"


def lower(token: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the dotted capital I and final-sigma rules."""
    final_sigma = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:$|[^{_CASED}{_CASE_IGNORABLE}]))"
    return rf"lower(replace(regexp_replace({token}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    return _tokens(text, WORD_DELIMITERS)


def terms(text: str) -> str:
    return f"list_transform({_tokens(text, TERM_DELIMITERS)}, lambda token: {lower('token')})"


def index_terms(text: str) -> str:
    return f"list_transform({_tokens(text, INDEX_TERM_DELIMITERS)}, lambda token: {lower('token')})"


def initial_letter(word: str) -> str:
    initial = f"left({lower(word)}, 1)"
    return rf"CASE WHEN regexp_matches({initial}, '\p{{L}}') AND unicode({initial}) < 65536 THEN {initial} END"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_week(timestamp: str) -> str:
    return f"date_trunc('week', {utc_day(timestamp)})::DATE"


def explode_tokens(relation: str, tokens: str, alias: str) -> str:
    """Build a subquery with one row per token, adding the token as `alias`, its ``pos`` and the source ``row_id``."""
    return f"""(
        SELECT * EXCLUDE (tokens), unnest(tokens) AS {alias}, (generate_subscripts(tokens, 1) - 1)::INT AS pos
        FROM (SELECT *, row_number() OVER () AS row_id, {tokens} AS tokens FROM {relation})
    )"""


def weights(records: str) -> str:
    """Build a TF-IDF subquery over a relation with ``doc_id`` and ``text``: ``[term, doc_id, tf, df, weight]``."""
    return f"""(
        WITH tokens AS MATERIALIZED (SELECT row_id, doc_id, term FROM {explode_tokens(records, index_terms("text"), "term")})
        SELECT term, doc_id, tf, df, tf * log10((SELECT count(*) FROM {records}) / df) AS weight
        FROM (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY ALL)
        JOIN (SELECT term, count(DISTINCT row_id) AS df FROM tokens GROUP BY ALL) USING (term)
    )"""


def _tokens(text: str, delimiters: str) -> str:
    escaped = "".join(f"\\x{ord(char):02x}" for char in delimiters)
    return f"regexp_extract_all(coalesce({text}, ''), '[^{escaped}]+')"


WORDS = explode_tokens("corpus_lines", words("line"), "word")
TERMS = explode_tokens("corpus_lines", terms("line"), "term")
INDEX_TERMS = explode_tokens("doc_records", index_terms("text"), "term")
WEIGHTS = weights("doc_records")

PAIRS = f"""(
    WITH tokens AS MATERIALIZED (SELECT * EXCLUDE (line) FROM {TERMS})
    SELECT a.* EXCLUDE (term), a.term AS w1, b.term AS w2, b.pos - a.pos AS distance
    FROM tokens a JOIN tokens b ON a.row_id = b.row_id AND a.pos < b.pos
)"""

PAIR_STATS = f"""(
    SELECT w1, w2, cnt,
           cnt / sum(cnt) OVER (PARTITION BY w1) AS rel_freq,
           log2(cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY w1) * sum(cnt) OVER (PARTITION BY w2))) AS pmi
    FROM (SELECT w1, w2, count(*) AS cnt FROM {PAIRS} GROUP BY ALL)
)"""

WATCHED_TERMS = (
    f"(SELECT DISTINCT {lower('term')} AS term FROM watch_terms WHERE term IS NOT NULL)"
)

SEARCH_TERMS = f"(SELECT DISTINCT search_id, unnest({index_terms('search_text')}) AS term FROM saved_searches)"

CLASSIFIED_LINES = """(
    SELECT *,
           try_cast(regexp_extract(line, '^ *([+-]?[0-9]+)(?: |$)', 1) AS BIGINT) AS doc_id,
           regexp_replace(line, '^ *[^ ]+ *', '') AS text,
           regexp_full_match(coalesce(line, ''), ' *') AS is_blank
    FROM doc_lines
)"""

PARSED_RECORDS = f"(SELECT line_id, landed_at, doc_id, text FROM {CLASSIFIED_LINES} WHERE doc_id IS NOT NULL)"
