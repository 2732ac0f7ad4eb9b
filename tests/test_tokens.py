"""Tests for the tokenizers and array expressions."""

from collections import Counter
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.functions import tokens
from termloom.functions.columns import exact_product, histogram, utc_day, utc_week
from termloom.operators.counts import letter_count, merge_counts, word_count
from termloom.queries.text import word_tokens
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import EDGE_CASE_LINES

TRICKY_CHARACTERS = (
    tokens.TERM_DELIMITERS + "\r\x00\x0b\x85\xa0\u2028\u0301%@^`aZ9ΣΑσİßǅ中\U00010400"
)


def tokenize_lines(lines_df):
    return collect_rows(
        lines_df.select(
            "line",
            tokens.words("line"),
            tokens.terms("line"),
            tokens.index_terms("line"),
        )
    )


def test_tokenizers_differ_in_delimiter_and_case_handling(lines_of):
    [(_, words, terms, index_terms)] = tokenize_lines(lines_of(["Don't re-use,\t50%"]))
    assert words == ("Don't", "re-use,", "50%")
    assert terms == ("don", "t", "re", "use", "50%")
    assert index_terms == ("don't", "re-use,\t50%")


def test_sigma_lowercases_to_final_form_at_token_end(lines_of):
    [(_, _, terms, index_terms)] = tokenize_lines(lines_of(["ΟΔΟΣ.Α"]))
    assert terms == ("οδος", "α")
    assert index_terms == ("οδοσ.α",)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=20), min_size=30, max_size=60))
def test_tokenizers_match_split_then_lowercase_reference(lines_of, texts):
    for line, *token_arrays in tokenize_lines(lines_of(texts + EDGE_CASE_LINES)):
        expected = [
            brute_force.words(line),
            brute_force.terms(line),
            brute_force.index_terms(line),
        ]
        assert list(map(list, token_arrays)) == expected


def test_word_count_preserves_case_and_punctuation(lines_of):
    counts_df = word_count(lines_of(["The cat the", "the cat, sat.", "", None]))
    assert_rows_equal(
        counts_df, [("The", 1), ("cat", 1), ("cat,", 1), ("sat.", 1), ("the", 2)]
    )


def test_letter_count_only_counts_words_starting_with_bmp_letter(lines_of):
    counts_df = letter_count(
        lines_of(["Apple ant 9lives (bee Éa éb İx \U00010400x 中文"])
    )
    assert_rows_equal(counts_df, [("a", 2), ("i", 1), ("é", 2), ("中", 1)])


def test_word_tokens_include_position_and_initial_letter(spark, corpus_of):
    expected = [
        (pos, word, brute_force.initial_letter(word))
        for line in EDGE_CASE_LINES
        for pos, word in enumerate(brute_force.words(line))
    ]
    assert_rows_equal(
        word_tokens(spark, corpus_of(EDGE_CASE_LINES)).select("pos", "word", "letter"),
        expected,
    )


def test_merge_counts_avoids_int32_overflow(frame):
    counts_df = frame(
        [("a", 2**31 - 1), ("a", 1), ("b", 2), ("c", None), (None, 1)],
        "key string, cnt int",
    )
    assert_rows_equal(merge_counts(counts_df, ["key"]), [("a", 2**31), ("b", 2)])


def test_exact_product_avoids_int64_overflow(spark):
    assert (
        spark.range(1)
        .select(exact_product(F.lit(10**15 + 1), F.lit(10**15 - 1)))
        .first()[0]
        == 10**30 - 1
    )


def test_histogram_returns_counts_sorted_by_term(lines_of):
    lines_df = lines_of(EDGE_CASE_LINES).withColumn("terms", tokens.terms("line"))
    for line, term_counts in collect_rows(
        lines_df.select("line", histogram("terms", "term", "cnt"))
    ):
        assert list(term_counts) == sorted(Counter(brute_force.terms(line)).items())


def test_day_and_week_truncation_uses_utc(frame):
    cases = [
        (
            datetime(2024, 3, 10, 23, 59, 59, 999_999, UTC),
            date(2024, 3, 10),
            date(2024, 3, 4),
        ),
        (datetime(2024, 3, 11, tzinfo=UTC), date(2024, 3, 11), date(2024, 3, 11)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
        (None, None, None),
    ]
    timestamps_df = frame([row[:1] for row in cases], "moment timestamp")
    assert_rows_equal(
        timestamps_df.select(utc_day("moment"), utc_week("moment")),
        [row[1:] for row in cases],
    )
