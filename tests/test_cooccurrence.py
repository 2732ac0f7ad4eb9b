"""Example-based and property-based tests for pairs, stripes and relative frequencies."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.operators import cooccurrence
from termloom.queries import pairs
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import EDGE_CASE_LINES, edge_case_lines, prose


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so that most lines take the long-line code path."""
    monkeypatch.setattr(cooccurrence, "LONG_LINE_BYTES", 6)
    monkeypatch.setattr(cooccurrence, "BLOCK_TERMS", 3)


def merge_occurrence_stripes(spark, tables_of, occurrences):
    """Run merge_stripes with the per-occurrence stripes as its input table."""
    stripes = collect_rows(occurrences.select("file_id", "w1", "stripe"))
    return pairs.merge_stripes(spark, tables_of(keyed_stripes=stripes))


def test_pairs_are_ordered_and_do_not_span_lines(lines_of):
    frequencies = cooccurrence.relative_frequency(
        lines_of(["The cat the", "the cat, sat."])
    )
    assert_rows_equal(
        frequencies,
        [
            ("cat", "sat", 1, 0.5),
            ("cat", "the", 1, 0.5),
            ("the", "cat", 2, 0.5),
            ("the", "sat", 1, 0.25),
            ("the", "the", 1, 0.25),
        ],
    )


def test_repeated_terms_pair_by_position(spark, lines_of, corpus_of, tables_of):
    lines = lines_of(["a b a b"])
    occurrences = pairs.occurrence_stripes(spark, corpus_of(["a b a b"]))
    assert_rows_equal(
        occurrences.select("pos", "w1", "stripe"),
        [
            (0, "a", (("a", 1), ("b", 2))),
            (1, "b", (("a", 1), ("b", 1))),
            (2, "a", (("b", 1),)),
            (3, "b", ()),
        ],
    )
    merged = merge_occurrence_stripes(spark, tables_of, occurrences)
    assert_rows_equal(
        merged, [("a", (("a", 1), ("b", 3))), ("b", (("a", 1), ("b", 1)))]
    )
    assert_rows_equal(cooccurrence.marginals(lines), [("a", 4), ("b", 2)])


def test_lines_with_fewer_than_two_terms_produce_no_pairs(lines_of):
    lines = lines_of(["", "   ", "...", "solo", None, "x y", "x y"])
    assert_rows_equal(cooccurrence.relative_frequency(lines), [("x", "y", 2, 1.0)])


def test_relative_frequency_is_correct_for_followers_that_sort_first(lines_of):
    frequencies = cooccurrence.relative_frequency(lines_of(["a %x b", "c \x01y"])).drop(
        "cnt"
    )
    assert_rows_equal(
        frequencies,
        [("%x", "b", 1.0), ("a", "%x", 0.5), ("a", "b", 0.5), ("c", "\x01y", 1.0)],
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from("abcD."), max_size=14).map(" ".join),
        min_size=10,
        max_size=30,
    )
)
def test_all_pair_counting_strategies_match_brute_force(
    spark, lines_of, corpus_of, tables_of, tiny_blocks, texts
):
    lines = lines_of(texts + EDGE_CASE_LINES)
    tables = corpus_of(texts + EDGE_CASE_LINES)
    expected = [
        (*pair, count)
        for pair, count in brute_force.pair_counts(texts + EDGE_CASE_LINES).items()
    ]
    assert_rows_equal(cooccurrence.pair_counts(lines), expected)
    assert_rows_equal(
        pairs.forward_pairs(spark, tables).groupBy("w1", "w2").count(), expected
    )
    assert_rows_equal(
        cooccurrence.merge_partial_stripes(cooccurrence.LinePairs(lines)), expected
    )
    merged = merge_occurrence_stripes(
        spark, tables_of, pairs.occurrence_stripes(spark, tables)
    )
    assert_rows_equal(merged.select("w1", F.inline("stripe")), expected)


@pytest.mark.parametrize(
    ("pairs_per_task", "buffer_pairs"), [(10**9, 10**6), (30_000, 500), (10**9, 1)]
)
def test_merged_partial_stripes_match_brute_force(
    frame, as_if_huge, monkeypatch, pairs_per_task, buffer_pairs
):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", pairs_per_task)
    monkeypatch.setattr(cooccurrence, "BUFFER_PAIRS", buffer_pairs)
    rows = [
        (file_id if file_id > 1 else None, line)
        for file_id, _, line, _, _ in edge_case_lines()
    ]
    expected = [
        (group, *pair, count)
        for group in {group for group, _ in rows}
        for pair, count in brute_force.pair_counts(
            line for line_group, line in rows if line_group == group
        ).items()
    ]
    assert_rows_equal(
        cooccurrence.pair_counts(frame(rows, "group int, line string"), by=["group"]),
        expected,
    )


@pytest.mark.parametrize("modest_pairs", [-1, 10**9])
def test_pair_counts_apply_line_weights(frame, tiny_blocks, monkeypatch, modest_pairs):
    monkeypatch.setattr(cooccurrence, "MODEST_PAIRS_PER_CORE", modest_pairs)
    lines = frame(
        [("a b", 0.25), ("a a b a b", 2.0), (None, 1.0)], "line string, vote double"
    )
    expected = [("a", "a", 6.0), ("a", "b", 10.25), ("b", "a", 2.0), ("b", "b", 2.0)]
    assert_rows_equal(cooccurrence.pair_counts(lines, weight="vote"), expected)


def test_large_input_is_scanned_twice(spark, lines_of, as_if_huge):
    texts = [row[2] for row in edge_case_lines()]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    cooccurrence.pair_counts(
        lines_of(texts).mapInArrow(count_rows, "line string")
    ).collect()
    assert rows_read.value == 2 * len(texts)


def test_long_line_is_stored_once_and_partitions_scale_with_pair_count(lines_of):
    n_terms = 80_000
    line_pairs = cooccurrence.LinePairs(lines_of(["ab " * n_terms]))
    assert line_pairs._blocks.frame.agg(F.sum(F.size("terms"))).first()[0] == n_terms
    plan = (
        cooccurrence.merge_partial_stripes(line_pairs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    partition_counts = {
        int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
    }
    assert partition_counts == {n_terms**2 // 2 // cooccurrence.PAIRS_PER_TASK}


def test_blocks_preserve_term_positions_in_long_line(spark, corpus_of, tiny_blocks):
    line = prose(random.Random(1), 12)
    terms = brute_force.terms(line)
    expected = [
        (pos, term, tuple(sorted(Counter(terms[pos + 1 :]).items())))
        for pos, term in enumerate(terms)
    ]
    assert_rows_equal(
        pairs.occurrence_stripes(spark, corpus_of([line])).select(
            "pos", "w1", "stripe"
        ),
        expected,
    )


def test_counts_billions_of_pairs_on_one_line_without_materializing_them(lines_of):
    n = 35_000
    with_diagonal = n * (n + 1) // 2
    without_diagonal = n * (n - 1) // 2
    expected = [
        ("a", "a", without_diagonal),
        ("a", "b", with_diagonal),
        ("b", "a", without_diagonal),
        ("b", "b", without_diagonal),
    ]
    assert_rows_equal(cooccurrence.pair_counts(lines_of(["a b " * n])), expected)


def test_concatenated_segments_equal_full_stripe(spark, corpus_of):
    tables = corpus_of([prose(random.Random(2), 40)])
    concatenated: dict[str, tuple] = {}
    for w1, _, segment in sorted(
        collect_rows(pairs.term_stripe_segments(spark, tables, width=4))
    ):
        assert len(concatenated.get(w1, ())) % 4 == 0 and 1 <= len(segment) <= 4
        concatenated[w1] = concatenated.get(w1, ()) + segment
    assert_rows_equal(pairs.term_stripes(spark, tables), concatenated.items())


def test_window_size_is_configurable(spark, corpus_of):
    windowed_pairs = pairs.windowed_cooccurrence(spark, corpus_of(["a b b c"]), reach=2)
    assert_rows_equal(
        windowed_pairs, [("a", "b", 2, 1.5), ("b", "b", 1, 1.0), ("b", "c", 2, 1.5)]
    )
