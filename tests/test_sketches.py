"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from termloom.operators import cooccurrence
from termloom.queries import estimates
from termloom.queries.estimates import PairSketch
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import read_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def exact_pair_counts(tables_dir: str) -> Counter:
    return brute_force.pair_counts(
        line for (line,) in read_rows(tables_dir, "corpus_lines", "line")
    )


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    feeds = dict(read_rows(tables, "corpus_files", "file_id", "feed"))
    counts_by_group = defaultdict(Counter)
    for file_id, line in read_rows(tables, "corpus_lines", "file_id", "line"):
        for group in (
            ("file", feeds.get(file_id), file_id),
            ("feed", feeds.get(file_id), None),
            ("all", None, None),
        ):
            counts_by_group[group].update(brute_force.terms(line))

    rows = collect_rows(estimates.approx_vocabulary_size(spark, tables))
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (*group, counts.total())
            for group, counts in counts_by_group.items()
            if counts
        ],
    )
    for *group, _, estimate in rows:
        exact = len(counts_by_group[tuple(group)])
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_stripe_widths_are_within_ten_percent(spark, tables):
    widths, marginals = Counter(), Counter()
    for (w1, _), count in exact_pair_counts(tables).items():
        widths[w1] += 1
        marginals[w1] += count
    rows = collect_rows(estimates.approx_stripe_widths(spark, tables))
    assert_rows_equal([row[:2] for row in rows], marginals.items())
    for w1, marginal, width in rows:
        assert 1 <= width <= marginal and abs(width - widths[w1]) <= max(
            0.1 * widths[w1], 2
        )


def assert_heavy_hitters(rows, exact_counts, one_in):
    total = exact_counts.total()
    reported = {(w1, w2): count for w1, w2, count, _ in rows}
    assert len(reported) == len(rows) and {row[3] for row in rows} == {total}
    assert reported.keys() >= {
        pair for pair, count in exact_counts.items() if count * one_in >= total
    }
    assert all(
        0
        <= (exact_counts[pair] - count) * 2 * one_in
        <= total
        <= exact_counts[pair] * 2 * one_in
        for pair, count in reported.items()
    )


def test_heavy_pairs_are_within_error_bounds(spark, tables):
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_pairs(spark, tables)),
        exact_pair_counts(tables),
        10_000,
    )


@pytest.mark.parametrize("arrange", [list, sorted])
def test_heavy_pairs_are_within_error_bounds_regardless_of_input_order(
    spark, corpus_of, monkeypatch, arrange
):
    monkeypatch.setattr(cooccurrence, "BUFFER_PAIRS", 20_000)
    lines = [
        (
            f"hot n{n % 2}"
            if n % 3 == 0
            else f"thin n{n % 7}" if n % 5 == 0 else f"a{n % 900} b"
        )
        for n in range(9_000)
    ]
    heavy_pairs_df = estimates.approx_heavy_pairs(
        spark, corpus_of(arrange(lines)), one_in=55
    )
    assert_heavy_hitters(
        collect_rows(heavy_pairs_df), brute_force.pair_counts(lines), 55
    )


def test_pair_lookup_never_underestimates_and_rarely_exceeds_error_bound(spark, tables):
    exact_counts = exact_pair_counts(tables)
    total = exact_counts.total()
    watch_terms = {
        term.lower()
        for (term,) in read_rows(tables, "watch_terms", "term")
        if term is not None
    }
    rows = collect_rows(estimates.approx_pair_lookup(spark, tables))
    assert_rows_equal(
        [(w1, w2, pairs) for w1, w2, _, pairs in rows],
        [(w1, w2, total) for w1 in watch_terms for w2 in watch_terms],
    )
    errors = [count - exact_counts[w1, w2] for w1, w2, count, _ in rows]
    assert min(errors) >= 0
    assert sum(error > total / 100_000 for error in errors) <= 0.01 * len(rows)


def test_pair_sketch_estimates_counts_after_reload(spark, lines_of, frame, tmp_path):
    PairSketch.build(lines_of(["a b a b", None]), str(tmp_path / "sketch"))
    pairs_df = frame([("a", "b"), ("b", "a"), ("ab", "")], "w1 string, w2 string")
    estimates_df = PairSketch.load(spark, str(tmp_path / "sketch")).estimate(pairs_df)
    assert_rows_equal(
        estimates_df, [("a", "b", 3, 6), ("b", "a", 1, 6), ("ab", "", 0, 6)]
    )


def test_percentile_rank_error_is_within_a_tenth_of_a_percent(spark, tables):
    weights = sorted(
        row[-1]
        for row in brute_force.postings(
            read_rows(tables, "doc_records", "doc_id", "text")
        )
    )
    rows = sorted(collect_rows(estimates.approx_weight_quantiles(spark, tables)))
    assert [(percentile, n) for percentile, _, n in rows] == [
        (p, len(weights)) for p in range(1, 100)
    ]
    for percentile, weight, n in rows:
        lower_rank = bisect_left(weights, weight * (1 - 1e-9))
        upper_rank = bisect_right(weights, weight * (1 + 1e-9))
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank / n <= percentile + 0.1
            and 100 * upper_rank / n >= percentile - 0.1
        )
