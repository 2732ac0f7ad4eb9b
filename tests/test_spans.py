"""Tests that compare span merging by era (time bucket) with a single-pass reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from termloom.operators import spans
from tests.compare import assert_rows_equal


def expected_spans(rows, gap):
    merged = []
    for key, start, end, count in sorted(rows):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= gap:
            merged[-1] = (
                key,
                merged[-1][1],
                max(end, merged[-1][2]),
                merged[-1][3] + count,
            )
        else:
            merged.append((key, start, end, count))
    return merged


@pytest.fixture
def joined(frame):
    """Return a function that merges spans, with input and output bounds in epoch microseconds."""

    def merge(rows, gap):
        spans_df = frame(
            rows, "term string, first_at bigint, last_at bigint, cnt bigint"
        )
        time_cols = ("first_at", "last_at")
        merged_df = spans.merge_spans(
            spans_df.withColumns({col: F.timestamp_micros(col) for col in time_cols}),
            "term",
            gap,
        )
        return merged_df.withColumns({col: F.unix_micros(col) for col in time_cols})

    return merge


@pytest.mark.parametrize(("era_gaps", "gap"), [(1, 3), (20, 3), (4096, 3), (50, 0)])
def test_merged_spans_are_independent_of_era_boundaries(
    joined, monkeypatch, era_gaps, gap
):
    monkeypatch.setattr(spans, "ERA_GAPS", era_gaps)
    rng, rows = random.Random(era_gaps), []
    for _ in range(1_500):
        start = rng.randrange(-500, 500)
        length = rng.choices([0, 2, 9, 200], [60, 20, 18, 2])[0]
        rows.append(
            (f"t{rng.randrange(20)}", start, start + length, rng.randrange(1, 9))
        )
    rows += rows[:100]
    assert_rows_equal(joined(rows, gap), expected_spans(rows, gap))


def test_empty_input_returns_no_spans(joined):
    assert_rows_equal(joined([], 5), [])


@pytest.mark.parametrize(
    "cover", [[], [("the", 0, 100_000, 1)]], ids=["apart", "under one long span"]
)
def test_window_partition_size_is_bounded_for_long_history(joined, monkeypatch, cover):
    max_partition_sizes = []
    original_runs = spans._runs

    def runs_spy(spans_df, key, *args):
        max_partition_sizes.append(
            spans_df.groupBy(key, "era").count().agg(F.max("count")).first()[0]
        )
        return original_runs(spans_df, key, *args)

    monkeypatch.setattr(spans, "_runs", runs_spy)
    monkeypatch.setattr(spans, "ERA_GAPS", 500)
    rows = [
        ("the", timestamp, timestamp, 1) for timestamp in range(0, 100_000, 10)
    ] + cover
    assert_rows_equal(joined(rows, 2), expected_spans(rows, 2))
    assert max(max_partition_sizes) <= 200
