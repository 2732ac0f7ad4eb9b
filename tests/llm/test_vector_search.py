"""Test pruned vector search against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from termloom.llm.query_blocks import BLOCK_BYTES
from termloom.llm.vector_search import (
    NEAREST_EMBEDDINGS_SQL,
    SegmentSearch,
    nearest_embeddings,
    fit_smoothing_rotation,
    compute_segment_summaries,
    top_inner_products,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import with_colliding_columns
from tests.samples import to_arrow
from tests.test_recovery import simulate_map_output_loss


@pytest.fixture
def vectors_of(frame):
    return lambda rows: with_colliding_columns(
        frame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, rows, k):
    def filter_valid(table):
        return [
            (n, vector)
            for n, vector in table
            if n is not None and vector is not None and None not in vector
        ]

    def clamped_dot_product(left, right):
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results, rows = [], filter_valid(rows)
    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.just(2), st.integers(1, 70)),
        elements=st.integers(-300, 300),
    )
)
def test_segment_summaries_preserve_norms_and_lower_bound_distances(pair):
    for level in compute_segment_summaries(pair):
        assert np.allclose(np.linalg.norm(level, axis=1), np.linalg.norm(pair, axis=1))
        assert (
            np.linalg.norm(level[0] - level[1])
            <= np.linalg.norm(pair[0] - pair[1]) + 1e-6
        )


def test_prunes_most_pairs_for_smooth_vectors():
    random_walks = (
        np.random.default_rng(1).integers(-9, 10, (20_000, 64)).cumsum(axis=1)
    )
    batch = pa.record_batch(
        {"vec_id": np.arange(len(random_walks)), "vector": list(random_walks)}
    )
    search = SegmentSearch(batch[:300], k=5)
    search.add(batch)
    scores = random_walks[:300].astype(float) @ random_walks.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        search.leaders.entries()[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert search.n_scored < 0.01 * scores.size


@settings(deadline=None, database=None)
@given(arrays(np.int64, st.tuples(st.integers(1, 9), st.integers(1, 70))))
def test_rotation_is_orthogonal_for_any_input(vectors):
    rotation = fit_smoothing_rotation(vectors)
    assert np.abs(rotation @ rotation.T - np.eye(vectors.shape[1])).max() < 1e-12


def test_prunes_most_pairs_for_noisy_low_rank_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-30, 31, (20_000, 4)) @ rng.integers(
        -5, 6, (4, 50)
    ) + rng.integers(-9, 10, (20_000, 50))
    batch = pa.record_batch(
        {"vec_id": np.arange(len(vectors)), "vector": list(vectors)}
    )
    search = SegmentSearch(batch[:300], k=5)
    search.add(batch)
    scores = vectors[:300].astype(float) @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        search.leaders.entries()[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert search.n_scored < 0.005 * scores.size


@pytest.mark.parametrize("scale", [0, 1, 2**29, 2**61])
def test_rotated_bounds_preserve_ties_at_any_scale(scale):
    rng = random.Random(scale)
    rows = [
        (
            n,
            [
                scale * rng.randint(-1, 1) + (scale and rng.randint(0, 1))
                for _ in range(5)
            ],
        )
        for n in range(300)
    ]
    batch = pa.record_batch(dict(zip(["vec_id", "vector"], zip(*rows))))
    search = SegmentSearch(batch[:60], k=5)
    search.add(batch.take(rng.sample(range(300), 300)))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:60], rows, 5)
    ]
    assert list(zip(*search.leaders.entries())) == expected


@pytest.mark.parametrize(
    ("k", "block_bytes"), [(1, BLOCK_BYTES), (5, BLOCK_BYTES), (5, 3_000)]
)
def test_handles_ties_duplicate_vectors_and_map_output_loss(
    spark, vectors_of, k, block_bytes
):
    rng = random.Random(k)
    rows = [
        (n, [2] * 11 if n % 3 == 0 else rng.choices(range(-2, 3), k=11))
        for n in rng.sample(range(-600, 600), 900)
    ]
    result_df = top_inner_products(
        vectors_of(rows[:70]), vectors_of(rows).repartition(3), k, block_bytes
    )
    expected = brute_force_top_k(rows[:70], rows, k)
    assert_rows_equal(map(tuple, result_df.collect()), expected)
    assert simulate_map_output_loss(spark) > 0
    assert_rows_equal(map(tuple, result_df.collect()), expected)


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors_match_brute_force(vectors_of, either_join, k):
    rows = [
        *enumerate([None, [], [0, 0], [1, None], [5], [-5, 1, 1], [1] * 100_000]),
        *enumerate([[2**40, 1], [2**40, 2], [-(2**63), 7]], 7),
        (None, [9, 9]),
        *[(20, [3, -4])] * 2,
        (20, [4, 4]),
    ]
    assert_rows_equal(
        top_inner_products(vectors_of(rows), vectors_of(rows), k),
        brute_force_top_k(rows, rows, k),
    )


def test_floors_components_and_excludes_invalid_embeddings(spark, tmp_path):
    invalid = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf, 1.0]]
    rows = [
        (50 * n, vector)
        for n, vector in enumerate(
            [[-0.001, 0.999], [0.5, -0.5], [0.0, -0.0], *invalid], -1
        )
    ]
    table = to_arrow([*rows, (7, [0.3, 0.1])], "vec_id bigint, embedding array<float>")
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = nearest_embeddings(spark, str(tmp_path))
    assert assert_matches_sql(result_df, NEAREST_EMBEDDINGS_SQL, str(tmp_path)) == 9
    assert (-50, 3, 0, -1 * 128 + 255 * -128) in collect_rows(result_df)


def test_empty_input_returns_no_rows(vectors_of):
    vectors_df = vectors_of([(1, [1])])
    empty_df = vectors_of([])
    assert (
        collect_rows(top_inner_products(vectors_df, empty_df))
        == collect_rows(top_inner_products(empty_df, vectors_df))
        == []
    )


def test_k_must_be_positive(vectors_of):
    with pytest.raises(ValueError, match="k must"):
        top_inner_products(vectors_of([]), vectors_of([]), k=0)
