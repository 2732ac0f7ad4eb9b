"""
Exact top-k vector search with pruning based on segment statistics (Hwang, Han and Ahn 2012).

Split two vectors into the same segments. Within a segment of n components, their squared distance is at least
``n * ((mean_q - mean_x)^2 + (std_q - std_x)^2)``. A vector's *summary* holds the mean and standard deviation of each
segment, scaled by sqrt(n), so the distance between two summaries is a lower bound on the distance between the vectors.
A summary also has the same norm as its vector, and ``2 * dot(q, x) = |q|^2 + |x|^2 - distance^2``. The inner product of
two summaries is therefore an upper bound on the score.

A pair is pruned as soon as a bound falls below the query's current k-th best score. Bounds are evaluated from coarse to
fine segments, and only the pairs that pass every level are scored exactly, using integer arithmetic.

Bounds are tight when the variance within each segment is low, which is generally not true of raw embeddings. Since
rotation preserves inner products, summaries are computed after a rotation that maps the queries' principal directions
onto the segment means.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import coalesce_slices, list_offsets
from termloom.llm.query_blocks import (
    BLOCK_BYTES,
    TopKAccumulator,
    search_in_blocks,
    validate_k,
    drop_excess_duplicates,
)
from termloom.plans.ranking import top_per_group
from termloom.plans.sized import checkpoint, repartition_small_input

QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
# Number of segments in the coarsest summary, and the factor by which it grows per level, down to segments of length 2.
REFINEMENT_FACTOR = 4

# Each step compares a fixed number of queries with enough rows to reach the target pair count.
_QUERIES_PER_STEP = 256
_PAIRS_PER_STEP = 1 << 18
# Cost of gathering a single pair, relative to the per-pair cost of a matrix multiplication.
_GATHER_COST = 32
_COMPONENTS_PER_GATHER = 1 << 17
_BATCH_BYTES = 4 << 20
# Rotating a row costs as much as comparing it with one query per dimension, so rotation only pays off with at least
# this many queries per dimension.
_ROTATION_COST = 2
# Floating-point tolerance for bounds, relative to the product of the two norms.
_BOUND_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with components quantized to 1/256."""
    embeddings = spark.read.parquet(f"{table_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    vector = quantize("embedding").alias("vector")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        "vec_id", vector
    )
    return top_inner_products(
        queries, repartition_small_input(embeddings).select("vec_id", vector), k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, x.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, x.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors x ON q.vec_id <> x.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def quantize(embedding: Column | str, scale: float = QUANTIZATION_SCALE) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return up to `k` rows with the highest inner product for each query: ``[query_id, rank, vec_id, score]``.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored, regardless of name.
    Ranks start at 1, and ties are broken by ascending id. Rows with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Vectors may differ in length: shorter ones are treated as
    zero-padded, so an empty vector scores 0. Scores are clamped to the int64 range. Duplicate queries and rows are
    not deduplicated. If either input is empty, the result is empty.

    :param block_bytes: per-task size limit for the queries. If they exceed it, the rows are shuffled to query blocks.
    """
    validate_k(k)

    def search_block(
        block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        # Queries are padded to a common width, so bucket them by length to limit padding.
        length_buckets = np.frexp(np.diff(list_offsets(block["vector"])))[1]
        searches = [
            SegmentSearch(block.filter(length_buckets == bucket), k)
            for bucket in np.unique(length_buckets)
        ]
        for batch in coalesce_slices(slices, _BATCH_BYTES):
            for search in searches:
                search.add(batch)
        for search in searches:
            query_idx, ids, scores = search.leaders.entries()
            yield [
                search.block["query"].take(query_idx),
                search.block["vec_id"].take(query_idx),
                ids,
                scores,
            ]

    valid_queries = checkpoint(
        _filter_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    schema = "query long, query_id long, vec_id long, score long"
    partial_top_k = search_in_blocks(
        valid_queries, _filter_valid_vectors(rows), search_block, schema, block_bytes
    )
    top_k = top_per_group(partial_top_k, ["query"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )


def compute_segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute the segment summaries of each matrix row, from the coarsest level to the finest."""
    count, width = vectors.shape
    levels = []
    for length in _segment_lengths(width):
        segments = np.pad(
            vectors.astype(float), [(0, 0), (0, -width % length)]
        ).reshape(count, -1, length)
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return levels


def fit_smoothing_rotation(vectors: np.ndarray) -> np.ndarray:
    """Fit an orthogonal matrix that maps the top principal directions of `vectors` onto the coarsest segment means.

    Subsequent directions map onto finer segment means, leaving only the least significant in the standard deviations.
    """
    width = vectors.shape[1]
    floats = vectors.astype(float)
    boundaries = (
        offset
        for length in [*_segment_lengths(width), 1]
        for offset in range(length, width, length)
    )
    # The step functions at a level's boundaries span the vectors that are constant on each of its segments.
    step_basis = np.arange(width)[:, None] < list(dict.fromkeys([width, *boundaries]))
    principal_directions = np.linalg.eigh(floats.T @ floats).eigenvectors[:, ::-1]
    return principal_directions @ np.linalg.qr(step_basis.astype(float)).Q.T


def _segment_lengths(width: int) -> list[int]:
    length = max(math.ceil(width / REFINEMENT_FACTOR), 2)
    return [length, *_segment_lengths(length)] if length > 2 else [length]


def _to_component_matrix(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to the query `width`. Components beyond it do not affect the score."""
    truncated = pc.list_slice(rows["vector"], 0, width)
    components = np.zeros((len(rows), width), np.int64)
    components[np.arange(width) < np.diff(list_offsets(truncated))[:, None]] = (
        truncated.flatten().to_numpy()
    )
    return components


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    components: np.ndarray
    levels: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch, width: int, rotation: np.ndarray | None
    ) -> _Vectors:
        components = _to_component_matrix(rows, width)
        levels = compute_segment_summaries(
            components if rotation is None else components.astype(float) @ rotation
        )
        return cls(
            rows["vec_id"].to_numpy(),
            components,
            levels,
            np.linalg.norm(levels[0], axis=1),
        )


class SegmentSearch:
    """Incremental top-k search for a block of queries. Queries and rows both have the schema ``[vec_id, vector]``."""

    def __init__(self, block: pa.RecordBatch, k: int):
        self.block = block
        self.leaders = TopKAccumulator(len(block), k)
        #: Number of pairs that passed all bounds and were scored exactly.
        self.n_scored = 0
        self._k = k
        self._width = max(int(np.diff(list_offsets(block["vector"])).max()), 1)
        should_rotate = len(block) >= _ROTATION_COST * self._width
        rotation = (
            fit_smoothing_rotation(_to_component_matrix(block, self._width))
            if should_rotate
            else None
        )
        self._vectors = partial(_Vectors.of, width=self._width, rotation=rotation)
        offsets = range(0, len(block), _QUERIES_PER_STEP)
        self._queries = {
            offset: self._vectors(block.slice(offset, _QUERIES_PER_STEP))
            for offset in offsets
        }
        # Pruning requires a threshold, so start with a small step size and double it each step.
        self._step_rows = k + 1

    def add(self, batch: pa.RecordBatch) -> None:
        # Keep k + 1 duplicates because one of the smallest ids may be excluded as a self-match.
        batch = drop_excess_duplicates(batch, "vec_id", self._k + 1)
        while len(batch):
            rows = self._vectors(batch[: self._step_rows])
            batch = batch[self._step_rows :]
            self._step_rows = min(
                2 * self._step_rows,
                _PAIRS_PER_STEP // max(_QUERIES_PER_STEP, self._width) + 1,
            )
            for offset, queries in self._queries.items():
                thresholds = self.leaders.thresholds[
                    offset : offset + _QUERIES_PER_STEP
                ]
                slack = np.where(
                    thresholds == _LOWEST,
                    np.inf,
                    _BOUND_TOLERANCE * queries.lengths * rows.lengths.max(),
                )
                q_idx, row_idx = _find_candidate_pairs(
                    queries, rows, thresholds - slack
                )
                ids_differ = queries.ids[q_idx] != rows.ids[row_idx]
                q_idx = q_idx[ids_differ]
                row_idx = row_idx[ids_differ]
                self.leaders.offer(
                    offset + q_idx,
                    rows.ids[row_idx],
                    _exact_scores(queries, rows, q_idx, row_idx),
                )
                self.n_scored += len(q_idx)


def _find_candidate_pairs(
    queries: _Vectors, rows: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the pairs whose upper bound meets the query's threshold at every level.

    Each level uses a full matrix multiplication until few candidates remain. Later levels evaluate only those pairs.
    """
    levels = zip(queries.levels, rows.levels)
    for query_summaries, row_summaries in levels:
        is_candidate = query_summaries @ row_summaries.T >= thresholds[:, None]
        if np.count_nonzero(is_candidate) * _GATHER_COST <= is_candidate.size:
            break
    q_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(rows.ids))
    for query_summaries, row_summaries in levels:
        is_candidate = (
            _paired_inner_products(query_summaries, row_summaries, q_idx, row_idx)
            >= thresholds[q_idx]
        )
        q_idx = q_idx[is_candidate]
        row_idx = row_idx[is_candidate]
    return q_idx, row_idx


def _exact_scores(
    queries: _Vectors, rows: _Vectors, q_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute exact inner products using the narrowest integer type that cannot overflow.

    Every partial sum is bounded by the product of the two norms.
    """
    max_score = queries.lengths.max() * rows.lengths.max()
    dtype = np.int32 if max_score < 2**30 else np.int64 if max_score < 2**62 else object
    scores = _paired_inner_products(
        queries.components.astype(dtype), rows.components.astype(dtype), q_idx, row_idx
    )
    return (scores.clip(_LOWEST, _HIGHEST) if dtype is object else scores).astype(
        np.int64
    )


def _paired_inner_products(
    a: np.ndarray, b: np.ndarray, a_idx: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``a[a_idx]`` and ``b[b_idx]`` in chunks."""
    products = np.empty(len(a_idx), a.dtype)
    chunk_size = _COMPONENTS_PER_GATHER // a.shape[1] + 1
    for start in range(0, len(a_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", a.take(a_idx[chunk], axis=0), b.take(b_idx[chunk], axis=0)
        )
    return products
