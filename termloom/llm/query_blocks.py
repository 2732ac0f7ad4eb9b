"""Block nested-loop search of a query set against all rows of a table, with top-k selection per query."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.columns import hash_bucket, explode_range
from termloom.llm.batches import list_offsets, map_partition_slices, split_by_key
from termloom.plans.sized import Sized

BLOCK_BYTES = 32 << 20

# Takes a query block and an iterator of row batches, and returns batches of result columns.
SearchFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterable[Sequence]
]


def search_in_blocks(
    queries: Sized,
    rows: DataFrame,
    search_func: SearchFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `search_func` so that every (query, row) pair is processed exactly once.

    If the measured size of the queries fits in one block, they are broadcast and the rows are not shuffled. Otherwise,
    queries are partitioned into blocks of about `block_bytes`, and rows into stripes. Each (block, stripe) pair is a
    tile, whose task holds the block in memory and streams the stripe. Hash partitioning keeps tiles free of skew.
    """
    spark = rows.sparkSession
    if not queries.rows:
        return spark.createDataFrame([], schema)
    if queries.fits_broadcast and queries.bytes <= block_bytes:
        broadcast_queries = spark.sparkContext.broadcast(
            pa.concat_batches(queries.frame.toArrow().to_batches())
        )
        return map_partition_slices(
            rows, lambda batches: search_func(broadcast_queries.value, batches), schema
        )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = math.ceil(queries.bytes / block_bytes)
    n_stripes = max(math.ceil(n_partitions / n_blocks), n_blocks)
    blocks = queries.frame.select(
        hash_bucket(n_blocks, F.struct("*")).alias("block"),
        F.struct("*").alias("query"),
    )
    # Salt the hash with the partition id to spread exact duplicates across stripes.
    stripe_id = hash_bucket(n_stripes, F.spark_partition_id(), F.struct("*"))
    stripes = rows.select(stripe_id.alias("stripe"), F.struct("*").alias("row"))
    replicated = blocks.withColumn(
        "stripe", explode_range(F.lit(n_stripes))
    ).unionByName(
        stripes.withColumn("block", explode_range(F.lit(n_blocks))),
        allowMissingColumns=True,
    )
    tile_id = F.col("block").cast("long") * n_stripes + F.col("stripe")
    # A tile's queries get an even sort key and its rows the next odd one, so the queries are read first.
    sort_key = (2 * tile_id + F.col("query").isNull().cast("int")).alias("turn")
    partitioned = replicated.repartitionById(
        n_partitions, (tile_id % n_partitions).cast("int")
    ).select(sort_key, "query", "row")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        block, block_key = None, None
        for key, runs in groupby(split_by_key(batches, "turn"), itemgetter(0)):
            tile_batches = (
                pa.RecordBatch.from_struct_array(run["row" if key % 2 else "query"])
                for _, run in runs
            )
            if key % 2 == 0:
                block = pa.concat_batches(list(tile_batches))
                block_key = key
            elif block_key == key - 1:
                yield from search_func(block, tile_batches)

    return map_partition_slices(
        partitioned.sortWithinPartitions("turn"), search_tiles, schema
    )


def drop_excess_duplicates(
    batch: pa.RecordBatch, id_column: str, max_ids: int
) -> pa.RecordBatch:
    """Among rows that differ only by id, keep those with the `max_ids` smallest ids, preserving input order.

    Duplicates tie on every query and ties are broken by smaller id, so the rest cannot reach the top k. Score bounds
    cannot prune them: a query with such a group in its top k would score the entire group. Columns must be non-null
    integers or lists of integers.
    """
    ids = batch[id_column].to_numpy()
    codes = np.array(
        [_factorize(column) for column in batch.drop_columns([id_column]).columns]
    )
    order = np.lexsort([ids, *codes])
    is_group_start = np.diff(codes[:, order], prepend=-1).any(axis=0)
    id_changes = np.cumsum(ids[order] != np.roll(ids[order], 1))
    dense_ranks = id_changes - np.maximum.accumulate(id_changes * is_group_start)
    return batch.take(np.sort(order[dense_ranks < max_ids]))


def _factorize(column: pa.Array) -> np.ndarray:
    """Encode each distinct value as an integer code. Lists are compared bytewise."""
    if pa.types.is_list(column.type):
        items = column.flatten().to_numpy()
        buffers = [
            None,
            pa.py_buffer(list_offsets(column) * items.itemsize),
            pa.py_buffer(items),
        ]
        column = pa.Array.from_buffers(pa.large_binary(), len(column), buffers)
    return column.dictionary_encode().indices.to_numpy()


class TopKAccumulator:
    """Track the `k` highest integer scores seen for each query, breaking ties by smaller id."""

    def __init__(self, n_queries: int, k: int):
        self._scores = np.full((n_queries, k), np.iinfo(np.int64).min)
        self._ids = np.full((n_queries, k), np.iinfo(np.int64).max)
        self._is_taken = np.zeros((n_queries, k), bool)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score needed to enter each query's top k."""
        return self._scores[:, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self._scores[queries, -1]
        kth_ids = self._ids[queries, -1]
        qualifies = (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))
        existing = self.entries(np.unique(queries[qualifies]))
        queries, ids, scores = (
            np.concatenate([new[qualifies], old])
            for new, old in zip((queries, ids, scores), existing)
        )
        order = np.lexsort([ids, ~scores, queries])
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        in_top_k = ranks < self._scores.shape[1]
        order, slots = order[in_top_k], (queries[order[in_top_k]], ranks[in_top_k])
        self._scores[slots], self._ids[slots], self._is_taken[slots] = (
            scores[order],
            ids[order],
            True,
        )

    def entries(
        self, queries: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each top-k entry for `queries` (all queries by default)."""
        queries = np.arange(len(self._ids)) if queries is None else queries
        positions, ranks = np.nonzero(self._is_taken[queries])
        return (
            queries[positions],
            self._ids[queries[positions], ranks],
            self._scores[queries[positions], ranks],
        )


def validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
