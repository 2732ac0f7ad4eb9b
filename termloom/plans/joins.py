"""Joins for heavily skewed keys such as terms, where one key can account for a large fraction of all rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from termloom.functions.columns import hash_bucket, explode_range
from termloom.plans.sized import Sized, tasks_for

TILE_ROWS = 2_000
SALT = "_salt"

# Map lookups in Spark are linear scans. Above this many entries, a set membership test rules out missing keys first.
_SHORT_MAP = 16


def lookup_join(
    rows: DataFrame,
    table: Sized,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    load: str | None = None,
    match_nulls: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, with a lookup table that has few rows per key.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, and each
    hot key is salted across partitions in proportion to its share of the rows.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param load: a column of the table that is roughly proportional to each key's row count.
        Without it, detecting hot keys takes an extra pass over `rows`.
    :param match_nulls: whether to compare join keys with null-safe equality.
    :param n_rows: the estimated row count of `rows`. If given, it sizes the shuffle instead of the session setting.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table.fits_broadcast:
        return _equi_join(rows, table.frame, keys, how, "broadcast", match_nulls)
    return salted_join(
        rows, table.frame, keys, how, load=load, match_nulls=match_nulls, n_rows=n_rows
    )


def lookup_join_materialized(
    rows: DataFrame, table: Sized, on: str, *, load: str
) -> DataFrame:
    """Run an inner `lookup_join` on rows that are cheap to scan twice. Each key must have a single positive `load`.

    If the table is too large to broadcast, its hottest keys are still broadcast, so their rows avoid the shuffle.
    """
    if table.fits_broadcast or not (hot_table := table.heaviest(load)).rows:
        return lookup_join(rows, table, on, load=load)
    cold_rows, cold_table = (
        lookup_join(side, hot_table.select(on), on, "left_anti")
        for side in (rows, table.frame)
    )
    return lookup_join(rows, hot_table, on).union(
        salted_join(cold_rows, cold_table, [on], load=load)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    load: str | None = None,
    match_nulls: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but always with a salted shuffle. Suits tables that grow linearly with the corpus."""
    spark = rows.sparkSession
    partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if n_rows is None
        else tasks_for(spark, n_rows)
    )
    if rows.isStreaming:
        # A stream's key distribution is not known in advance, so every key gets a few salts.
        salting = SaltingPlan(keys, usual=math.isqrt(partitions) + 1)
    elif load:
        salting = SaltingPlan.for_loads(table, keys, F.col(load), partitions)
    else:
        salting = SaltingPlan.for_loads(rows, keys, F.lit(1), partitions)
    left, right = salting.scatter(rows), salting.replicate(table)
    if n_rows is not None:
        left, right = (
            side.repartition(partitions, *keys, SALT) for side in (left, right)
        )
    return _equi_join(left, right, [*keys, SALT], how, "merge", match_nulls).drop(SALT)


class IterativeLookupJoin(AbstractContextManager):
    """An inner `lookup_join` for loops that join the same materialized rows with a new table in every iteration.

    When a table is too large to broadcast, the rows are salted, shuffled and sorted once, then persisted until
    the ``with`` block exits, so later iterations shuffle only the table. Lost partitions are recomputed.
    """

    def __init__(self, rows: DataFrame, on: str):
        self.rows = rows
        self.on = on
        self._salting: SaltingPlan | None = None
        self._placed: DataFrame | None = None

    def join(self, table: Sized) -> DataFrame:
        if table.fits_broadcast:
            return lookup_join(self.rows, table, self.on)
        keys = [self.on, SALT]
        if self._placed is None:
            partitions = int(
                self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self._salting = SaltingPlan.for_loads(
                self.rows, [self.on], F.lit(1), partitions
            )
            partitioned = (
                self._salting.scatter(self.rows)
                .repartition(partitions, *keys)
                .sortWithinPartitions(*keys)
            )
            self._placed = partitioned.persist(StorageLevel.DISK_ONLY)
            # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
            self._placed.count()
        right = self._salting.replicate(table.frame)
        return _equi_join(
            self._placed, right, keys, "inner", "merge", match_nulls=False
        ).drop(SALT)

    def __exit__(self, *_exc_info) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_count_col: str,
    right_count_col: str,
) -> DataFrame:
    """Run a many-to-many inner join whose keys may be skewed on both sides.

    A hot key is split into a grid of tiles with about `TILE_ROWS` rows from each side. The tiles
    are distributed across the cluster, so no single task reads or produces all rows of that key.

    `left_count_col` and `right_count_col` hold the key's row count on each side and must be present in both inputs.
    Rows are assigned to tiles by hashing their values, so floating-point columns must come from a materialized table.
    """
    keys = [*on, "_row", "_column"]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_shape = {
        "_row": F.ceil(F.col(left_count_col) / TILE_ROWS).cast("int"),
        "_column": F.ceil(F.col(right_count_col) / TILE_ROWS).cast("int"),
    }

    def assign_tiles(side: DataFrame, axis: str, other_axis: str) -> DataFrame:
        tiled = side.withColumn(
            axis, hash_bucket(grid_shape[axis], *side.columns)
        ).withColumn(other_axis, explode_range(grid_shape[other_axis]))
        return tiled.drop(left_count_col, right_count_col).repartition(
            partitions, *keys
        )

    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return left_tiles.join(right_tiles.hint("merge"), keys).drop("_row", "_column")


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salts per key: `hot` maps key hashes to salt counts, and `usual` is the default."""

    keys: Sequence[str]
    hot: Mapping[int, int] = field(default_factory=dict)
    usual: int = 1

    @classmethod
    def for_loads(
        cls, frame: DataFrame, keys: Sequence[str], load: Column, partitions: int
    ) -> SaltingPlan:
        """Build a plan that salts the keys whose total `load` exceeds half the average load per partition.

        Load shares sum to one, so there are fewer hot keys than twice the number of `partitions`. This
        makes it safe to embed them in the query plan as literals.
        """
        loads = frame.groupBy(F.xxhash64(*keys).alias("_hash")).agg(
            F.sum(load.cast("double")).alias("load")
        )
        share = F.try_divide("load", loads.agg(F.sum("load")).scalar())
        n_salts = F.ceil(share * 2 * partitions).cast("int")
        hot_keys = (
            loads.select(n_salts.alias("_salts"), "_hash")
            .where(F.col("_salts") > 1)
            .collect()
        )
        return cls(
            keys,
            {key_hash: count for count, key_hash in sorted(hot_keys, reverse=True)},
        )

    def scatter(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's salts in the `SALT` column, hashing only the `by` columns if given."""
        # Salts must be deterministic across task retries, which rules out random numbers and floating-point sums.
        # Including the partition id spreads out duplicate rows.
        stable_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
        salt = hash_bucket(
            F.col("_salts"), *(by or [F.spark_partition_id(), *stable_cols])
        )
        return self._counted(rows).select(
            *rows.columns, F.when(F.col("_salts") > 1, salt).otherwise(0).alias(SALT)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._counted(table).select(
            *table.columns, explode_range(F.col("_salts")).alias(SALT)
        )

    def _counted(self, frame: DataFrame) -> DataFrame:
        hashes = F.lit(list(self.hot)).cast("array<long>")
        counts = F.lit(list(self.hot.values())).cast("array<int>")
        n_salts = F.try_element_at(F.map_from_arrays(hashes, counts), "_hash")
        if len(self.hot) > _SHORT_MAP:
            n_salts = F.when(F.col("_hash").isin(list(self.hot)), n_salts)
        hashed = frame.withColumn("_hash", F.xxhash64(*self.keys))
        return hashed.select(
            *frame.columns, F.coalesce(n_salts, F.lit(self.usual)).alias("_salts")
        )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    strategy: str,
    match_nulls: bool,
) -> DataFrame:
    """Run an equi-join, preserving the left column order and keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(
        right.withColumnsRenamed(aliases).hint(strategy), conditions, how
    ).drop(*aliases.values())
