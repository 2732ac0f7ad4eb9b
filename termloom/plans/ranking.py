"""Rankings and prefix sums that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join
from termloom.plans.sized import checkpoint


def top_per_group(
    frame: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based ``rank`` column.

    Spark optimizes this pattern into a limit that each task applies before the shuffle, for `k` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. A skewed group therefore shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return frame.withColumn("rank", rank).where(F.col("rank") <= k)


def with_prefix_sums(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column for each expression in `values`, holding its exclusive prefix sum within the group.

    A constant 1 produces 0-based row numbers. `order` must have no ties within a group.

    Rows are evenly range-partitioned by the sort order, regardless of group boundaries. Each partition
    computes local prefix sums and offsets its first group by that group's total in the preceding partitions.
    """
    partitioned = frame.withColumns(values).repartitionByRange(*group_cols, *order)
    # Range boundaries are sampled, so checkpoint the rows to keep the partitioning stable across both reads.
    partitioned = checkpoint(
        partitioned.withColumn("_range", F.spark_partition_id())
    ).frame

    # A group has one row per partition here, so this window stays small even if there is only one group.
    subtotals = partitioned.groupBy("_range", *group_cols).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offset_window = _preceding_rows_window(group_cols, ["_range"])
    offsets = subtotals.select(
        "_range",
        *group_cols,
        *(F.sum(name).over(offset_window).alias(f"_carried_{name}") for name in values),
    ).dropna(how="all", subset=[f"_carried_{name}" for name in values])

    local_window = _preceding_rows_window(["_range", *group_cols], order)
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(local_window) for name in values}
    )
    joined = lookup_join(
        local_sums,
        checkpoint(offsets),
        ["_range", *group_cols],
        "left",
        match_nulls=True,
    )
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in values
    }
    return joined.withColumns(sums).select(*frame.columns, *values)


def with_sequential_ids(frame: DataFrame, key: str, id_col: str) -> DataFrame:
    """Assign 0-based sequential ids, ordered by a unique `key`. The ids are unique and deterministic across runs."""
    return with_prefix_sums(frame.drop(id_col), [], [key], **{id_col: F.lit(1)})


def pack_blocks(
    frame: DataFrame, group_col: str, entry_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Pack each group's rows into numbered arrays of up to `block_size` entries: ``[group_col, block_no, entries]``.

    Each entry is a struct of `entry_cols`. The first column is the sort key and must be unique within the group.
    """
    numbered = with_prefix_sums(
        frame.select(group_col, *entry_cols),
        [group_col],
        entry_cols[:1],
        place=F.lit(1),
    )
    return numbered.groupBy(
        group_col, F.floor(F.col("place") / block_size).alias("block_no")
    ).agg(F.sort_array(F.collect_list(F.struct(*entry_cols))).alias("entries"))


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
