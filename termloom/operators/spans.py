"""Merge nearby time spans into sessions without shuffling a key's entire history to one task.

Spans are assigned to time buckets (``era``) by start time. Each bucket is sessionized separately, using only the
latest end time from earlier buckets. Only its first and last sessions can extend into another bucket, so at most two
rows per bucket take part in the cross-bucket merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket length as a multiple of the session gap, which also bounds the number of sessions per bucket.
ERA_GAPS = 4096


def merge_spans(spans: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Merge each key's spans that are at most `gap_micros` apart into one span, summing their counts.

    Spans are ``[key, first_at, last_at, cnt]``, without nulls. They may have any length, overlap or be duplicated.
    The input is read twice, so pass a materialized table.
    """
    bucketed = spans.withColumn(
        "era", F.floor(F.unix_micros("first_at") / (ERA_GAPS * max(gap_micros, 1)))
    )
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_ends = bucketed.groupBy(key, "era").agg(F.max("last_at").alias("reach"))
    prior_ends = bucket_ends.withColumn("reach", F.max("reach").over(preceding_buckets))
    partial_sessions = _runs(
        bucketed.join(prior_ends.hint("merge"), [key, "era"]),
        key,
        gap_micros,
        F.col("reach"),
    )

    is_interior = (F.col("run") > 0) & (
        F.col("run") < F.max("run").over(Window.partitionBy(key, "era"))
    )
    regrouped = partial_sessions.withColumn("era", F.when(is_interior, F.col("era")))
    return _runs(regrouped, key, gap_micros, F.lit(None)).drop("era", "run")


def _runs(spans: DataFrame, key: str, gap_micros: int, carried: Column) -> DataFrame:
    """Sessionize spans per key and ``era``. Spans that continue the session ending at `carried` get ``run`` 0."""
    window = Window.partitionBy(key, "era").orderBy("first_at", "last_at")
    prior_end = F.greatest(
        carried,
        F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    flagged = spans.withColumn(
        "opens", F.unix_micros("first_at") - F.unix_micros(prior_end) > gap_micros
    )
    sessionized = flagged.withColumn("run", F.count_if("opens").over(window))
    return sessionized.groupBy(key, "era", "run").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("cnt").alias("cnt"),
    )
