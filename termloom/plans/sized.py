"""DataFrames with measured sizes, and the shared scratch space in which they are materialized.

Spark estimates the size of a result from the size of its input, and exploding text into tokens
and pairs makes that estimate useless. Join inputs are therefore measured, usually in the same pass
that materializes them. They are written to shared storage, so they survive executor loss.
"""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from termloom.session import session_settings
from termloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
FILE_ROWS_SETTING = "spark.sql.files.maxRecordsPerFile"
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

_RUN_FOLDER = f"termloom-{uuid.uuid4().hex}"

BROADCAST_SETTING = "spark.termloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
# Building a broadcast keeps several copies in memory, so the default threshold is capped at a small share of the heap.
_HEAP_PER_BROADCAST_BYTE = 24

# In-memory size of a fixed-width value, and the per-row overhead of a hash table.
_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 32

_RUNAWAY_GUESS = 10**300

# Shuffle files upstream of a checkpoint are never reused. Without this setting, they remain until garbage collection.
# A DataFrame captures the setting when it is created.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SETTINGS_LOCK = threading.Lock()

# Input size per core below which an extra shuffle is cheaper than leaving cores idle.
SMALL_INPUT_BYTES_PER_CORE = 32 << 20
# Spark's minimum file split size.
SMALLEST_SPLIT_BYTES = 4 << 20

# The number of narrow rows that a task can group, join and sort in memory.
ROWS_PER_TASK = 500_000
# Maximum task count. Beyond it, each task gets more rows and spills what does not fit in memory.
_MOST_TASKS = 1 << 15


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and byte size, plus any aggregates computed while measuring it."""

    frame: DataFrame
    rows: int
    bytes: int
    totals: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= _broadcast_threshold(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast join hint if its size allows, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def derive(self, frame: DataFrame) -> Sized:
        """Reuse these size bounds for a derived DataFrame that has no more rows and about the same row width."""
        return replace(self, frame=frame)

    def select(self, *columns: Column | str) -> Sized:
        return self.derive(self.frame.select(*columns))

    def where(self, condition: Column) -> Sized:
        return self.derive(self.frame.where(condition))

    def repeated(self, times: int) -> Sized:
        """Scale the byte size by `times`, so a loop joining that many tables broadcasts only if all fit together."""
        return replace(self, bytes=self.bytes * times)

    def heaviest(self, load: str) -> Sized:
        """Filter on a positive `load`, using the lowest power-of-two minimum whose result still fits in a broadcast."""
        bucket = F.floor(F.log2(load))
        bucket_sizes = (
            self.frame.groupBy(bucket).agg(*_size_metrics(self.frame, {})).collect()
        )
        selected = Sized(self.frame.limit(0), 0, 0, self.totals)
        for min_bucket, rows, payload_bytes in sorted(bucket_sizes, reverse=True):
            n_bytes = selected.bytes + payload_bytes + rows * _ROW_OVERHEAD_BYTES
            candidate = Sized(
                self.frame.where(bucket >= min_bucket),
                selected.rows + rows,
                n_bytes,
                self.totals,
            )
            if not candidate.fits_broadcast:
                break
            selected = candidate
        return selected


def sized_from_row_bound(frame: DataFrame, rows: int, values_per_row: int) -> Sized:
    """Size a numeric DataFrame from a measured upper bound on its row count, without evaluating it."""
    return Sized(
        frame, rows, rows * (values_per_row * _SLOT_BYTES + _ROW_OVERHEAD_BYTES), {}
    )


def measure(frame: DataFrame, **totals: Column) -> Sized:
    """Measure a DataFrame that is cheap to recompute, such as a plain table scan."""
    return _sized_from_metrics(
        frame, frame.agg(*_size_metrics(frame, totals)).first().asDict()
    )


def checkpoint(frame: DataFrame, **totals: Column) -> Sized:
    """Checkpoint a DataFrame, measuring its size and computing the aggregates in `totals` in the same pass."""
    ensure_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    metrics = _size_metrics(frame, totals)
    with _SETTINGS_LOCK, session_settings(frame.sparkSession, _RELEASE_SHUFFLES):
        observed = frame.observe(observation, *metrics)
    materialized = observed.checkpoint()
    # A checkpoint inherits Spark's size estimate, which an iterative self-join squares in every iteration until
    # the number is large enough to stall query planning. Writing a table resets the estimate.
    if estimate_size_bytes(materialized) > _RUNAWAY_GUESS:
        materialized = store(materialized).frame
    return _sized_from_metrics(materialized, observation.get)


def store(frame: DataFrame, path: str | None = None, **totals: Column) -> Sized:
    """Like `checkpoint`, but write a Parquet table to a new `path`, by default in the scratch space.

    This is slower to write and faster to scan, so it suits large tables that are read many times.
    """
    spark = frame.sparkSession
    path = path or scratch_path(spark, "table")
    observation = Observation()
    frame.observe(observation, *_size_metrics(frame, totals)).write.parquet(path)
    return _sized_from_metrics(
        spark.read.schema(frame.schema).parquet(path), observation.get
    )


def store_in_chunks(frame: DataFrame) -> Sized:
    """`store` a DataFrame in files of at most `ROWS_PER_TASK` rows, so `scan_parallelism` can use one task per file."""
    with session_settings(frame.sparkSession, {FILE_ROWS_SETTING: str(ROWS_PER_TASK)}):
        return store(frame)


def scan_parallelism(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Raise file scan parallelism to about `tasks` within a ``with`` block, unless it is already higher.

    Spark splits files by compressed size, which can give a task tens of millions of narrow rows. A map task in a
    shuffle with many partitions buffers all of its output, and spills what does not fit in memory.
    """
    current_tasks = int(
        spark.conf.get(SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {SCAN_TASKS_SETTING: str(max(tasks, current_tasks))})


def tasks_for(spark: SparkSession, n_rows: float) -> int:
    """Return a shuffle partition count that uses all cores and targets at most `ROWS_PER_TASK` rows per task."""
    return max(
        min(math.ceil(n_rows / ROWS_PER_TASK), _MOST_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Without that setting, this run gets a folder in the warehouse. A cluster whose warehouse is on a local disk is
    refused, since its executors would not see each other's files.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _run_scratch_dir(
            spark, _shared_warehouse_dir(spark)
        )
        context.setCheckpointDir(checkpoint_dir)
    return configured_dir or context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    return f"{_run_scratch_dir(spark, ensure_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate. This runs no job, but is only reliable for plain file scans."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(frame: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Repartition a DataFrame read directly from files to one partition per core, if the input is small.

    Tokenizing multiplies the data, so even one small file benefits from the whole cluster, while many tiny
    files do not justify a task each. A large input is returned unchanged.

    :param n_bytes: the size of the input files, for a DataFrame that is more than a plain scan of them.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(frame) if n_bytes is None else n_bytes
    if n_bytes >= cores * SMALL_INPUT_BYTES_PER_CORE:
        return frame
    if len(frame._jdf.inputFiles()) >= cores:
        return frame.coalesce(cores)
    # A compressed file or a single row group is read by one task, however many splits Spark plans for it.
    if (
        n_bytes >= cores * SMALLEST_SPLIT_BYTES
        and frame.select(F.spark_partition_id()).distinct().count() >= cores
    ):
        return frame
    return frame.repartition(cores)


def _sized_from_metrics(frame: DataFrame, metrics: Mapping[str, Any]) -> Sized:
    totals = dict(metrics)
    rows = totals.pop("_rows")
    payload_bytes = totals.pop("_bytes") or 0
    return Sized(frame, rows, payload_bytes + rows * _ROW_OVERHEAD_BYTES, totals)


def _size_metrics(frame: DataFrame, totals: Mapping[str, Column]) -> list[Column]:
    row_bytes = sum(
        _size_in_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in frame.schema
    )
    aliased_totals = [total.alias(name) for name, total in totals.items()]
    return [
        F.count("*").alias("_rows"),
        F.sum(F.lit(row_bytes)).alias("_bytes"),
        *aliased_totals,
    ]


def _size_in_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate the in-memory size of `value` in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = F.lit(
            sum(_size_in_bytes(value[field.name], field.dataType) for field in kind)
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("long") * _SLOT_BYTES
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, item: acc + _size_in_bytes(item, kind.elementType)
        )
    else:
        return _SLOT_BYTES
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 2 * _SLOT_BYTES


def _broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    configured_bytes = spark.conf.get(BROADCAST_SETTING, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, heap_bytes // _HEAP_PER_BROADCAST_BYTE)


def _shared_warehouse_dir(spark: SparkSession) -> str:
    warehouse = spark.conf.get(WAREHOUSE_SETTING)
    if warehouse.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return warehouse


def _run_scratch_dir(spark: SparkSession, parent: str) -> str:
    run_dir = f"{parent.rstrip('/')}/{_RUN_FOLDER}"
    if not files.exists(spark, run_dir):
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
    return run_dir
