"""Write a few large text files from many concurrent tasks.

Lines are staged as *sorted runs*, one per partition. The run sizes determine each run's byte offset in every shard
file, so tasks can copy their runs independently. Writes are idempotent: a retried task writes the same bytes again.
Within a run, lines are concatenated into blocks, so sizing and copying process one row per block instead of per line.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from termloom.plans.sized import scratch_path, ensure_checkpoint_dir
from termloom.sources import files
from termloom.sources.text import BYTE_ORDER_MARK

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def can_write_in_place(spark: SparkSession, path: str) -> bool:
    """Return whether `path` and the scratch directory are both on mounted file systems, which allow random access."""
    return all(
        files.qualify_path(spark, folder).startswith("file:")
        for folder in (path, ensure_checkpoint_dir(spark))
    )


def write_in_place(lines: DataFrame, path: str, shards: int) -> None:
    """Write sorted ``[shard, line]`` rows to a new directory, one part file per shard, and mark it complete."""
    spark = lines.sparkSession
    files.require_not_exists(spark, path)
    text = F.concat("line", F.lit("\n"))
    runs_path = scratch_path(spark, "runs")
    blocks_df = lines.mapInArrow(_blocks, lines.schema).select(
        "shard",
        text.alias("text"),
        F.octet_length(text).alias("size"),
        text.startswith(BYTE_ORDER_MARK).alias("mark"),
    )
    blocks_df.write.option("maxRecordsPerFile", 0).parquet(runs_path)

    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    source = _local_path(spark, runs_path)
    target = _local_path(spark, path)
    for shard in range(shards):
        open(_shard_path(target, shard), "xb").close()
    offsets_df = _stretches(
        spark.read.schema(blocks_df.schema).parquet(files.escape_glob(runs_path))
    )
    offsets_df.repartition(files.count_and_size(spark, runs_path)[0]).foreach(
        lambda run: _copy_run(run, source, target)
    )
    files.mark_complete(spark, path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into one ``line`` value per shard, preserving their order."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("shard", use_threads=False)
            .aggregate([("line", "list")])
        )
        concatenated = pc.binary_join(
            grouped["line_list"], pa.scalar("\n", batch["line"].type)
        )
        yield from pa.table(
            {"shard": grouped["shard"], "line": concatenated}
        ).to_batches()


def _stretches(runs_df: DataFrame) -> DataFrame:
    """Compute each run's write offsets in the shard files.

    Returns one row per run with its file ``name`` and a ``stretches`` array. Each element holds a ``shard``,
    a ``start`` byte offset and an ``opening`` prefix (a BOM or an empty string).
    """
    segments_df = runs_df.groupBy(
        F.col("_metadata.file_name").alias("name"), "shard"
    ).agg(
        F.sum("size").alias("size"),
        F.min_by("mark", "_metadata.row_index").alias("mark"),
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.split("name", "-")[1].cast("int")
    )
    # Readers strip a leading U+FEFF as a BOM. If it is part of the data, prepend another to preserve it.
    prefix = F.when(
        (F.row_number().over(shard_window) == 1) & F.col("mark"), BYTE_ORDER_MARK
    ).otherwise("")
    size = F.col("size") + F.octet_length("opening")
    offsets_df = segments_df.withColumn("opening", prefix).withColumn(
        "start", F.sum(size).over(shard_window) - size
    )
    return offsets_df.groupBy("name").agg(
        F.collect_list(F.struct("shard", "start", "opening")).alias("stretches")
    )


def _copy_run(run: Row, source: str, target: str) -> None:
    offsets = {shard: start for shard, start, _ in run.stretches}

    def write(shard: int, content: bytes) -> None:
        with open(_shard_path(target, shard), "r+b") as file:
            file.seek(offsets[shard])
            offsets[shard] += file.write(content)

    for shard, _, prefix in run.stretches:
        if prefix:
            write(shard, prefix.encode())
    with pq.ParquetFile(f"{source}/{run.name}") as run_file:
        for block in run_file.iter_batches(
            batch_size=1, columns=["shard", "text"], use_threads=False
        ):
            write(block["shard"][0].as_py(), block["text"][0].as_buffer())


def _local_path(spark: SparkSession, path: str) -> str:
    qualified_path = files.qualify_path(spark, path)
    return qualified_path.removeprefix(files.filesystem_uri(qualified_path))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/part-{shard:05d}-shard.txt"
