"""Read and write sorted key-value text. Each line has space-separated keys, a tab, and comma-separated values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import hash_bucket
from termloom.plans.sized import scan_parallelism, store_in_chunks, tasks_for
from termloom.sources import files
from termloom.sources.shards import can_write_in_place, write_in_place
from termloom.sources.text import write_lines


@dataclass(frozen=True)
class TextLayout:
    """The schema and sort order of a text output.

    :param keys: string columns, which must not contain spaces or line breaks.
    :param values: numeric column names mapped to their data types.
    :param order: the sort key columns, which must uniquely identify a row. Strings sort by their UTF-8 bytes.
    """

    keys: Sequence[str]
    values: Mapping[str, str]
    order: Sequence[str]

    def format(self) -> Column:
        values = (F.col(name).cast("string") for name in self.values)
        return F.concat_ws(
            "\t", F.concat_ws(" ", *self.keys), F.concat_ws(",", *values)
        ).alias("line")

    def parse(self, line: Column) -> list[Column]:
        """Parse a line into typed columns. Non-numeric values become null."""
        # Keys may contain tabs, so split on the last tab.
        values = F.substring_index(line, "\t", -1)
        keys = F.left(line, F.length(line) - F.length(values) - 1)
        return [
            *(
                _extract_field(keys, " ", i, len(self.keys)).alias(name)
                for i, name in enumerate(self.keys)
            ),
            *(
                _extract_field(values, ",", i, len(self.values))
                .try_cast(data_type)
                .alias(name)
                for i, (name, data_type) in enumerate(self.values.items())
            ),
        ]


WORD_COUNTS = TextLayout(["word"], {"cnt": "bigint"}, order=["word"])
LETTER_COUNTS = TextLayout(["letter"], {"cnt": "bigint"}, order=["letter"])
PAIR_COUNTS = TextLayout(["w1", "w2"], {"cnt": "bigint"}, order=["w1", "w2"])
PAIR_SHARES = TextLayout(["w1", "w2"], {"rel_freq": "double"}, order=["w1", "w2"])
POSTINGS = TextLayout(
    ["term"], {"doc_id": "bigint", "weight": "double"}, order=["term", "doc_id"]
)


def write_sorted(
    rows: DataFrame, path: str, layout: TextLayout, n_rows: int | None = None
) -> None:
    """Write globally sorted rows, range-partitioned evenly across files in part-number order.

    :param n_rows: estimated row count, used to set the number of range partitions and scan tasks.
        If omitted, the session's settings apply.
    """
    spark = rows.sparkSession
    sorted_df = (
        rows.orderBy(*layout.order)
        if n_rows is None
        else _range_sort(rows, layout, n_rows)
    )
    with scan_parallelism(spark, tasks_for(spark, n_rows or 0)):
        write_lines(sorted_df.select(layout.format()), path)


def write_sharded(
    rows: DataFrame,
    path: str,
    layout: TextLayout,
    shards: int,
    n_rows: int | None = None,
) -> None:
    """Write exactly `shards` sorted files, hash-partitioned by term (the first key).

    Sorting and formatting use all cores. On a mounted file system, so does writing: each task writes its own byte
    range of every file. Other file systems allow one writer per file, so choose `shards` to suit the output size.

    :param n_rows: estimated row count, used to set the number of scan and sort tasks. If omitted,
        the rows are materialized and counted first.
    """
    spark = rows.sparkSession
    validate_shard_count(shards)
    files.require_not_exists(spark, path)
    if n_rows is None:
        materialized = store_in_chunks(
            rows.select(*dict.fromkeys([*layout.keys, *layout.values, *layout.order]))
        )
        rows = materialized.frame
        n_rows = materialized.rows
    lines = _range_sort(rows, layout, n_rows).select(
        shard_for_term(layout.keys[0], shards).alias("shard"), layout.format()
    )
    with scan_parallelism(spark, tasks_for(spark, n_rows)):
        if can_write_in_place(spark, path):
            write_in_place(lines, path, shards)
        else:
            indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
            write_lines(
                indexed_df.repartitionById(shards, "shard").sortWithinPartitions(
                    "place"
                ),
                path,
                min_files=shards,
            )


def shard_for_term(term: Column | str, shards: int) -> Column:
    """Return the shard ID that `write_sharded` assigns to a term."""
    return hash_bucket(shards, term)


def validate_shard_count(shards: int) -> None:
    if shards < 1:
        raise ValueError(f"the number of shards must be at least 1, not {shards}")


def read_output(
    spark: SparkSession, path: str, layout: TextLayout, with_shard: bool = False
) -> DataFrame:
    """Read a completed text output into typed columns, optionally including each row's shard ID."""
    _require_complete(spark, path)
    columns = layout.parse(F.col("value"))
    if with_shard:
        shard_id = F.substring_index(
            F.substring_index("_metadata.file_name", "-", 2), "-", -1
        )
        columns.append(shard_id.cast("int").alias("shard"))
    return spark.read.text(files.escape_glob(path)).select(*columns)


def list_shard_files(spark: SparkSession, path: str) -> list[str]:
    """Return the file paths of a completed sharded output, ordered by shard ID."""
    _require_complete(spark, path)
    names = [name for name in files.list_names(spark, path) if name.startswith("part-")]
    if not names or [int(name.split("-")[1]) for name in names] != list(
        range(len(names))
    ):
        raise FileNotFoundError(f"a shard is missing from {path}")
    return [f"{path}/{name}" for name in names]


def read_validated(
    spark: SparkSession, paths: Sequence[str], layout: TextLayout
) -> DataFrame:
    """Read the given text output files into typed columns, failing the job on a malformed line."""
    line = F.col("value")
    columns = layout.parse(line)
    is_valid = F.size(F.split(F.substring_index(line, "\t", -1), ",")) == len(
        layout.values
    )
    for i, column in enumerate(columns):
        is_valid &= (
            column != ""
            if i < len(layout.keys)
            else F.abs(column.cast("double")) < math.inf
        )
    check = F.when(is_valid, True).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), line))
    )
    return (
        spark.read.schema("value string")
        .text([files.escape_glob(path) for path in paths])
        .where(check)
        .select(*columns)
    )


def _range_sort(rows: DataFrame, layout: TextLayout, n_rows: int) -> DataFrame:
    """Range-partition and sort rows, scaling the partition count with `n_rows` to keep partition size bounded."""
    partitioned_df = rows.repartitionByRange(
        tasks_for(rows.sparkSession, n_rows), *layout.order
    )
    return partitioned_df.sortWithinPartitions(*layout.order)


def _require_complete(spark: SparkSession, path: str) -> None:
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete output at {path}")


def _extract_field(text: Column, separator: str, index: int, count: int) -> Column:
    return (
        text
        if count == 1
        else F.substring_index(
            F.substring_index(text, separator, index + 1), separator, -1
        )
    )
