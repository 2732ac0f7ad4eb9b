"""Helpers for running NumPy and Arrow code on small slices of documents while passing other columns through."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
# This is also the sort key, with null ids last.
DOC_KEY_COLUMNS = ("rank", "text_hash")
NULL_ID_RANK = 2**63 - 1

# Intermediate arrays use tens of bytes per byte of text, so slices are kept small. A row is never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * SLICE_BYTES

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def key_columns() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions from ``doc_id`` and ``text``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return [rank.alias("rank"), F.xxhash64("text").alias("text_hash")]


def pack_metadata(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack every column of `docs` except ``text`` into the struct ``stowed``, returning ``[text, stowed, *columns]``."""
    metadata_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return docs.select(
        F.make_valid_utf8("text").alias("text"),
        F.struct(*metadata_cols).alias("stowed"),
        *columns,
    )


def unpack_metadata(packed: DataFrame, original: DataFrame) -> DataFrame:
    """Reverse `pack_metadata`, restoring the columns and column order of `original`."""
    return packed.select(
        *(
            name if name == "text" else F.col("stowed")[name].alias(name)
            for name in original.columns
        )
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply `func`, which returns columns matching `schema`, to each slice of rows.

    Input columns listed in `keep` are prepended to the output; `func` must then return one row per input row.
    """
    return map_slices_stateful(df, lambda: func, schema, keep)


def map_slices_stateful(
    df: DataFrame,
    factory: Callable[[], Callable[[pa.RecordBatch], Sequence]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stateful variant of `map_slices`: each task calls `factory` once to create its own mapping function."""
    passthrough_fields = [df.schema[name] for name in keep]

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        func = None
        for batch in slices:
            func = func or factory()
            yield [*(batch[name] for name in keep), *func(batch)]

    return map_partition_slices(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def map_partition_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Call `func` with an iterator over each partition's slices; it yields sequences of columns matching `schema`.

    Spark sends Python batches of up to 64 MB. This lowers that limit unless the session sets it explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        ):
            yield record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def coalesce_slices(
    slices: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate slices into batches of at least `min_bytes` bytes. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in slices:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_by_key(
    slices: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split slices wherever the integer column `key_col` changes value, yielding ``(key, slice)`` pairs."""
    for batch in slices:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        ):
            yield int(keys[start]), batch[start:end]


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_to_columns(rows: Sequence[Sequence], width: int) -> list[list]:
    """Transpose rows of `width` values into columns."""
    return [[row[col_index] for row in rows] for col_index in range(width)]


def to_python(values: pa.Array) -> list:
    """Like ``to_pylist``, but several times faster. Structs become tuples, and null lists become empty."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(to_python, values.flatten())))
    if pa.types.is_list(values.type):
        items = to_python(values.flatten())
        return [
            items[start:end] for start, end in pairwise(list_offsets(values).tolist())
        ]
    return (
        values.to_pylist()
        if values.null_count
        else values.to_numpy(zero_copy_only=False).tolist()
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths of consecutive segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > SLICE_ROWS or (
        batch.num_rows > 1 and batch.nbytes > SLICE_BYTES
    ):
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
