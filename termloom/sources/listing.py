"""Distributed recursive file listing into a DataFrame.

Spark's built-in listing collects every path on the driver, skips empty files and some unusual names, and includes some
hidden files. Here, each task lists its assigned directories plus a limited number of subdirectories, and returns the
rest to be redistributed in the next pass. A small tree needs one task, a large one uses the whole cluster, and each
directory is listed once. Glob patterns are evaluated in the same traversal, pruning directories that cannot match.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.sized import Sized, checkpoint
from termloom.sources import files
from termloom.sources.files import HIDING_MARKS, FileEntry, Store
from termloom.sources.patterns import PathPattern

# Maximum number of directories a task lists in addition to those assigned to it.
SPARE_FOLDERS = 64
_BATCH_ROWS = 10_000

_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
    }
)

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ListingEntry(NamedTuple):
    """A file, or a directory still to be listed (`file_name` and `n_bytes` are None)."""

    path: str
    #: None for an intermediate directory that is only traversed to reach glob matches
    folder: str | None
    file_name: str | None = None
    n_bytes: int | None = None


def list_files(
    spark: SparkSession, path: str, by_tasks: bool = True, **totals: Column
) -> Sized:
    """Recursively list the non-hidden files for a path or `PathPattern` and checkpoint the result.

    The columns are ``[path, folder, file_name, n_bytes]``. ``path`` excludes the scheme and host. ``folder`` is the
    file's directory relative to the input or matched directory, and is empty at the top level. Files and
    subdirectories starting with ``_`` or ``.`` are skipped without being opened. A file that matches a pattern in
    several ways is listed once. By default, the driver only resolves the root.

    :param by_tasks: whether to list on executors. If Arrow cannot access the file system, set to False to list on
        the driver through Hadoop.
    :param totals: aggregates to compute over the files.
    """
    qualified_path = files.qualify_path(spark, path)
    store = files.filesystem_uri(qualified_path)
    if root := files.get_entry(spark, qualified_path):
        pattern = None
        roots = (
            [_ListingEntry(root.path, "")]
            if root.n_bytes is None
            else list(_filter_visible([root], ""))
        )
    else:
        pattern = PathPattern(qualified_path.removeprefix(store))
        root = files.get_entry(spark, store + pattern.base)
        roots = (
            [_ListingEntry(root.path, None)] if root and root.n_bytes is None else []
        )

    if by_tasks:
        listing = _list_distributed(spark, store, roots, pattern, totals)
    else:
        entries = _walk(
            roots,
            pattern,
            lambda folder: files.folder_entries(spark, store + folder),
            math.inf,
        )
        listing = checkpoint(_to_dataframe(spark, entries), **totals)
    if not listing.rows:
        # An empty directory is valid input, but a pattern with no matches is an error.
        files.require_input(spark, path)
    return listing


def _list_distributed(
    spark: SparkSession,
    store: str,
    roots: list[_ListingEntry],
    pattern: PathPattern | None,
    totals: dict[str, Column],
) -> Sized:
    max_extra_dirs = SPARE_FOLDERS
    parallelism = spark.sparkContext.defaultParallelism

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_roots = [
            _ListingEntry(**row) for batch in batches for row in batch.to_pylist()
        ]
        return _to_record_batches(
            _walk(task_roots, pattern, Store(store).entries, max_extra_dirs)
        )

    def run_pass(roots_df: DataFrame) -> Sized:
        return checkpoint(
            roots_df.mapInArrow(list_partition, roots_df.schema),
            _folders=F.count_if(is_dir),
            **totals,
        )

    is_dir = F.col("file_name").isNull()
    passes = [run_pass(_to_dataframe(spark, roots))]
    while n_pending := passes[-1].totals["_folders"]:
        passes.append(
            run_pass(
                passes[-1]
                .frame.where(is_dir)
                .repartition(min(n_pending, 4 * parallelism), "path")
            )
        )
    if len(passes) == 1:
        return passes[0]
    return checkpoint(
        reduce(DataFrame.union, (result.frame for result in passes)).where(~is_dir),
        **totals,
    )


def _walk(
    roots: list[_ListingEntry],
    pattern: PathPattern | None,
    list_dir: Callable[[str], Iterable[FileEntry]],
    max_extra_dirs: float,
) -> Iterator[_ListingEntry]:
    """Traverse `roots` and up to `max_extra_dirs` subdirectories breadth-first.

    Yields the files first, followed by any directories still to be listed.
    """
    yield from (entry for entry in roots if entry.file_name is not None)
    pending_dirs = deque(entry for entry in roots if entry.file_name is None)
    remaining_listings = len(pending_dirs) + max_extra_dirs
    while pending_dirs and remaining_listings:
        parent = pending_dirs.popleft()
        remaining_listings = remaining_listings - 1
        entries = list_dir(parent.path)
        for entry in (
            _filter_matching(entries, pattern)
            if parent.folder is None
            else _filter_visible(entries, parent.folder)
        ):
            if entry.file_name is None:
                pending_dirs.append(entry)
            else:
                yield entry
    yield from pending_dirs


def _filter_matching(
    entries: Iterable[FileEntry], pattern: PathPattern
) -> Iterator[_ListingEntry]:
    for entry in entries:
        if pattern.matches(entry.path):
            yield from (
                [_ListingEntry(entry.path, "")]
                if entry.n_bytes is None
                else _filter_visible([entry], "")
            )
        elif entry.n_bytes is None and pattern.leads_on(entry.path):
            yield _ListingEntry(entry.path, None)


def _filter_visible(
    entries: Iterable[FileEntry], folder: str
) -> Iterator[_ListingEntry]:
    for path, n_bytes in entries:
        name = path.rpartition("/")[2]
        if name.startswith(HIDING_MARKS):
            continue
        yield (
            _ListingEntry(path, f"{folder}/{name}".lstrip("/"))
            if n_bytes is None
            else _ListingEntry(path, folder, name, n_bytes)
        )


def _to_dataframe(spark: SparkSession, found: Iterable[_ListingEntry]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches(_to_record_batches(found), _SCHEMA)
    )


def _to_record_batches(found: Iterable[_ListingEntry]) -> Iterator[pa.RecordBatch]:
    found = iter(found)
    while rows := list(islice(found, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), _SCHEMA)
