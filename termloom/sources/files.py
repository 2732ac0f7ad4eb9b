"""File and directory utilities built on the Hadoop FileSystem API, supporting any path that Spark can read.

Python tasks cannot access that API, so they use Arrow's file systems instead: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import sys
import uuid
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_SUCCESS"
HIDING_MARKS = ("_", ".")
SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"
_STATUS_FIELDS = r"(?s)path=(.*?); isDirectory=(?:true|false; length=(\d+))"

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileEntry(NamedTuple):
    """A file or directory entry. `path` excludes the scheme and host; `n_bytes` is None for directories."""

    path: str
    n_bytes: int | None


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape glob characters if the literal path exists, since Spark readers treat paths as glob patterns."""
    return escape_glob(path) if exists(spark, path) else path


def escape_glob(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    if not _matches(spark, path):
        raise FileNotFoundError(f"input does not exist: {path}")


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def filesystem_uri(path: str) -> str:
    """Return the scheme and host of a qualified path."""
    return re.match(SCHEME_AND_HOST, path)[0]


def get_entry(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the entry at a literal path (no glob expansion), or None if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        _status_to_entry(filesystem.getFileStatus(hadoop_path))
        if filesystem.exists(hadoop_path)
        else None
    )


def folder_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return _statuses_to_entries(spark, filesystem.listStatus(hadoop_path))


def count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path or glob pattern."""
    filesystem, _ = resolve_hadoop_path(spark, path)
    summaries = [
        filesystem.getContentSummary(status.getPath())
        for status in _matches(spark, path)
    ]
    return sum(summary.getFileCount() for summary in summaries), sum(
        summary.getLength() for summary in summaries
    )


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex[:12]}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to `n_bytes` from the start of a file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    require_not_exists(spark, new_path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    create_empty(spark, f"{folder}/{COMPLETE_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified, unescaped Hadoop path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def can_open(path: str) -> bool:
    """Return whether Arrow can connect to the file system of a qualified path and has permission to access it."""
    try:
        filesystem, arrow_path = resolve_arrow_path(path)
        filesystem.get_file_info(arrow_path)
    except (OSError, pa.ArrowException):
        return False
    return True


class Store:
    """An Arrow file system client for one scheme and host, which a task can reuse across paths."""

    def __init__(self, scheme_and_host: str):
        self._filesystem, root = resolve_arrow_path(f"{scheme_and_host}/")
        # Arrow treats the bucket name as part of the path.
        self._top = root.rstrip("/")

    def entries(self, folder: str) -> list[FileEntry]:
        return [
            FileEntry(
                info.path.removeprefix(self._top),
                None if info.type == FileType.Directory else info.size or 0,
            )
            for info in self._filesystem.get_file_info(FileSelector(self._top + folder))
        ]

    def open(self, path: str) -> pa.NativeFile:
        return self._filesystem.open_input_file(self._top + path)


def open_bytes(path: str, buffer_bytes: int | None = None) -> pa.NativeFile:
    """Open a raw byte stream without inferring compression from the file extension."""
    filesystem, arrow_path = resolve_arrow_path(path)
    return filesystem.open_input_stream(
        arrow_path, compression=None, buffer_size=buffer_bytes
    )


def _matches(spark: SparkSession, path: str) -> list[JavaObject]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, to_glob_pattern(spark, path))
    return list(filesystem.globStatus(hadoop_path) or [])


def _status_to_entry(status: JavaObject) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(
        path.removeprefix(filesystem_uri(path)),
        None if status.isDirectory() else status.getLen(),
    )


def _statuses_to_entries(spark: SparkSession, statuses: JavaObject) -> list[FileEntry]:
    """Convert a Hadoop ``FileStatus`` array by parsing its string form, using one JVM call instead of four per entry.

    The string format can vary by file system, so fall back to per-entry calls if the parsed count does not match.
    """
    statuses_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
    fields = re.findall(_STATUS_FIELDS, statuses_text)
    if len(fields) != len(statuses):
        return [_status_to_entry(status) for status in statuses]
    return [
        FileEntry(
            path.removeprefix(filesystem_uri(path)), int(length) if length else None
        )
        for path, length in fields
    ]
