"""Read and write WARC 1.1 archives (ISO 28500), with one gzip member per record.

Each file is streamed by a single task using Arrow filesystems, which support shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    map_partition_slices,
    rows_to_columns,
    to_python,
)
from termloom.plans.joins import lookup_join
from termloom.plans.sized import checkpoint, scratch_path, repartition_small_input
from termloom.sources import files
from termloom.sources.files import resolve_arrow_path, open_bytes

# Below this size, a duplicate payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 128 << 20

RECORD_SCHEMA = (
    "file string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "date string, refers_to_id string, payload_bytes long, payload_digest string, digests_match boolean, payload binary"
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

READ_BYTES = 1 << 16
COMPRESSION_LEVEL = 4

_GZIP = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 26


def warc_round_trip(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's record metadata and resolved payload size and digest.

    :param output: a new directory for the archives. Defaults to a path in this run's scratch space.
    """
    pages = repartition_small_input(spark.read.parquet(f"{table_dir}/pages.parquet"))
    archives = write_warc(pages, output or scratch_path(spark, "warc"))
    records = resolve_revisits(read_warc(archives, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), twins AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM twins
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new `folder` and return the archive manifest: ``[file, records, bytes]``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the first page, ordered by id (nulls last) and URL, is written as a response and the others as
    revisits of it. Duplicate rows produce identical records. A null URL is written as ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Pages are never truncated. Other columns are ignored, regardless
    of name, and empty input produces a directory with no archives.

    Files are renamed to their final path only once complete, and task retries are idempotent. The ``_SUCCESS``
    marker is written last.
    """
    spark = pages.sparkSession
    files.require_not_exists(spark, folder)
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    uri = files.qualify_path(spark, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        members = (
            _format_page_record(date, **row)
            for batch in slices
            for row in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
            )
            yield rows_to_columns(
                [_write_archive(uri, name, first_member, members, archive_bytes)], 3
            )

    records = _with_originals(pages, min_revisit_bytes)
    archives = checkpoint(
        map_partition_slices(
            records, write_partition, "file string, records long, bytes long"
        )
    )
    files.mark_complete(spark, folder)
    return archives.frame


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``.warc.gz`` files at `path`, spread across partitions by size: ``[file, bytes]``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    archives = reader.load(files.to_glob_pattern(spark, path))
    return archives.select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def read_warc(
    archives: DataFrame, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the archives listed in the ``file`` column, returning one `RECORD_SCHEMA` row per record.

    ``offset`` and ``length`` locate the record's gzip member. ``payload_digest`` is the hex SHA-256 of the payload
    as read; revisits have no payload until `resolve_revisits` is applied. Corrupt framing or compression is an error.

    :param payloads: whether to return the payloads. If false, they are only measured and verified.
    :param strict: whether to raise on a digest mismatch. If false, it is only reported in ``digests_match``.
    """
    num_columns = RECORD_SCHEMA.count(",") + 1

    def read_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file in (file for rows in slices for file in to_python(rows["file"])):
            for batch in _batch_records(_read_validated_records(file, strict)):
                yield rows_to_columns(
                    [_row(file, record, valid, payloads) for record, valid in batch],
                    num_columns,
                )

    return map_partition_slices(
        archives.select("file").dropna(), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, and add that page's id as ``refers_to``.

    These columns are null if the referenced response is missing from `records`.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    checkpointed = checkpoint(records).frame
    revisits = checkpointed.where(is_revisit).drop(*payload_cols)

    revisit_counts = checkpoint(
        revisits.groupBy("refers_to_id").agg(F.count("*").alias("revisits"))
    )
    responses = checkpointed.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    originals = checkpoint(
        lookup_join(responses, revisit_counts, "refers_to_id").dropDuplicates(
            ["refers_to_id"]
        )
    )
    resolved = lookup_join(
        revisits, originals, "refers_to_id", "left", load="revisits"
    ).drop("revisits")
    return checkpointed.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``[page, payload, digest, original]``, where ``original`` is the first page with a duplicated payload."""
    page_id = F.col("page_id").cast("long")
    page = F.struct(
        page_id.isNull().alias("no_id"),
        page_id.alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = rows.where(F.length("payload") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = checkpoint(originals.where(F.col("copies") > 1))
    # Sort so that every task attempt writes identical files.
    return (
        lookup_join(rows, duplicates, "digest", "left")
        .drop("copies")
        .sortWithinPartitions("digest", "page")
    )


def _format_page_record(
    date: str, page: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    is_revisit = original is not None and original != page
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page: dict, digest: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    name = repr((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _write_archive(
    folder: str, name: str, first: bytes, rest: Iterator[bytes], limit: int
) -> tuple[str, int, int]:
    """Write the gzip member `first`, then members from `rest` until the file reaches `limit` bytes."""
    filesystem, path = resolve_arrow_path(folder)
    temp_path = f"{path}/_{name}.attempt-{TaskContext.get().taskAttemptId()}"
    record_count, size, member = 0, 0, first
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as out:
        while member:
            out.write(member)
            record_count, size = record_count + 1, size + len(member)
            member = next(rest, None) if size < limit else None
    filesystem.move(temp_path, f"{path}/{name}")
    return f"{folder}/{name}", record_count, size


def _read_validated_records(file: str, strict: bool) -> Iterator[tuple[Record, bool]]:
    try:
        with open_bytes(file, 8 * SLICE_BYTES) as stream:
            for record in read_records(stream):
                digests_match = record.digests_match
                if strict and not digests_match:
                    raise WarcError(
                        f"record at byte {record.offset}: a digest does not match"
                    )
                yield record, digests_match
    except WarcError as error:
        raise WarcError(f"{file}: {error}") from error


def _batch_records(
    records: Iterable[tuple[Record, bool]],
) -> Iterator[list[tuple[Record, bool]]]:
    batch, batch_bytes = [], 0
    for record, digests_match in records:
        batch.append((record, digests_match))
        batch_bytes += len(record.block)
        if batch_bytes >= SLICE_BYTES or len(batch) >= SLICE_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _row(
    file: str, record: Record, digests_match: bool, include_payload: bool
) -> tuple:
    field, payload = record.fields.get, record.payload
    page_id = (
        int(field("warc-page-id"))
        if re.fullmatch(r"-?[0-9]{1,19}", field("warc-page-id", ""))
        else None
    )
    return (
        file,
        record.offset,
        record.length,
        field("warc-record-id"),
        field("warc-type"),
        page_id,
        field("warc-target-uri"),
        field("warc-date"),
        field("warc-refers-to"),
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        digests_match,
        payload if include_payload else None,
    )


class WarcError(ValueError):
    """Raised when corrupt compression or framing prevents reading the next record, or a strict digest check fails."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: its gzip member's byte range, header fields keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header_end = re.search(rb"\r?\n\r?\n", self.block)
        return self.block[header_end.end() :] if header_end else b""

    @property
    def digests_match(self) -> bool:
        """Whether the declared digests match the content. A revisit's payload is stored elsewhere and not checked."""
        payload_digest = (
            None
            if self.fields.get("warc-type") == "revisit"
            else self.fields.get("warc-payload-digest")
        )
        return _matches(self.fields.get("warc-block-digest"), self.block) and _matches(
            payload_digest, self.payload
        )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting null fields and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), COMPRESSION_LEVEL, _GZIP
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Blocks are framed only by ``Content-Length``, so they may contain arbitrary bytes, including other records.
    """
    reader = _GzipMemberReader(stream)
    while reader.start_next():
        offset = reader.position
        try:
            fields, block = _read_record(reader)
        except (ValueError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error
        yield Record(offset, reader.position - offset, fields, block)


def _read_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    data = bytearray()
    while (header_bytes := data.find(_BLANK_LINE)) < 0:
        chunk = reader.inflate()
        if not chunk or len(data) > _MAX_HEADER_BYTES:
            raise ValueError("the header does not end")
        data += chunk
    fields = _parse_header(data[:header_bytes].decode(errors="replace"))
    start = header_bytes + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    while len(data) <= end + len(_BLANK_LINE) and (chunk := reader.inflate()):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise ValueError(
            "the gzip member does not end where Content-Length says that the record does"
        )
    return fields, bytes(memoryview(data)[start:end])


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    return fields


def _matches(expected_digest: str | None, data: bytes) -> bool:
    """Verify a digest such as ``sha1:<Base32>`` or ``sha256:<hex>``. Missing digests pass; unknown algorithms fail."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, in chunks of bounded size."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._taken = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP)

    @property
    def position(self) -> int:
        """The number of compressed bytes consumed so far."""
        return self._taken - len(self._pending)

    def start_next(self) -> bool:
        """Start reading the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP)
        return self._fill()

    def inflate(self) -> bytes:
        """Decompress the member's next chunk. Return empty bytes at its end, after the checksum has been verified."""
        while not self._inflater.eof:
            has_input = self._fill()
            chunk = self._inflater.decompress(self._pending, READ_BYTES)
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not has_input and not self._inflater.eof:
                raise ValueError("the file ends inside a gzip member")
        return b""

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(READ_BYTES)
            self._taken += len(self._pending)
        return bool(self._pending)
