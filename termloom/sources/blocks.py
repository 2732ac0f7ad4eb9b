"""Read text files as line-aligned byte blocks, decompressing them if needed. Runs on executors."""

from __future__ import annotations

import codecs
import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from termloom.sources.files import Store


class CompressionFormat(NamedTuple):
    """The file extensions, magic byte signature and Arrow codec of a compression format.

    :param is_chunked: whether the format uses Hadoop's separately compressed chunks rather than a single stream.
    """

    extensions: tuple[str, ...]
    signature: bytes
    codec: str
    is_chunked: bool = False


# The signatures include Snappy's native framing format so that such files are rejected rather than read as plain text.
COMPRESSIONS = (
    CompressionFormat(("bz2",), rb"BZh[1-9](1AY&SY|\x17rE8P\x90)", "bz2"),
    CompressionFormat(("deflate",), rb"\x78[\x01\x5e\x9c\xda]", "gzip"),
    CompressionFormat(("gz", "gzip"), rb"\x1f\x8b", "gzip"),
    CompressionFormat(("lz4",), rb"\x04\x22\x4d\x18", "lz4"),
    CompressionFormat(
        ("lz4",), rb"[\x00-\x7f]...\x00|\x00...\Z", "lz4_raw", is_chunked=True
    ),
    CompressionFormat(
        ("snappy",),
        rb"[\x00-\x7f]...\x00|\x00...\Z|\xff\x06\x00\x00",
        "snappy",
        is_chunked=True,
    ),
    CompressionFormat(("zst", "zstd"), rb"\x28\xb5\x2f\xfd", "zstd"),
)
EXTENSIONS = sorted(
    {extension for compression in COMPRESSIONS for extension in compression.extensions}
)
SIGNATURE_BYTES = 10

BLOCK_BYTES = 256 << 10
_PROBE_BYTES = 16 << 10
_LINE_ENDING = re.compile(rb"\r\n?|\n")

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSplit(NamedTuple):
    """An input split covering the lines that start in the byte range [`start`, `end`) of a file.

    :param n_bytes: the file size at listing time.
    :param extension: the file extension if it is one of `EXTENSIONS`. Such files are read as a single split.
    :param by_hadoop: whether to defer to Spark's reader if the file is actually compressed.
    """

    path: str
    n_bytes: int
    start: int
    end: int
    extension: str | None
    by_hadoop: bool


def detect_compression(
    extension: str | None, header: bytes
) -> CompressionFormat | None:
    """Return the compression format matching both the extension and the magic bytes, or None."""
    candidates = (
        compression
        for compression in COMPRESSIONS
        if extension in compression.extensions
    )
    return next(
        (
            compression
            for compression in candidates
            if re.match(compression.signature, header, re.DOTALL)
        ),
        None,
    )


def read_split(store: Store, split: FileSplit) -> Iterator[bytes]:
    """Yield a split as line-aligned blocks, stripping any byte order mark at the start of the file.

    Data appended to an uncompressed file after listing is ignored, so that task retries read the same bytes.
    """
    try:
        with store.open(split.path) as file:
            blocks = _align_to_lines(_read_content(file, split))
            yield next(blocks).removeprefix(b"" if split.start else codecs.BOM_UTF8)
            yield from blocks
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"cannot read {split.path}: {error}") from error


def _read_content(file: pa.NativeFile, split: FileSplit) -> Iterable[bytes]:
    if file.size() < split.n_bytes:
        raise OSError("it has shrunk since it was listed")
    compression = split.extension and detect_compression(
        split.extension, file.read_at(SIGNATURE_BYTES, 0)
    )
    if not compression:
        start = _find_line_start(file, split.start, split.end)
        end = (
            _find_line_start(file, split.end, split.n_bytes)
            if start < split.end
            else start
        )
        stream = file.get_stream(start, end - start)
    elif split.by_hadoop:
        return []
    elif compression.is_chunked:
        buffered = pa.BufferedInputStream(
            file.get_stream(0, split.n_bytes), BLOCK_BYTES
        )
        return _decompress_chunks(buffered, pa.Codec(compression.codec))
    else:
        stream = pa.CompressedInputStream(
            file.get_stream(0, split.n_bytes), compression.codec
        )
    return iter(partial(stream.read, BLOCK_BYTES), b"")


def _decompress_chunks(stream: pa.NativeFile, codec: pa.Codec) -> Iterator[bytes]:
    """Decompress a Hadoop block-compressed stream.

    Each block is prefixed with its uncompressed length, and each chunk within it with its compressed length.
    """

    def read_exactly(n_bytes: int) -> bytes:
        data = stream.read(n_bytes)
        if len(data) < n_bytes:
            raise OSError("it ends within a chunk")
        return data

    def read_length(first_byte: bytes) -> int:
        if first_byte >= b"\x80":
            raise OSError("it is not laid out in Hadoop's chunks")
        return int.from_bytes(first_byte + read_exactly(3), "big")

    while first_byte := stream.read(1):
        remaining_bytes = read_length(first_byte)
        while remaining_bytes:
            data = _decompress_chunk(
                read_exactly(read_length(read_exactly(1))), codec, remaining_bytes
            )
            remaining_bytes -= len(data)
            yield data


def _decompress_chunk(chunk: bytes, codec: pa.Codec, max_bytes: int) -> bytes:
    """Decompress one chunk. Arrow does not report the output size, so binary search for the smallest that works."""

    def fits_in_buffer(n_bytes: int) -> bool:
        try:
            codec.decompress(chunk, n_bytes)
        except (OSError, pa.ArrowException):
            return False
        return True

    # Most Hadoop blocks contain a single chunk, in which case the search can be skipped.
    size = (
        bisect_left(range(max_bytes), True, key=fits_in_buffer)
        if fits_in_buffer(max_bytes - 1)
        else max_bytes
    )
    return codec.decompress(chunk, size, asbytes=True)


def _find_line_start(file: pa.NativeFile, place: int, limit: int) -> int:
    """Return the offset of the first line starting at or after byte offset `place`, capped at `limit`."""
    if place == 0:
        return 0
    for offset in range(place - 1, limit - 1, _PROBE_BYTES):
        # Read one extra byte to check whether a trailing CR is part of a CRLF.
        line_ending = _LINE_ENDING.search(file.read_at(_PROBE_BYTES + 1, offset))
        if line_ending and line_ending.start() < _PROBE_BYTES:
            return min(offset + line_ending.end(), limit)
    return limit


def _align_to_lines(content: Iterable[bytes]) -> Iterator[bytes]:
    pending = []
    for data in content:
        if boundary := max(data.rfind(b"\n"), data.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*pending, data[:boundary]])
            pending = []
        pending.append(data[boundary:])
    yield b"".join(pending)
