"""Byte-level BPE encoding and decoding, using the `tokenizers` library to apply the merges."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from termloom.llm.batches import (
    lengths_to_offsets,
    list_offsets,
    map_slices_stateful,
    to_python,
)
from termloom.plans.sized import repartition_small_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern of GPT-2-style tokenizers. Each match is a piece, and no token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-task cache limits: the number of pieces, and the total size of their token ids in bytes.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_BYTES = 16 << 20

_TOKEN_ID_DTYPE = np.dtype("<i4")


def bpe_round_trip(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    docs_df = repartition_small_input(
        spark.read.parquet(f"{table_dir}/documents.parquet")
    )
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return decode(encode(docs_df, vocabulary, offsets=False), vocabulary).select(
        "doc_id",
        (F.length("packed_ids") / _TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `RANK_FILE` from `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: itself if printable and not whitespace, otherwise a code point from U+0100 up."""
    printable = {
        byte: chr(byte)
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    }
    unprintable = [byte for byte in range(256) if byte not in printable]
    return printable | {
        byte: chr(256 + index) for index, byte in enumerate(unprintable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merges in priority order, and the split pattern. Tokens use the `bytes_to_unicode` alphabet."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Derive the merges from token ranks, which also serve as token ids.

        Whenever rank-based merging produces a token, it applies the same merges as it would to that token's bytes
        in isolation. Each token therefore needs only its final merge.
        """
        byte_encoder = bytes_to_unicode()
        ids = {
            token.decode("latin-1").translate(byte_encoder): rank
            for token, rank in ranks.items()
        }
        if not ids.keys() >= set(byte_encoder.values()):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        last_merges = (
            _find_last_merge(token, ids) for token in sorted(ids, key=ids.get)
        )
        return cls(ids, [pair for pair in last_merges if len(pair) == 2], pattern)


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> tuple[str, ...]:
    parts = list(token)
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, math.inf), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs_df` into ``[doc_id, n_tokens, ids]``, plus ``[starts, ends]`` if `offsets` is set.

    Offsets are zero-based, end-exclusive code point positions. If a character is split across tokens, each token's
    span covers the whole character. No special tokens are added. Null text is treated as empty; null and duplicate
    document ids pass through. Text is never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.

    :param verify: whether to decode the ids immediately and fail if the result differs from the input text.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ids, vocabulary.merges, vocabulary.pattern)
    )
    schema = "n_tokens long, ids array<int>" + (
        ", starts array<int>, ends array<int>" if offsets else ""
    )
    texts_df = docs_df.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_slices_stateful(
        texts_df,
        lambda: _Encoder(Vocabulary(*broadcast_vocab.value), offsets, verify),
        schema,
        ["doc_id"],
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``[doc_id, ids]`` row into ``[doc_id, packed_ids, bytes, text]``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers. Token bytes are concatenated before UTF-8 decoding,
    which restores characters split across tokens. If the ids start or end mid-character, ``bytes`` keeps the
    fragment and ``text`` contains U+FFFD. A null list is treated as empty; an unknown id raises an error.
    """
    broadcast_ids = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.ids)
    ids_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))
    decoded_df = map_slices_stateful(
        ids_df,
        lambda: _Decoder(broadcast_ids.value),
        "packed_ids binary, bytes binary",
        keep=["doc_id"],
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("bytes").cast("string"))
    )


class _Encoder:
    """Encodes batches of text. Most pieces repeat, so only cache misses are sent to the tokenizer."""

    def __init__(self, vocabulary: Vocabulary, offsets: bool, verify: bool):
        self.tokenizer = Tokenizer(
            models.BPE(
                vocabulary.ids, vocabulary.merges, ignore_merges=True, cache_capacity=0
            )
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.split = regex.compile(vocabulary.pattern).findall
        self.offsets = offsets
        self.decoder = _Decoder(vocabulary.ids) if verify else None
        self.cache: dict[str, bytes] = {}
        self.cached_bytes = 0

        tokens = _token_bytes(vocabulary.ids).fill_null(b"")
        self.n_bytes = np.array([len(token) for token in to_python(tokens)], np.int32)
        bounds = lengths_to_offsets(self.n_bytes)
        is_continuation_byte = (
            np.frombuffer(b"".join([*to_python(tokens), b"\0"]), np.uint8) >> 6 == 0b10
        )
        self.characters_begun = np.diff(
            lengths_to_offsets(~is_continuation_byte)[bounds]
        ).astype(np.int32)
        self.starts_inside = is_continuation_byte[bounds[:-1]]

    def __call__(self, rows: pa.RecordBatch) -> list:
        texts = rows["text"].fill_null("")
        pieces = [self.split(text) for text in to_python(texts)]
        self._learn(set(chain.from_iterable(pieces)))
        packed_ids = [
            b"".join(map(self.cache.__getitem__, doc_pieces)) for doc_pieces in pieces
        ]
        token_counts = [
            len(id_bytes) // _TOKEN_ID_DTYPE.itemsize for id_bytes in packed_ids
        ]
        ids = np.frombuffer(b"".join(packed_ids), _TOKEN_ID_DTYPE)
        bounds = lengths_to_offsets(token_counts)
        flat_columns = (
            [ids, *self._character_offsets(ids, bounds)] if self.offsets else [ids]
        )
        list_columns = [
            pa.ListArray.from_arrays(bounds, values) for values in flat_columns
        ]
        if self.decoder and not self.decoder.to_bytes(list_columns[0]).equals(
            texts.cast(pa.large_binary())
        ):
            raise ValueError(
                "a text does not decode to itself; the split pattern must match all of every text"
            )
        return [token_counts, *list_columns]

    def _learn(self, pieces: set[str]) -> None:
        if len(self.cache) > MAX_CACHED_PIECES or self.cached_bytes > MAX_CACHED_BYTES:
            self.cache, self.cached_bytes = {}, 0
        uncached_pieces = list(pieces.difference(self.cache))
        if not uncached_pieces:
            return
        (encoding,) = self.tokenizer.encode_batch_fast(
            [uncached_pieces], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        piece_bounds = lengths_to_offsets(
            [len(piece.encode()) for piece in uncached_pieces]
        )
        packed_bounds = (
            np.searchsorted(lengths_to_offsets(self.n_bytes[ids]), piece_bounds)
            * _TOKEN_ID_DTYPE.itemsize
        )
        packed_ids = ids.tobytes()
        self.cache.update(
            zip(
                uncached_pieces,
                (
                    packed_ids[start:end]
                    for start, end in pairwise(packed_bounds.tolist())
                ),
            )
        )
        self.cached_bytes += len(packed_ids)

    def _character_offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        char_offsets = lengths_to_offsets(self.characters_begun[ids])
        doc_starts = np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        return (
            char_offsets[:-1] - doc_starts - self.starts_inside[ids],
            char_offsets[1:] - doc_starts,
        )


class _Decoder:
    def __init__(self, ids: Mapping[str, int]):
        self.tokens = _token_bytes(ids)

    def __call__(self, rows: pa.RecordBatch) -> list:
        decoded = self.to_bytes(rows["ids"])
        packed_ids = pa.py_buffer(
            rows["ids"].flatten().to_numpy().astype(_TOKEN_ID_DTYPE)
        )
        return [
            _to_binary_array(
                packed_ids, list_offsets(rows["ids"]) * _TOKEN_ID_DTYPE.itemsize
            ),
            decoded,
        ]

    def to_bytes(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self.tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError(
                f"not a token id: {id_lists.flatten().filter(tokens.is_null())[0]}"
            )
        _, token_bounds, data = tokens.buffers()
        return _to_binary_array(
            data, np.frombuffer(token_bounds, np.int64)[list_offsets(id_lists)]
        )


def _to_binary_array(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data]
    )


def _token_bytes(ids: Mapping[str, int]) -> pa.Array:
    """Return each token's raw bytes, indexed by id, by inverting `bytes_to_unicode`. Unused ids are null."""
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    return pa.array(
        map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
    )
