"""Generate join keys that match terms at edit distance one, in time linear in the term length."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

CONTEXT_COLUMNS = ("context_high", "context_low")

_CODE_POINT_BITS = 21
_SLICE_BYTES = 1 << 18

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def edit_contexts(terms: DataFrame) -> DataFrame:
    """Replace each ``term`` with one context row per insertion point, character and pair of adjacent characters.

    A context is the prefix and suffix around the edit position, stored as a 128-bit hash in `CONTEXT_COLUMNS`. For an
    adjacent pair it also includes both characters, ignoring their order. Two distinct terms share a context if and
    only if they differ by one code point insertion, deletion or substitution, or by one adjacent transposition.
    """

    def generate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
                yield from generate_contexts(
                    [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
                )
            else:
                term_indices, *hash_halves = _hashed_contexts(batch["term"].to_pylist())
                passthrough = batch.drop_columns("term").take(term_indices)
                yield pa.record_batch(
                    [*passthrough.columns, *hash_halves],
                    [*passthrough.column_names, *CONTEXT_COLUMNS],
                )

    hash_fields = (StructField(name, LongType()) for name in CONTEXT_COLUMNS)
    return terms.mapInArrow(
        generate_contexts, StructType([*terms.drop("term").schema, *hash_fields])
    )


def _hashed_contexts(terms: list[str]) -> Iterator[np.ndarray]:
    """Yield three arrays: the term index of each context, then the two 64-bit halves of its hash.

    Prefix characters are hashed with their distance from the start of the term, and suffix characters with their
    distance from the end. A context hash is the sum of these, so cumulative sums give all of a term's contexts at once.
    """
    # A trailing space gives each term one array position per insertion point.
    code_points = np.frombuffer(
        " ".join([*terms, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    sizes = np.array([len(term) + 1 for term in terms])
    term_indices = np.repeat(np.arange(len(terms)), sizes)
    positions = np.arange(len(code_points))
    starts = (sizes.cumsum() - sizes)[term_indices]
    ends = sizes.cumsum()[term_indices]
    char_pos = positions[positions + 1 < ends]
    swap_pos = positions[positions + 2 < ends]
    yield term_indices[np.concatenate([positions, char_pos, swap_pos])]

    def hash_chars(distances: np.ndarray | int, seed: int) -> np.ndarray:
        return hash_array(
            seed << 56 | distances << _CODE_POINT_BITS | code_points
        ).view(np.int64)

    for seed in (1, 4):
        prefix_cumsum = np.append(0, hash_chars(positions - starts, seed).cumsum())
        suffix_cumsum = np.append(0, hash_chars(ends - positions, seed + 1).cumsum())
        prefix_hash = prefix_cumsum[positions] - prefix_cumsum[starts]
        suffix_hash = suffix_cumsum[ends] - suffix_cumsum[positions]
        char_hash = hash_chars(0, seed + 2)
        swap_hash = (
            prefix_hash[swap_pos]
            + char_hash[swap_pos]
            + char_hash[swap_pos + 1]
            + suffix_hash[swap_pos + 2]
        )
        yield np.concatenate(
            [
                prefix_hash + suffix_hash,
                prefix_hash[char_pos] + suffix_hash[char_pos + 1],
                swap_hash,
            ]
        )
