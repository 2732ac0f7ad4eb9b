"""Build the co-occurrence matrix sorted by term, from stripes that are shuffled once and merged once.

Sorting the aggregated cells would need a second shuffle, plus either a materialized copy or a second merge for the
sort's sampling pass. Instead, range boundaries are computed up front: a sample of pairs splits ``(w1, w2)`` into
balanced ranges, one per partition. A boundary may fall inside a stripe, so a frequent term is distributed across
partitions in proportion to its pairs.

Tasks pre-aggregate their pairs into partial stripes and split them at the boundaries. Spark sorts each partition's
stripes by term, spilling to disk if needed, and they are merged in a streaming pass. The output is ready to write.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.cooccurrence import (
    LinePairs,
    sum_by_key,
    buffers,
    run_starts,
    sum_spans,
)

# Number of pairs to sample per range, capped at MAX_SAMPLE in total.
SAMPLE_PER_RANGE = 2_000
MAX_SAMPLE = 1_000_000
# Merge the buffered stripes once they hold this many entries in total.
MERGE_ENTRIES = 1 << 18

# A stripe's following terms are space-delimited, and its counts are packed as contiguous 64-bit integers.
_STRIPE_SCHEMA = "part int, w1 binary, followers binary, counts binary"
_COUNT_BYTES = 8
# A cell's key packs two indices into a sorted vocabulary: w1 in the high bits and w2 in this many low bits.
_SECOND_TERM_BITS = 32
_SECOND_TERM_MASK = (1 << _SECOND_TERM_BITS) - 1

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sorted_pair_counts(lines: DataFrame) -> DataFrame:
    """Return ``[w1, w2, cnt]`` sorted by ``w1`` and ``w2`` in byte order, both within and across partitions.

    The lines are read three times and tokenized once. Each task holds a bounded buffer, plus at most the portion of
    one merged stripe that falls in its range.
    """
    pairs = LinePairs(lines)
    boundaries = sample_range_boundaries(pairs, pairs.tasks_for(pairs.estimate))

    def build_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_partial_stripes(spans, boundaries) for spans in buffers(batches))

    stripes = (
        pairs.spans()
        .mapInArrow(build_stripes, _STRIPE_SCHEMA)
        .repartitionById(len(boundaries) + 1, "part")
        .drop("part")
    )
    return stripes.sortWithinPartitions("w1").mapInArrow(
        merge_sorted, "w1 string, w2 string, cnt bigint"
    )


def sample_range_boundaries(pairs: LinePairs, n_ranges: int) -> pa.Table:
    """Return the ``[w1, w2]`` lower bound of every range except the first, in ascending order.

    Fewer boundaries are returned if there are few distinct pairs. The sample is deduplicated because repeated pairs
    are aggregated before the shuffle.
    """
    sampled_pairs = pairs.sample(min(n_ranges * SAMPLE_PER_RANGE, MAX_SAMPLE))
    sample = sampled_pairs.select(
        F.col("w1").cast("binary"), F.col("w2").cast("binary")
    ).toArrow()
    distinct_pairs = (
        sample.group_by(["w1", "w2"])
        .aggregate([])
        .sort_by([("w1", "ascending"), ("w2", "ascending")])
    )
    return distinct_pairs.take(
        np.unique(np.arange(n_ranges) * len(distinct_pairs) // n_ranges)[1:]
    )


def merge_sorted(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial stripes ``[w1, followers, counts]``, already sorted by ``w1``, into sorted cells."""
    buffered, remaining_capacity = [], MERGE_ENTRIES
    for batch in stripes:
        buffered.append(batch)
        remaining_capacity -= (
            pc.sum(pc.binary_length(batch["counts"]), min_count=0).as_py()
            // _COUNT_BYTES
        )
        if remaining_capacity <= 0:
            vocabulary, keys, counts = _merge_stripes(pa.concat_batches(buffered))
            # Later batches may hold more stripes for the last term, so carry its partial sums over to the next merge.
            last_start = np.searchsorted(keys, keys[-1] & ~_SECOND_TERM_MASK)
            yield _decode_cells(vocabulary, keys[:last_start], counts[:last_start])
            pending_stripe = _pack_stripes(
                vocabulary,
                keys[last_start:],
                counts[last_start:],
                np.zeros(1, np.int64),
            )
            buffered = [pa.record_batch(pending_stripe, batch.schema)]
            remaining_capacity = max(MERGE_ENTRIES, len(keys) - last_start)
    if buffered:
        yield _decode_cells(*_merge_stripes(pa.concat_batches(buffered)))


def _partial_stripes(spans: pa.RecordBatch, boundaries: pa.Table) -> pa.RecordBatch:
    cells = sum_spans(spans)
    term_arrays = [
        cells.vocabulary.cast(pa.binary()),
        *(column.combine_chunks() for column in boundaries.columns),
    ]
    vocabulary, (term_ids, boundary_w1_ids, boundary_w2_ids) = _dictionary_encode(
        term_arrays
    )
    keys = term_ids[cells.firsts] << _SECOND_TERM_BITS | term_ids[cells.seconds]
    order = np.argsort(keys)
    keys = keys[order]
    split_points = np.searchsorted(
        keys, boundary_w1_ids << _SECOND_TERM_BITS | boundary_w2_ids
    )
    starts = np.union1d(
        run_starts(keys >> _SECOND_TERM_BITS), split_points[split_points < len(keys)]
    )
    partition_ids = np.searchsorted(split_points, starts, "right").astype(np.int32)
    return pa.record_batch(
        {"part": partition_ids}
        | _pack_stripes(vocabulary, keys, cells.sums[order], starts)
    )


def _merge_stripes(stripes: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge stripes and return their sorted vocabulary, ascending cell keys and summed counts."""
    followers = pc.split_pattern(stripes["followers"], " ")
    vocabulary, (w1_ids, w2_ids) = _dictionary_encode(
        [stripes["w1"], followers.flatten()]
    )
    keys = (
        np.repeat(w1_ids, followers.value_lengths().to_numpy()) << _SECOND_TERM_BITS
        | w2_ids
    )
    counts = np.frombuffer(
        b"".join(stripes["counts"].to_numpy(zero_copy_only=False)), np.int64
    )
    return vocabulary, *sum_by_key(keys, counts)


def _dictionary_encode(
    term_arrays: list[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared vocabulary sorted in byte order, and each array encoded as indices into it."""
    encoded = pa.concat_arrays(term_arrays).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    term_ids = np.argsort(order)[encoded.indices.to_numpy()]
    return encoded.dictionary.take(order), np.split(
        term_ids, np.cumsum([len(array) for array in term_arrays[:-1]])
    )


def _pack_stripes(
    vocabulary: pa.Array, keys: np.ndarray, counts: np.ndarray, starts: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize cells into stripe columns, with one stripe beginning at each index in `starts`."""
    offsets = np.append(starts, len(keys)).astype(np.int32)
    count_buffers = [
        None,
        pa.py_buffer(offsets * _COUNT_BYTES),
        pa.py_buffer(np.ascontiguousarray(counts, np.int64)),
    ]
    return {
        "w1": vocabulary.take(keys[starts] >> _SECOND_TERM_BITS),
        "followers": pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, vocabulary.take(keys & _SECOND_TERM_MASK)
            ),
            b" ",
        ),
        "counts": pa.Array.from_buffers(pa.binary(), len(starts), count_buffers),
    }


def _decode_cells(
    vocabulary: pa.Array, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    terms = vocabulary.cast(pa.string())
    return pa.record_batch(
        {
            "w1": terms.take(keys >> _SECOND_TERM_BITS),
            "w2": terms.take(keys & _SECOND_TERM_MASK),
            "cnt": counts,
        }
    )
