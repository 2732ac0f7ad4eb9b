"""
Remove passages that are exact or near duplicates of earlier documents, using seed-chain-align matching.

1. Use every word n-gram as a seed. Seeds are short enough that the edits allowed in a passage cannot break them all.
2. Join each seed to its first occurrence in the corpus. A passage in a million documents therefore produces a
   million matches rather than a million squared.
3. Group a document's matches against each source into collinear chains, with gap penalties.
4. Fetch the words around each chain in fixed-size pages and align them.
5. A chain that yields no passage is a *fragment*, such as a shared line or quotation. Matching only its first
   occurrence can miss two later documents that share a whole passage. Those documents also share nearby words that
   the first one lacks. Key these words by their projected position in the first document, and use them as seeds for
   another pass from step 2.

Each seed has at most one match per pass, so the work stays linear however many documents share a line.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import (
    DOC_KEY_COLUMNS,
    NULL_ID_RANK,
    lengths_to_offsets,
    coalesce_slices,
    key_columns,
    map_slices,
    map_partition_slices,
    pack_metadata,
    rows_to_columns,
    to_python,
    unpack_metadata,
)
from termloom.llm.bundles import RecordBundler
from termloom.llm.chaining import Match, align, find_collinear_chains
from termloom.llm.words import Words, merge_ranges, ngram_hashes, permute_uint64
from termloom.plans.joins import lookup_join, salted_join
from termloom.plans.sized import Sized, checkpoint, repartition_small_input

MIN_WORDS = 50
SEED_WORDS = 8
MIN_IDENTITY = 0.8

# Unless a passage needs them to qualify, it excludes gaps of more than MAX_EDIT unmatched words, and leading or
# trailing matches shorter than EDGE_WORDS, which may be coincidental.
MAX_EDIT = 6
EDGE_WORDS = 3
# N-gram size for seeds near a fragment. Edits shift their positions, so positions are bucketed by CELL_WORDS.
NEARBY_SEED_WORDS = 2
CELL_WORDS = 16

# Words are fetched in pages of 64. Documents are aligned in parts of 4,096 words, which bounds the row size.
PAGE_BITS = 6
PART_BITS = 12
# Approximate number of seeds a task holds in memory at once.
GROUP_SEEDS = 1 << 20

# `place` is a word's global offset in corpus order: the document index in the high bits, its position in the low bits.
# Seeds are hash-partitioned by `group`, and their matches are sent to the `home` group of the originating batch.
# Seeds with a known `source` go directly to `home`.
_SEED = np.dtype(
    [("group", "i4"), ("home", "i4"), ("hash", "i8"), ("place", "i8"), ("source", "i8")]
)
_MATCH = np.dtype([("group", "i4"), ("tag", "i4"), ("place", "i8"), ("source", "i8")])
_UNKNOWN = -1
# A word is serialized as its hash, and a seed as its hash and global offset.
_WORD_BYTES, _SEED_BYTES = 4, 16

_Range = tuple[int, int]
# Page id -> (document rank, word hashes).
_Pages = Mapping[int, tuple[int, bytes]]
# (start word, exclusive end word, source rank, fraction of matching words).
_Passage = tuple[int, int, int, float]

_PASSAGES = "array<struct<start: int, end: int, source_id: long, identity: double>>"
_PLANS = "part long, chains array<binary>, stretches array<struct<start: long, end: long>>, wanted array<long>"
_ALIGNED = f"rank long, text_hash long, passages {_PASSAGES}, seeds binary"

# Floating-point tolerance, so that a ratio exactly at the threshold still passes.
_ROUNDING = 1e-6


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier document, and report the removed spans."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return find_duplicate_passages(docs)


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    min_identity: float = MIN_IDENTITY,
) -> DataFrame:
    """Return ``[doc_id, text, n_words, n_removed_words, passages]`` per input row, with duplicate passages removed.

    A passage has at least `min_words` words, of which at least the fraction `min_identity` appear in the same order in
    an earlier document. Words are split on ASCII whitespace and compared by hash, with A-Z lower-cased. No sequence of
    `min_words` words remains intact in two documents. Duplicates within a single document are kept.

    Seeds have at most `seed_words` words, and fewer if `min_identity` cannot guarantee an intact n-gram of that size:
    four by default. If a passage's seeds also occur before its source, the source is found through the fragments that
    both share with the earlier documents. This can fail if the passage is edited and its seeds are only scattered
    common phrases, or if it has also been removed from its source.

    ``passages`` lists each removed span as zero-based, end-exclusive code point offsets into the original text, with
    its source id and fraction of matching words. Overlapping passages are merged and take the metadata of the longest.

    Documents are ordered by id, nulls last, with ties broken by text hash. Rows with the same id and text count as
    one document and get the same result. Null text stays null and has zero words. Texts are never truncated.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    deduped = _remove_passages(
        docs.select("doc_id", "text"), _Search(min_words, seed_words, min_identity)
    )
    return deduped.select(
        "stowed.doc_id", "text", "n_words", "n_removed_words", "passages"
    )


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    min_identity: float = MIN_IDENTITY,
) -> DataFrame:
    """Deduplicate the text of `docs` as in `find_duplicate_passages`, dropping rows that had every word removed."""
    deduped = _remove_passages(docs, _Search(min_words, seed_words, min_identity))
    return unpack_metadata(
        deduped.where(
            (F.col("n_removed_words") < F.col("n_words")) | (F.col("n_words") == 0)
        ),
        docs,
    )


def _remove_passages(docs: DataFrame, search: _Search) -> DataFrame:
    passages = _find_passages(
        docs.select(*key_columns(), F.make_valid_utf8("text").alias("text")), search
    )
    joined = lookup_join(
        pack_metadata(docs, *key_columns()), passages, DOC_KEY_COLUMNS, "left"
    ).select("stowed", "text", "passages")
    schema = f"n_words long, text string, n_removed_words long, passages {_PASSAGES}"
    return map_slices(joined, _remove_passages_from_batch, schema, keep=["stowed"])


def _find_passages(texts: DataFrame, search: _Search) -> Sized:
    """Return ``[rank, text_hash, passages]`` for documents with duplicate passages, with positions in words."""
    corpus, position_bits = _index_and_hash_documents(
        texts.where(F.octet_length("text") >= 2 * search.min_words - 1)
    )
    search = replace(search, position_bits=position_bits)
    seed_input = corpus.frame.select("doc", "words")
    n_seeds = corpus.totals["words"]
    all_passages = None
    for _ in range(search.most_passes):
        plans = _chain_shared_seeds(seed_input, n_seeds, search)
        if all_passages is not None and not plans.rows:
            break
        aligned = map_slices(
            _with_pages(plans.frame, corpus.frame, position_bits),
            search.align,
            _ALIGNED,
        )
        aligned = checkpoint(
            aligned, seeds=F.zeroifnull(F.sum(F.octet_length("seeds") / _SEED_BYTES))
        )
        passages = aligned.frame.select(
            *DOC_KEY_COLUMNS, F.explode("passages").alias("passage")
        )
        all_passages = (
            passages if all_passages is None else all_passages.union(passages)
        )
        seed_input = aligned.frame.select("seeds")
        n_seeds = aligned.totals["seeds"]
        if not n_seeds:
            break
        search = replace(search, is_first_pass=False)
    return checkpoint(
        all_passages.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list("passage").alias("passages")
        )
    )


def _index_and_hash_documents(texts: DataFrame) -> tuple[Sized, int]:
    """Return the distinct documents as ``[doc, rank, text_hash, words]``, and the position bits in a global offset.

    ``doc`` is an index in document order, and ``words`` holds a 32-bit hash of each word.
    """
    keys = texts.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    # The generated ids are ordered but not consecutive: each partition reserves 33 bits for its row numbers.
    partition = F.shiftright("id", 33)
    row = F.col("id") % (1 << 33)
    aggregates = {
        "rows": F.max("rows"),
        "n_bytes": F.max("n_bytes"),
        "partition": F.max(partition),
        "row": F.max(row),
    }
    sorted_keys = keys.orderBy(*DOC_KEY_COLUMNS).withColumn(
        "id", F.monotonically_increasing_id()
    )
    keys = checkpoint(
        sorted_keys, **{name: F.zeroifnull(expr) for name, expr in aggregates.items()}
    )
    maxima = keys.totals
    position_bits = min(
        62 - ((maxima["partition"] + 1) * (maxima["row"] + 1)).bit_length(), 32
    )
    if maxima["n_bytes"] >> position_bits:
        raise ValueError(
            f"a text of {maxima['n_bytes']} bytes is too long for a corpus of {keys.rows} documents"
        )

    doc_indices = keys.select(
        *DOC_KEY_COLUMNS, "rows", (partition * (maxima["row"] + 1) + row).alias("doc")
    )
    indexed = lookup_join(texts, doc_indices, DOC_KEY_COLUMNS, load="rows")
    if maxima["rows"] > 1:
        indexed = indexed.where(F.col("rows") == 1).union(
            indexed.where(F.col("rows") > 1).distinct()
        )

    def hash_words(rows: pa.RecordBatch) -> list[list]:
        words = Words.of(rows["text"])
        return [
            [
                doc_hashes.tobytes()
                for doc_hashes in np.split(
                    words.hashes().astype(np.uint32), words.bounds[1:-1]
                )
            ]
        ]

    hashed = map_slices(
        indexed, hash_words, "words binary", keep=["doc", *DOC_KEY_COLUMNS]
    )
    return (
        checkpoint(
            hashed, words=F.zeroifnull(F.sum(F.octet_length("words") / _WORD_BYTES))
        ),
        position_bits,
    )


def _chain_shared_seeds(
    seed_input: DataFrame, n_seeds: float, search: _Search
) -> Sized:
    """Join the seeds of the checkpointed `seed_input` to their first occurrences, and chain the matches into `_PLANS`.

    Each task processes its rows in batches. To avoid hot keys, only a seed's first occurrence in a batch is shuffled
    to its hash group. The others point to that occurrence and are resolved to its source in the batch's home group.
    """
    n_groups = max(
        math.ceil(n_seeds / GROUP_SEEDS),
        seed_input.sparkSession.sparkContext.defaultParallelism,
    )
    # Assign home groups to batches round-robin. A stride coprime to n_groups visits every group.
    stride = next(
        candidate
        for candidate in count(seed_input.rdd.getNumPartitions())
        if math.gcd(candidate, n_groups) == 1
    )
    seed_bundler = RecordBundler(_SEED, n_groups)
    match_bundler = RecordBundler(_MATCH, n_groups)
    # The low 32 hash bits collide for about one in 4,000 seeds in a group, and a false match simply fails to align.
    # Later passes have few seeds but several per offset, so they keep the high 32 bits as a tag.
    hash_mask, seed_bytes = (
        (0xFFFFFFFF, _WORD_BYTES) if search.is_first_pass else (-1, _SEED_BYTES)
    )

    def emit_seeds(slices: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        home_groups = count(TaskContext.get().partitionId(), stride)
        for home_group, batch in zip(
            home_groups, coalesce_slices(slices, GROUP_SEEDS * seed_bytes)
        ):
            hashes, offsets = search.seeds(batch)
            first_offsets = _min_by_key(hashes, offsets)
            is_first = first_offsets == offsets
            records = np.empty(len(offsets), _SEED)
            records["group"] = np.where(is_first, hashes >> 32, home_group) % n_groups
            records["hash"] = np.where(is_first, hashes, hashes >> 32 << 32) & hash_mask
            records["home"], records["place"] = home_group % n_groups, offsets
            records["source"] = np.where(is_first, _UNKNOWN, first_offsets)
            yield records

    def emit_matches(slices: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for group in seed_bundler.groups(slices):
            sources = np.where(
                group["source"] == _UNKNOWN,
                _min_by_key(group["hash"], group["place"]),
                group["source"],
            )
            duplicates = np.flatnonzero(sources != group["place"])
            fields = [
                group["home"][duplicates],
                group["hash"][duplicates] >> 32,
                group["place"][duplicates],
                sources[duplicates],
            ]
            yield np.asarray(np.rec.fromarrays(fields, _MATCH))

    def build_plans(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for group in match_bundler.groups(slices):
            offsets = group["place"]
            sources = group["source"]
            tags = permute_uint64(group["tag"].astype(np.uint64), 0).view("q")
            source_indices = (
                pc.index_in(sources + tags, pa.array(offsets + tags))
                .fill_null(_UNKNOWN)
                .to_numpy()
            )
            yield search.plans(
                offsets,
                np.where(source_indices == _UNKNOWN, sources, sources[source_indices]),
            )

    return checkpoint(
        map_partition_slices(
            match_bundler.shuffle(
                seed_bundler.shuffle(seed_input, emit_seeds), emit_matches
            ),
            build_plans,
            _PLANS,
        )
    )


def _min_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    minima = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(minima, codes, np.ascontiguousarray(values))
    return minima[codes]


def _with_pages(plans: DataFrame, corpus: DataFrame, position_bits: int) -> DataFrame:
    """Join each plan to the pages of word hashes it requests, returning ``[part, chains, stretches, pages]``.

    Each page is built once however many plans request it, and the join is salted for hot pages.
    """
    page_bytes = _WORD_BYTES << PAGE_BITS
    page_index_bits = position_bits - PAGE_BITS

    def extract_pages(rows: pa.RecordBatch) -> list[list]:
        pages = [
            (
                page_id,
                rank,
                text_hash,
                words[
                    (start := page_id % (1 << page_index_bits) * page_bytes) : start
                    + page_bytes
                ],
            )
            for rank, text_hash, words, page_ids in zip(*map(to_python, rows.columns))
            for page_id in page_ids
        ]
        return rows_to_columns(pages, 4)

    requests = plans.select("part", F.explode("wanted").alias("page"))
    requests_by_doc = requests.groupBy(
        F.shiftright("page", page_index_bits).alias("doc")
    )
    requested_docs = lookup_join(
        corpus,
        checkpoint(requests_by_doc.agg(F.collect_set("page").alias("pages"))),
        "doc",
    )
    pages = map_slices(
        requested_docs.drop("doc"),
        extract_pages,
        "page long, rank long, text_hash long, words binary",
    )
    pages_by_part = (
        salted_join(requests, pages, ["page"])
        .groupBy("part")
        .agg(F.collect_list(F.struct(*pages.columns)))
    )
    return plans.drop("wanted").join(
        pages_by_part.toDF("part", "pages").hint("merge"), "part"
    )


class _Excerpt(NamedTuple):
    """A contiguous slice of a document's word hashes, starting at the global offset `place`."""

    rank: int
    place: int
    words: np.ndarray


@dataclass(frozen=True)
class _Search:
    """Configuration and executor-side steps for one search pass."""

    min_words: int
    seed_words: int
    min_identity: float
    position_bits: int = 32
    is_first_pass: bool = True

    def __post_init__(self):
        if not 0 < 2 * self.seed_words <= self.min_words:
            raise ValueError("a passage must be at least twice as long as a seed")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1")

    @cached_property
    def _worst_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Per passage length, the minimum matching word count and the maximum number of runs edits can split it into."""
        lengths = np.arange(self.min_words, 2 * self.min_words)
        min_matched = np.ceil(lengths * self.min_identity - _ROUNDING).astype(int)
        return min_matched, lengths - min_matched + 1

    @cached_property
    def first_seed_words(self) -> int:
        min_matched, max_runs = self._worst_passages
        return min(self.seed_words, math.ceil((min_matched / max_runs).min()))

    @cached_property
    def fragment_words(self) -> int:
        """Seed coverage, in words, below which a match is treated as coincidental. A valid passage always reaches it."""
        (min_matched, max_runs), loss_per_run = (
            self._worst_passages,
            self.first_seed_words - 1,
        )
        return min(
            2 * self.first_seed_words,
            int((min_matched - loss_per_run * max_runs).min()) + loss_per_run,
        )

    @property
    def most_passes(self) -> int:
        """Maximum number of passes. Each but the last extends a match by one fragment, until it reaches passage length."""
        return math.ceil(self.min_words / self.fragment_words)

    def seeds(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return seed hashes and global offsets: all n-grams on the first pass, then the previous pass's output seeds."""
        if not self.is_first_pass:
            return tuple(
                np.frombuffer(b"".join(to_python(rows["seeds"])), np.int64)
                .reshape(-1, 2)
                .T
            )
        word_counts = pc.binary_length(rows["words"]).to_numpy() // _WORD_BYTES
        hashes = ngram_hashes(
            np.frombuffer(b"".join(to_python(rows["words"])), np.uint32),
            self.first_seed_words,
        )
        seed_counts = np.where(
            word_counts >= self.min_words, word_counts - self.first_seed_words + 1, 0
        )
        positions = np.arange(seed_counts.sum()) - np.repeat(
            lengths_to_offsets(seed_counts)[:-1], seed_counts
        )
        offsets = (
            np.repeat(rows["doc"].to_numpy() << self.position_bits, seed_counts)
            + positions
        )
        return (
            hashes.view(np.int64)[
                np.repeat(lengths_to_offsets(word_counts)[:-1], seed_counts) + positions
            ],
            offsets,
        )

    def plans(self, offsets: np.ndarray, sources: np.ndarray) -> list[list]:
        """Build the `_PLANS` columns from seed matches. The input must hold all matches of each document it covers."""
        chains = defaultdict(list)
        window_ranges = defaultdict(list)
        required_pages = defaultdict(set)
        is_cross_doc = offsets >> self.position_bits != sources >> self.position_bits
        runs = [
            (
                start >> PART_BITS,
                source >> self.position_bits,
                (start, source + start - offset, end - start),
            )
            for offset, source, length in self._telling_runs(
                offsets[is_cross_doc], sources[is_cross_doc]
            ).tolist()
            for start, end in _split_range_by_part(offset, offset + length)
        ]
        for (part, _), group in groupby(sorted(runs), itemgetter(0, 1)):
            for chain in find_collinear_chains(map(itemgetter(2), group)):
                chains[part].append(np.array(chain).tobytes())
                required_pages[part].update(*map(self._pages_around, _extent(chain)))
        for starts in self._recurring_windows(offsets) if self.is_first_pass else ():
            for start, end in _split_range_by_part(*starts):
                window_ranges[start >> PART_BITS].append(
                    (start, end + self.min_words - 1)
                )
                required_pages[start >> PART_BITS].update(
                    self._pages_around((start, end + self.min_words - 1))
                )
        return rows_to_columns(
            [
                (part, chains[part], window_ranges[part], sorted(required_pages[part]))
                for part in sorted(required_pages)
            ],
            4,
        )

    def _telling_runs(self, offsets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Merge overlapping matches into ``[place, source, length]`` runs, dropping short, isolated ones.

        Most matches are just common phrases. A run is significant if it covers enough words, alone or with another run
        from the same source that lies within one passage length and is shifted by less than half of that.
        """
        length = self.first_seed_words if self.is_first_pass else NEARBY_SEED_WORDS
        min_coverage = self.fragment_words if self.is_first_pass else 2 * length
        order = np.lexsort([sources, offsets, sources >> self.position_bits])
        offsets, shifts = offsets[order], (sources - offsets)[order]
        is_start, is_end = _run_boundary_masks(
            (np.diff(offsets) > length) | (np.diff(shifts) != 0), len(offsets)
        )
        starts = offsets[is_start]
        ends = offsets[is_end] + length
        shifts = shifts[is_start]

        is_significant = ends - starts >= min_coverage
        left = np.arange(len(starts) - 1)
        right = np.arange(1, len(starts))
        while len(left):
            distance = starts[right] - starts[left]
            drift = np.abs(shifts[right] - shifts[left])
            is_near = (
                (distance >= 0)
                & (distance < self.min_words)
                & (drift >> (self.position_bits - 1) == 0)
            )
            coverage = (
                ends[right] - starts[left] - np.maximum(starts[right] - ends[left], 0)
            )
            is_valid_pair = (
                is_near & (2 * drift < self.min_words) & (coverage >= min_coverage)
            )
            is_significant[left[is_valid_pair]] = is_significant[
                right[is_valid_pair]
            ] = True
            can_advance = is_near & (right + 1 < len(starts))
            left = left[can_advance]
            right = right[can_advance] + 1
        return np.column_stack([starts, starts + shifts, ends - starts])[is_significant]

    def _recurring_windows(self, offsets: np.ndarray) -> list[_Range]:
        """Return the ranges of start offsets of `min_words` windows with too few unseen seeds to form a fragment."""
        offsets = np.sort(offsets)
        min_matches = self.min_words - self.fragment_words + 1
        last_offsets = offsets[min_matches - 1 :]
        starts = last_offsets + self.first_seed_words - self.min_words
        ends = offsets[: len(last_offsets)] + 1
        starts = np.maximum(
            starts, last_offsets >> self.position_bits << self.position_bits
        )
        starts, ends = starts[starts < ends], ends[starts < ends]
        is_start, is_end = _run_boundary_masks(starts[1:] > ends[:-1], len(starts))
        return list(zip(starts[is_start].tolist(), ends[is_end].tolist()))

    def align(self, rows: pa.RecordBatch) -> list[list]:
        """Execute each alignment plan and return the `_ALIGNED` columns: its passages and the seeds for the next pass."""
        results = []
        for part, packed_chains, window_ranges, page_rows in zip(
            *map(to_python, rows.columns)
        ):
            pages = {page_id: (rank, words) for page_id, rank, _, words in page_rows}
            chains = [
                np.frombuffer(chain, np.int64).reshape(-1, 3).tolist()
                for chain in packed_chains
            ]
            passages, removed_ranges = self._passages_along(pages, chains)
            seeds = [
                self._nearby_seeds(
                    *(self._excerpt(pages, span) for span in _extent(chain)), chain
                )
                for chain in chains
                if _count_matched_words(chain) >= self.fragment_words
                and not _is_within_any_range(_extent(chain)[0], removed_ranges)
            ]
            for remaining in (
                remaining
                for span in window_ranges
                for remaining in self._uncut(span, removed_ranges)
            ):
                seeds.append(
                    self._window_seeds(self._excerpt(pages, remaining), *remaining)
                )

            key = next(
                key
                for page_id, *key, _ in page_rows
                if page_id >> (PART_BITS - PAGE_BITS) == part
            )
            doc_start = part << PART_BITS >> self.position_bits << self.position_bits
            doc_passages = [
                (start - doc_start, end - doc_start, *rest)
                for start, end, *rest in _merge_passages(passages)
            ]
            results.append(
                (
                    *key,
                    doc_passages,
                    b"".join(seed_array.tobytes() for seed_array in seeds),
                )
            )
        return rows_to_columns(results, 4)

    def _passages_along(
        self, pages: _Pages, chains: Sequence[Sequence[Match]]
    ) -> tuple[list[_Passage], list[_Range]]:
        """Return the passages and the ranges to remove, aligning longer chains first and skipping redundant ones."""
        passages, removed_ranges, cache = [], [], {}
        for chain in sorted(
            chains, key=lambda chain: (-_count_matched_words(chain), chain)
        ):
            own, source = (self._excerpt(pages, extent) for extent in _extent(chain))
            if _is_within_any_range(
                (own.place, own.place + len(own.words)), removed_ranges
            ):
                continue
            relative_chain = tuple(
                (pos - own.place, source_pos - source.place, length)
                for pos, source_pos, length in chain
            )
            # Memoize alignments, since highly repetitive text produces the same input at every word.
            cache_key = own.words.tobytes(), source.place, relative_chain
            if cache_key not in cache:
                cache[cache_key] = list(
                    self._accepted(
                        self._matched(own.words, source.words, relative_chain)
                    )
                )
            for start, end, identity in cache[cache_key]:
                if not _is_within_any_range(
                    span := (own.place + start, own.place + end), removed_ranges
                ):
                    passages.append((*span, source.rank, identity))
                    removed_ranges = merge_ranges([*removed_ranges, span])
        return passages, removed_ranges

    def _matched(
        self, words: np.ndarray, source_words: np.ndarray, chain: Sequence[Match]
    ) -> list[_Range]:
        """Align along `chain` and return the ranges of `words` that match the source."""
        text = tuple(words.tolist())
        source_text = tuple(source_words.tolist())
        # Prefilter before aligning: around most fragments, too few words are shared even ignoring order.
        is_shared = np.frombuffer(bytes(map(set(source_text).__contains__, text)), bool)
        prefix_scores = np.concatenate([[0], (is_shared - self.min_identity).cumsum()])
        if not (
            prefix_scores[self.min_words :] + _ROUNDING
            >= np.minimum.accumulate(prefix_scores)[: -self.min_words]
        ).any():
            return []
        if (
            Counter(text) & Counter(source_text)
        ).total() + _ROUNDING < self.min_identity * self.min_words:
            return []
        return merge_ranges(
            (pos, pos + length) for pos, _, length in align(text, source_text, chain)
        )

    def _accepted(self, matched: Sequence[_Range]) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, identity)`` for each qualifying passage formed by the matched ranges."""
        prefix_sums = [0, *accumulate(end - start for start, end in matched)]

        def build_passage(first: int, last: int) -> tuple[int, int, float] | None:
            start = matched[first][0]
            end = matched[last][1]
            n_matched = prefix_sums[last + 1] - prefix_sums[first]
            qualifies = (
                end - start >= self.min_words
                and n_matched + _ROUNDING >= self.min_identity * (end - start)
            )
            return (start, end, n_matched / (end - start)) if qualifies else None

        for first, last in _dense_groups(matched, self.min_words, self.min_identity):
            anchors = [
                i
                for i in range(first, last + 1)
                if matched[i][1] - matched[i][0] >= EDGE_WORDS
            ] or [first, last]
            first = next(
                i for i in range(anchors[0], first - 1, -1) if build_passage(i, last)
            )
            last = next(
                i for i in range(anchors[-1], last + 1) if build_passage(first, i)
            )
            for i in range(first, last):
                if (
                    matched[i + 1][0] - matched[i][1] > MAX_EDIT
                    and build_passage(first, i)
                    and build_passage(i + 1, last)
                ):
                    yield build_passage(first, i)
                    first = i + 1
            yield build_passage(first, last)

    def _nearby_seeds(
        self, own: _Excerpt, source: _Excerpt, fragment: Sequence[Match]
    ) -> np.ndarray:
        """Return ``[hash, place]`` seeds for the n-grams near a fragment that are absent from the source excerpt."""
        (start, end), _ = _extent(fragment)
        hashes = ngram_hashes(own.words, NEARBY_SEED_WORDS)
        offsets = own.place + np.arange(len(hashes))
        margin = self.min_words - self.first_seed_words
        source_hashes = set(ngram_hashes(source.words, NEARBY_SEED_WORDS).tolist())
        is_in_source = np.frombuffer(
            bytes(map(source_hashes.__contains__, hashes.tolist())), bool
        )
        is_seed = ~is_in_source & (offsets >= start - margin) & (offsets < end + margin)
        hashes = hashes[is_seed]
        offsets = offsets[is_seed]
        starts, source_starts, _ = np.array(fragment).T
        source_offsets = (
            offsets
            + (source_starts - starts)[np.searchsorted(starts[1:], offsets, "right")]
        )
        return np.column_stack(
            [
                permute_uint64(
                    hashes + (source_offsets // CELL_WORDS).view(np.uint64), 0
                ).view(np.int64),
                offsets,
            ]
        )

    def _window_seeds(self, own: _Excerpt, start: int, end: int) -> np.ndarray:
        """Return ``[hash, place]`` seeds that chain each `min_words` window to its first exact occurrence."""
        hashes = ngram_hashes(
            own.words[start - own.place : end - own.place], self.min_words
        )
        offsets = start + np.arange(len(hashes))
        seed_columns = (
            [permute_uint64(hashes, shift).view(np.int64), offsets + shift]
            for shift in (0, NEARBY_SEED_WORDS)
        )
        return np.concatenate([np.column_stack(columns) for columns in seed_columns])

    def _uncut(self, span: _Range, removed_ranges: Sequence[_Range]) -> list[_Range]:
        """Subtract the sorted, disjoint `removed_ranges` from `span`, keeping remainders of at least `min_words`."""
        bounds = [
            span[0],
            *(
                min(max(bound, span[0]), span[1])
                for removed in removed_ranges
                for bound in removed
            ),
            span[1],
        ]
        return [
            (start, end)
            for start, end in zip(bounds[0::2], bounds[1::2])
            if end - start >= self.min_words
        ]

    def _in_sight(self, words: _Range) -> _Range:
        """Pad a range on both sides with enough context for a passage and its edits."""
        (start, end), margin = words, math.ceil(self.min_words / self.min_identity)
        return (
            max(start - margin, start >> self.position_bits << self.position_bits),
            end + margin,
        )

    def _pages_around(self, words: _Range) -> range:
        start, end = self._in_sight(words)
        return range(start >> PAGE_BITS, ((end - 1) >> PAGE_BITS) + 1)

    def _excerpt(self, pages: _Pages, span: _Range) -> _Excerpt:
        (start, end), page_ids = self._in_sight(span), self._pages_around(span)
        words = np.frombuffer(
            b"".join([pages[page_id][1] for page_id in page_ids]), np.uint32
        )
        return _Excerpt(
            pages[page_ids[0]][0],
            start,
            words[start - (page_ids[0] << PAGE_BITS) :][: end - start],
        )


def _run_boundary_masks(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run-start and run-end masks for `size` items, given a mask of the breaks between adjacent items."""
    return np.append(True, breaks)[:size], np.append(breaks, True)[:size]


def _split_range_by_part(start: int, end: int) -> Iterator[_Range]:
    """Split a range of global offsets at part boundaries."""
    for part in range(start >> PART_BITS, ((end - 1) >> PART_BITS) + 1):
        yield max(start, part << PART_BITS), min(end, (part + 1) << PART_BITS)


def _count_matched_words(chain: Sequence[Match]) -> int:
    return sum(map(itemgetter(2), chain))


def _is_within_any_range(words: _Range, ranges: Sequence[_Range]) -> bool:
    return any(start <= words[0] and words[1] <= end for start, end in ranges)


def _extent(chain: Sequence[Match]) -> tuple[_Range, _Range]:
    """Return the ranges that a chain spans in the text and in the source."""
    (start, source_start, _), (last_start, last_source_start, length) = (
        chain[0],
        chain[-1],
    )
    return (start, last_start + length), (source_start, last_source_start + length)


def _last_index_at_least(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the index of the last value at or above each threshold, or -1 if there is none."""
    return (
        len(values)
        - 1
        - np.searchsorted(np.maximum.accumulate(values[::-1]), thresholds - _ROUNDING)
    )


def _dense_groups(
    ranges: Sequence[_Range], min_span: int, min_density: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each maximal group of ranges that meets `min_span` and `min_density`.

    Density is the covered fraction of a group's span. The ranges must be sorted and disjoint, and the groups are too.
    """
    if not ranges:
        return
    starts, ends = np.array(ranges).T
    prefix_sums = lengths_to_offsets(ends - starts)
    prev_last = -1
    for first, last in enumerate(
        _last_index_at_least(
            prefix_sums[1:] - min_density * ends,
            prefix_sums[:-1] - min_density * starts,
        ).tolist()
    ):
        if first > prev_last and ends[last] - starts[first] >= min_span:
            yield first, last
            prev_last = last


def _group_ranges(
    ranges: Sequence[tuple], gap: int
) -> Iterator[tuple[_Range, list[tuple]]]:
    """Apply `merge_ranges` to ``(start, end, ...)`` tuples, yielding each merged range with its member tuples."""
    pending = sorted(ranges, reverse=True)
    for start, end in merge_ranges((entry[:2] for entry in ranges), gap):
        members = []
        while pending and pending[-1][0] < end:
            members.append(pending.pop())
        yield (start, end), members


def _merge_passages(passages: Sequence[_Passage]) -> list[_Passage]:
    """Merge overlapping or adjacent passages, keeping the source and identity of the longest in each group."""
    return [
        (*span, *min(members, key=lambda p: p[0] - p[1])[2:])
        for span, members in _group_ranges(passages, 0)
    ]


def _remove_passages_from_batch(rows: pa.RecordBatch) -> list:
    words, results = Words.of(rows["text"]), []
    for row_index, (text, passages) in enumerate(
        zip(to_python(rows["text"]), to_python(rows["passages"]))
    ):
        merged = _merge_passages(passages)
        spans = words.character_spans(row_index, (p[:2] for p in merged))
        output_passages = [
            (*span, None if p[2] == NULL_ID_RANK else p[2], p[3])
            for span, p in zip(spans, merged)
        ]
        n_removed = sum(end - start for start, end, *_ in merged)
        results.append(
            (_remove_spans(text, spans) if spans else text, n_removed, output_passages)
        )
    return [words.counts, *rows_to_columns(results, 3)]


def _remove_spans(text: str, spans: Sequence[_Range]) -> str:
    """Remove `spans` from `text`, rejoining with a newline if the adjacent whitespace had one and a space otherwise."""
    whitespace = " \t\n\v\f\r"
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    segments = [text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
    parts = [segments[0]]
    for segment in segments[1:]:
        before = parts[-1].rstrip(whitespace)
        after = segment.lstrip(whitespace)
        adjacent_whitespace = (
            parts[-1][len(before) :] + segment[: len(segment) - len(after)]
        )
        separator = (
            ("\n" if "\n" in adjacent_whitespace else " ") if before and after else ""
        )
        parts[-1:] = [before, separator, after]
    return "".join(parts)
