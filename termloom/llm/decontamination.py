"""Benchmark decontamination using an Aho-Corasick automaton over dictionary-encoded words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import hash_bucket
from termloom.llm.batches import (
    lengths_to_offsets,
    map_slices,
    map_slices_stateful,
    pack_metadata,
    rows_to_columns,
    to_python,
    unpack_metadata,
)
from termloom.llm.words import ALPHANUMERIC, Words, merge_ranges
from termloom.plans.joins import lookup_join
from termloom.plans.sized import Sized, checkpoint, repartition_small_input

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / ONE_WORD_IN of its words are covered by a match.
ONE_WORD_IN = 20
# Maximum bytes of benchmark text per automaton. Each task needs about 200 bytes of memory per byte of text.
AUTOMATON_BYTES = 2 << 20
# Long benchmark texts are split into overlapping chunks of this many windows.
_STRETCH_WINDOWS = 1024
# The smallest code points that UTF-8 encodes in one, two, three and four bytes.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)

_RANGES = "array<struct<start: int, end: int>>"
_HITS = f"n_words long, n_hit long, hit_words {_RANGES}, spans {_RANGES}, items array<string>"


def benchmark_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark items and whether it is contaminated."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    benchmark = spark.read.parquet(f"{table_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents UNION ALL SELECT item_id, text, true FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id::VARCHAR AS item, words, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), runs AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (SELECT id, item, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run)) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = ONE_WORD_IN,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``[doc_id, n_words, n_hit, items, spans, contaminated]`` for each row of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram of `window`
    words in a benchmark text is a search pattern; a shorter text is matched as a whole. ``n_hit`` counts the words
    covered by any match, ``spans`` gives their positions in the original text as zero-based, end-exclusive code point
    offsets, and ``items`` lists the ids of the matched items, sorted as strings.

    Null or empty text has no words, and long text is never truncated. Null and duplicate document ids are passed
    through. Benchmark rows with the same id form one item; an item with a null id still produces hits but is not
    listed. Other columns are ignored regardless of name. An empty benchmark produces no hits, and an empty `docs`
    produces no rows.

    :param benchmark: ``item_id`` and the text columns in `fields`, such as a question and its answer.
    :param automaton_bytes: a benchmark with more text than this is sharded across several automata, at the cost of one
        scan of the documents per shard. Only the hits are stored between scans, and the result is the same.
    """
    hits = _scan_for_hits(
        pack_metadata(docs.select("doc_id", "text")),
        _stretches(benchmark, fields, window),
        window,
        automaton_bytes,
    )
    contaminated = _is_contaminated(max_words_per_hit).alias("contaminated")
    return hits.select(
        "stowed.doc_id", "n_words", "n_hit", "items", "spans", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = ONE_WORD_IN,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    hits = _scan_for_hits(
        pack_metadata(docs),
        _stretches(benchmark, fields, window),
        window,
        automaton_bytes,
    )
    return unpack_metadata(hits.where(~_is_contaminated(max_words_per_hit)), docs)


def _is_contaminated(max_words_per_hit: int) -> Column:
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * max_words_per_hit >= F.col("n_words")
    )


def _stretches(benchmark: DataFrame, fields: Sequence[str], window: int) -> Sized:
    """Split a benchmark into distinct ``[stretch, item]`` rows, where ``stretch`` is a chunk of space-joined words."""

    def split_into_chunks(rows: pa.RecordBatch) -> list[list]:
        words = Words.of(rows["text"], ALPHANUMERIC)
        tokens = to_python(words.strings())
        chunks = [
            (
                b" ".join(
                    tokens[start : min(start + _STRETCH_WINDOWS + window - 1, text_end)]
                ),
                item,
            )
            for item, text_start, text_end in zip(
                to_python(rows["item"]), words.bounds, words.bounds[1:]
            )
            if text_end > text_start
            for start in range(
                text_start, max(text_end - window, text_start) + 1, _STRETCH_WINDOWS
            )
        ]
        return rows_to_columns(chunks, 2)

    text = F.explode(F.array(*map(F.make_valid_utf8, fields))).alias("text")
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), text)
    return checkpoint(
        map_slices(texts, split_into_chunks, "stretch binary, item string").distinct()
    )


def _scan_for_hits(
    docs: DataFrame, chunks: Sized, window: int, automaton_bytes: int
) -> DataFrame:
    """Add the `_HITS` columns to documents prepared by `pack_metadata`."""
    n_shards = max(math.ceil(chunks.bytes / automaton_bytes), 1)

    def scan_shard(rows: DataFrame, shard: int, keep: Sequence[str]) -> DataFrame:
        shard_chunks = chunks.frame.where(
            hash_bucket(n_shards, "stretch", "item") == shard
        )
        broadcast_chunks = docs.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in shard_chunks.collect()]
        )
        return map_slices_stateful(
            rows, lambda: _Scanner(broadcast_chunks.value, window), _HITS, keep
        )

    null_hit_columns = {
        "hit_words": F.lit(None).cast(_RANGES),
        "items": F.lit(None).cast("array<string>"),
    }
    if n_shards == 1:
        return scan_shard(docs.withColumns(null_hit_columns), 0, docs.columns)

    # Hits depend only on the text, so key them by its digest and store them once for all duplicates.
    docs_with_digest = docs.withColumn("digest", F.unhex(F.md5("text")))
    texts = docs_with_digest.select("digest", "text").withColumns(null_hit_columns)
    previous_hits = None
    for shard in range(1, n_shards):
        hits = (
            scan_shard(texts, shard, ["digest"])
            .where(F.col("n_hit") > 0)
            .select("digest", *null_hit_columns)
            .distinct()
        )
        hits = hits.union(previous_hits.frame) if previous_hits else hits
        merge_exprs = (
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in null_hit_columns
        )
        previous_hits = checkpoint(hits.groupBy("digest").agg(*merge_exprs))
    return scan_shard(
        lookup_join(docs_with_digest, previous_hits, "digest", "left"), 0, docs.columns
    )


class _Scanner:
    """Scans rows with one automaton and merges the matches into each row's existing hits.

    Benchmark words get ids from 1 in descending order of frequency; out-of-vocabulary words get 0. The ids are treated
    as code points and UTF-8 encoded for the automaton. This takes about two symbols per word, keeps each state's
    branching factor low, and ensures that matches align with word boundaries.
    """

    def __init__(self, chunks: Sequence[tuple[bytes, str | None]], window: int):
        vocabulary = [
            word
            for word, _ in Counter(
                b" ".join(text for text, _ in chunks).split()
            ).most_common()
        ]
        word_to_char = {
            word: chr(word_id) for word_id, word in enumerate(vocabulary, 1)
        }
        items_by_pattern = defaultdict(list)
        for text, item in chunks:
            encoded = "".join(map(word_to_char.get, text.split()))
            for start in range(max(len(encoded) - window, 0) + 1):
                items_by_pattern[encoded[start : start + window]].append(item)

        self.vocabulary = pa.array([b"", *vocabulary], pa.large_binary())
        self.items = [tuple(set(items) - {None}) for items in items_by_pattern.values()]
        self.lengths = np.array(list(map(len, items_by_pattern)), np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, encoded in enumerate(items_by_pattern):
            self.automaton.add_word(_to_automaton_symbols(encoded), pattern_id)
        self.automaton.make_automaton()

    def __call__(self, rows: pa.RecordBatch) -> list:
        words = Words.of(rows["text"], ALPHANUMERIC)
        word_ids = pc.index_in(words.strings(), self.vocabulary).fill_null(0).to_numpy()
        existing_hits = zip(
            pairwise(words.bounds.tolist()),
            to_python(rows["hit_words"]),
            to_python(rows["items"]),
        )
        results = []
        for row_index, ((text_start, text_end), ranges, items) in enumerate(
            existing_hits
        ):
            matches = self._matches(word_ids[text_start:text_end])
            if len(matches):
                word_starts = lengths_to_offsets(
                    np.searchsorted(_UTF8_STEPS, word_ids[text_start:text_end], "right")
                )
                ends = np.searchsorted(word_starts, matches[:, 0], "right")
                starts = ends - self.lengths[matches[:, 1]]
                ranges = [*ranges, *zip(starts.tolist(), ends.tolist())]
                items = set(items).union(
                    *(self.items[pattern_id] for pattern_id in np.unique(matches[:, 1]))
                )
            ranges = merge_ranges(ranges)
            n_hit = sum(stop - start for start, stop in ranges)
            results.append(
                (n_hit, ranges, words.character_spans(row_index, ranges), sorted(items))
            )
        return [words.counts, *rows_to_columns(results, 4)]

    def _matches(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the index of the last symbol and the pattern id for each match."""
        encoded = word_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        return np.fromiter(
            self.automaton.iter(_to_automaton_symbols(encoded)) if self.items else (),
            np.dtype((np.int64, 2)),
        )


def _to_automaton_symbols(encoded: str) -> str:
    return encoded.encode("utf-8", "surrogatepass").decode("latin-1")
