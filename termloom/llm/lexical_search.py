"""
Exact BM25 search with integer scores, pruned by hashed max-sketches (after Bruch, Nardini, Ingber and Liberty 2023).

A term's *impact* is its contribution to a document's score per unit of query weight. A document's *sketch* has a fixed
number of coordinates. Each term is hashed to one coordinate, which stores the maximum impact of the terms that collide
there. Looking up a query's terms in the sketch therefore gives an upper bound on the score, and the bounds for a batch
of queries and documents are a single matrix product. Each query then scores documents exactly, in descending order of
upper bound, until the next bound falls below its k-th best score.

The texts are scanned once and no posting lists are built, so frequent terms do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import (
    NULL_ID_RANK,
    lengths_to_offsets,
    coalesce_slices,
    list_offsets,
    map_slices,
)
from termloom.llm.query_blocks import (
    BLOCK_BYTES,
    TopKAccumulator,
    search_in_blocks,
    validate_k,
    drop_excess_duplicates,
)
from termloom.llm.words import ALPHANUMERIC, Words
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import top_per_group
from termloom.plans.sized import Sized, checkpoint, repartition_small_input, store

# Fixed-point BM25 parameters: k1 in tenths, b in hundredths, and the impact at which term frequency saturates.
K1_TENTHS = 12
B_PERCENT = 25
FULL_IMPACT = 1_000_000

SKETCH_WIDTH = 2048

# Number of sketch cells held in memory at once, and number of queries evaluated against them per step.
_SKETCH_CELLS = 1 << 22
_QUERIES_PER_STEP = 256
# Number of documents scored per query before its pruning threshold is refreshed.
_DOCUMENTS_PER_STEP = 16
_BATCH_BYTES = 4 << 20
# Upper bounds are summed in float32. This is the relative rounding error allowed per coordinate.
_ROUNDING_TOLERANCE = 4 * float(np.finfo(np.float32).eps)

_TERM_COUNTS_SCHEMA = "length long, terms array<long>, counts array<int>"


def benchmark_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, as candidates for benchmark contamination."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return rank_documents(
        docs, spark.read.parquet(f"{table_dir}/benchmark.parquet"), k=20
    )


BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents UNION ALL SELECT item_id, text, true FROM benchmark
), tokens AS (
    SELECT id, is_item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM tokens WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings
), scored AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * documents // terms))))::BIGINT AS score
    FROM tokens JOIN postings USING (term), corpus WHERE is_item GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sketch_width: int = SKETCH_WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to `k` top documents with a positive score for each query, as ``[item_id, rank, doc_id, score]``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are compared by 64-bit
    hashes. Given N documents with at least one term, a term with document frequency df has the IDF weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A score sums weight times `CorpusStats.impacts` over the query's terms,
    including repeats. Ranks start at 1, and ties go to the smaller id, with null ids last.

    Texts are never truncated. A null or empty text has no terms and never matches. Every row is treated as a separate
    document or query, even if its id is null or duplicated. Other columns are ignored regardless of name. The result
    is empty if either input is empty.

    :param queries: DataFrame with ``item_id`` and ``text`` columns.
    :param sketch_width: coordinates per sketch. Fewer give cheaper but looser bounds; the result is unaffected.
    :param block_bytes: maximum query bytes per task. If the queries exceed it, the document terms are shuffled.
    """
    validate_k(k)
    texts_df = queries.select("item_id", F.make_valid_utf8("text").alias("text"))
    term_counts_df = map_slices(
        texts_df, _count_terms, _TERM_COUNTS_SCHEMA, keep=["item_id"]
    )
    query_terms = checkpoint(
        term_counts_df.withColumn("query", F.monotonically_increasing_id())
    )
    index = _build_forward_index(docs, query_terms, block_bytes)
    corpus_stats = CorpusStats(index.rows, index.totals["terms"])

    idf = F.floor(
        1000 * F.ln((2 * corpus_stats.documents + 2) / (2 * F.count("*") + 1))
    ).alias("weight")
    idf_weights = checkpoint(
        index.frame.select(F.explode("terms").alias("term")).groupBy("term").agg(idf)
    )
    entries_df = query_terms.frame.select(
        "query", F.inline(F.arrays_zip("terms", "counts")).alias("term", "repeats")
    )
    entry = F.struct("term", (F.col("repeats") * F.col("weight")).alias("weight"))
    query_vectors = checkpoint(
        lookup_join(entries_df, idf_weights, "term")
        .groupBy("query")
        .agg(F.collect_list(entry).alias("entries"))
    )

    def search_block(
        block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        searcher = SketchSearch(block["entries"], corpus_stats, k, sketch_width)
        for batch in coalesce_slices(slices, _BATCH_BYTES):
            searcher.add(batch)
        query_indices, doc_ids, scores = searcher.leaders.entries()
        yield [block["query"].take(query_indices), doc_ids, scores]

    candidates_df = search_in_blocks(
        query_vectors,
        index.frame,
        search_block,
        "query long, id long, score long",
        block_bytes,
    )
    top_k_df = top_per_group(candidates_df, ["query"], [F.desc("score"), "id"], k)
    results_df = top_k_df.join(query_terms.select("query", "item_id").hinted, "query")
    return results_df.select(
        "item_id", "rank", F.nullif("id", F.lit(NULL_ID_RANK)).alias("doc_id"), "score"
    )


def _build_forward_index(
    docs: DataFrame, query_terms: Sized, block_bytes: int
) -> Sized:
    """Build ``[id, length, terms, counts]`` for documents with at least one term, plus the corpus total ``terms``.

    If the queries are small enough to broadcast, terms that appear in no query are dropped.
    """
    vocabulary_bc = None
    if query_terms.fits_broadcast and query_terms.bytes <= block_bytes:
        vocabulary = (
            query_terms.frame.select(F.explode("terms").alias("term"))
            .toArrow()["term"]
            .unique()
        )
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    texts_df = docs.select(doc_id.alias("id"), F.make_valid_utf8("text").alias("text"))
    term_counts_df = map_slices(
        texts_df,
        lambda rows: _count_terms(rows, vocabulary_bc and vocabulary_bc.value),
        _TERM_COUNTS_SCHEMA,
        keep=["id"],
    )
    return store(term_counts_df.where(F.col("length") > 0), terms=F.sum("length"))


def _count_terms(rows: pa.RecordBatch, wanted: pa.Array | None = None) -> list:
    """Return each text's token count, sorted distinct term hashes (limited to `wanted` if given) and their counts."""
    words = Words.of(rows["text"], ALPHANUMERIC)
    hashes = words.hashes().view(np.int64)
    text_indices = words.text_numbers()
    if wanted is not None:
        is_wanted = pc.is_in(hashes, wanted).to_numpy(zero_copy_only=False)
        hashes = hashes[is_wanted]
        text_indices = text_indices[is_wanted]
    terms, codes = np.unique(hashes, return_inverse=True)
    keys, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(rows) + 1) << 32)
    return [
        words.counts,
        *(
            pa.ListArray.from_arrays(offsets, values)
            for values in (terms[keys & 0xFFFFFFFF], counts)
        ),
    ]


@dataclass(frozen=True)
class CorpusStats:
    """The number of documents with at least one term, and their total token count."""

    documents: int
    terms: int

    def impacts(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Compute ``tf / (tf + k1 * (1 - b + b * length / mean length))`` in millionths, using floor division."""
        norm_percent = (
            100 - B_PERCENT + B_PERCENT * doc_lengths * self.documents // self.terms
        )
        return (
            1000
            * FULL_IMPACT
            * term_freqs
            // (1000 * term_freqs + K1_TENTHS * norm_percent)
        )


class SketchSearch:
    """Tracks the running top-k documents for a block of queries, each a list of ``(term, weight)`` pairs."""

    def __init__(
        self, queries: pa.ListArray, corpus_stats: CorpusStats, k: int, width: int
    ):
        self.leaders = TopKAccumulator(len(queries), k)
        #: Number of query-document pairs scored exactly.
        self.n_scored = 0
        self._corpus = corpus_stats
        self._k = k
        self._width = width
        terms, self._weights = (
            column.to_numpy() for column in queries.flatten().flatten()
        )
        # A term's code is its index in the block's vocabulary.
        self._vocabulary, self._codes = np.unique(terms, return_inverse=True)
        self._coordinates = self._vocabulary % width
        self._bounds = list_offsets(queries)

    def add(self, batch: pa.RecordBatch) -> None:
        """Update the top-k results with a batch of forward index rows."""
        batch = drop_excess_duplicates(batch, "id", self._k)
        chunk_size = max(_SKETCH_CELLS // max(self._width, _QUERIES_PER_STEP), 1)
        for start in range(0, len(batch), chunk_size):
            self._add_documents(batch.slice(start, chunk_size))

    def _add_documents(self, rows: pa.RecordBatch) -> None:
        codes = (
            pc.index_in(rows["terms"].flatten(), pa.array(self._vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(rows)), np.diff(list_offsets(rows["terms"]))
        )
        term_freqs = rows["counts"].flatten().to_numpy().astype(np.int64)
        codes, row_indices, term_freqs = (
            values[codes >= 0] for values in (codes, row_indices, term_freqs)
        )
        impacts = self._corpus.impacts(
            term_freqs, rows["length"].to_numpy()[row_indices]
        )
        keys = row_indices << 32 | codes
        doc_ids = rows["id"].to_numpy()

        sketches = np.zeros((len(rows), self._width), np.float32)
        np.maximum.at(
            sketches.ravel(),
            row_indices * self._width + self._coordinates[codes],
            impacts.astype(np.float32),
        )
        for query_start in range(0, len(self._bounds) - 1, _QUERIES_PER_STEP):
            upper_bounds = (
                self._folded(query_start)
                @ sketches.T
                * (1 + _ROUNDING_TOLERANCE * self._width)
            )
            doc_order = np.argsort(-upper_bounds, axis=1)
            for doc_start in range(0, len(rows), _DOCUMENTS_PER_STEP):
                candidates = doc_order[:, doc_start : doc_start + _DOCUMENTS_PER_STEP]
                thresholds = np.maximum(
                    self.leaders.thresholds[
                        query_start : query_start + _QUERIES_PER_STEP
                    ],
                    1,
                )
                query_pos, candidate_pos = np.nonzero(
                    np.take_along_axis(upper_bounds, candidates, axis=1)
                    >= thresholds[:, None]
                )
                if not len(query_pos):
                    break
                query_indices, doc_indices = (
                    query_start + query_pos,
                    candidates[query_pos, candidate_pos],
                )
                scores = self._scores(query_indices, doc_indices, keys, impacts)
                self.leaders.offer(
                    *(
                        values[scores > 0]
                        for values in (query_indices, doc_ids[doc_indices], scores)
                    )
                )
                self.n_scored += len(scores)

    def _folded(self, query_start: int) -> np.ndarray:
        """Sum term weights by sketch coordinate for each query in the chunk beginning at `query_start`."""
        offsets = self._bounds[query_start : query_start + _QUERIES_PER_STEP + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        n_queries = len(offsets) - 1
        flat_indices = (
            np.repeat(np.arange(n_queries), np.diff(offsets)) * self._width
            + self._coordinates[self._codes[entry_slice]]
        )
        return (
            np.bincount(
                flat_indices, self._weights[entry_slice], n_queries * self._width
            )
            .reshape(n_queries, -1)
            .astype(np.float32)
        )

    def _scores(
        self,
        query_indices: np.ndarray,
        doc_indices: np.ndarray,
        keys: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Score each query-document pair exactly, looking up `impacts` by sorted (document, term code) `keys`."""
        query_lengths = self._bounds[query_indices + 1] - self._bounds[query_indices]
        offsets = lengths_to_offsets(query_lengths)
        entry_indices = np.repeat(
            self._bounds[query_indices] - offsets[:-1], query_lengths
        ) + np.arange(offsets[-1])
        lookup_keys = (
            np.repeat(doc_indices, query_lengths) << 32 | self._codes[entry_indices]
        )
        positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        return np.add.reduceat(
            np.where(
                keys[positions] == lookup_keys,
                impacts[positions] * self._weights[entry_indices],
                0,
            ),
            offsets[:-1],
        )
