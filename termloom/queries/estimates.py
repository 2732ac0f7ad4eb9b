"""Approximate queries based on sketches whose size does not grow with the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import sum_if
from termloom.functions.tokens import terms
from termloom.operators.cooccurrence import LinePairs, buffers, sum_spans
from termloom.operators.counts import normalize_watch_list
from termloom.operators.tfidf import tfidf
from termloom.plans.joins import tiled_join
from termloom.plans.sized import (
    Sized,
    checkpoint,
    measure,
    scratch_path,
    repartition_small_input,
    store,
)
from termloom.sources.tables import CORPUS_FILES, CORPUS_LINES, DOC_RECORDS, WATCH_TERMS

# HyperLogLog sketches have 2^n registers. These precisions give standard errors of about 0.8% and 2.3%.
VOCABULARY_PRECISION = 14
STRIPE_PRECISION = 11

# For any input, a count-min row overestimates by more than 1/100,000 of the total pair count with
# probability below 100,000 / 2^20; both rows do so with probability below 1%.
COUNTER_ROWS = 2
COUNTER_BITS = 20


def approx_vocabulary_size(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch of each file's terms and roll them up: ``[scope, feed, file_id, n_tokens, vocabulary]``.

    ``scope`` is ``file``, ``feed`` or ``all``. A file missing from the catalogue has a null feed.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    catalogue = spark.read.schema(CORPUS_FILES).parquet(
        f"{table_dir}/corpus_files.parquet"
    )
    tokens = lines.select("file_id", F.explode(terms("line")).alias("term"))
    file_sketches = tokens.groupBy("file_id").agg(
        F.count("*").alias("n_tokens"),
        F.hll_sketch_agg("term", VOCABULARY_PRECISION).alias("sketch"),
    )
    output = output or scratch_path(spark, "vocabulary-sketches")
    file_sketches.write.parquet(output)

    feeds = measure(catalogue.select("file_id", "feed"))
    sketches = (
        spark.read.schema(file_sketches.schema)
        .parquet(output)
        .join(feeds.hinted, "file_id", "left")
    )
    scope = (
        F.when(F.grouping("feed") == 1, "all")
        .when(F.grouping("file_id") == 1, "feed")
        .otherwise("file")
    )
    merged = sketches.rollup("feed", "file_id").agg(
        scope.alias("scope"),
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
    return merged.select(
        "scope",
        "feed",
        "file_id",
        "n_tokens",
        F.least("estimate", "n_tokens").alias("vocabulary"),
    )


def approx_stripe_widths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the distinct ``w2`` count per ``w1``, to size the co-occurrence matrix: ``[w1, marginal, width]``.

    Only one sketch per term and task is shuffled, never the pair counts. Spark sorts a task's pairs to build its
    sketches, so each task is limited to as many pairs as it can sort in memory.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    estimates = (
        LinePairs(lines, spread=True)
        .counted()
        .groupBy("w1")
        .agg(
            F.sum("cnt").alias("marginal"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("w2"), STRIPE_PRECISION)
            ).alias("estimate"),
        )
    )
    return estimates.select(
        "w1", "marginal", F.least("estimate", "marginal").alias("width")
    )


def approx_heavy_pairs(
    spark: SparkSession, table_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find heavy-hitter pairs with a support of about 1 / `one_in` or more: ``[w1, w2, cnt, total_pairs]``.

    Uses lossy counting (Manku and Motwani 2002). Each buffer emits only pairs above a quarter of the support threshold,
    of which there are fewer than 4 * `one_in`. Regardless of order or skew, counts are therefore never overestimated,
    and are underestimated by at most a quarter of the threshold. Pairs that reach three quarters of it are returned.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )

    def count_frequent_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in map(sum_spans, buffers(batches)):
            is_frequent = cells.sums * (4 * one_in) > cells.sums.sum()
            # Emit the combined count of the pruned pairs as one row with null terms, which keeps the total exact.
            w1, w2 = (
                pa.array([*ids[is_frequent], None], pa.int64())
                for ids in (cells.firsts, cells.seconds)
            )
            counts = np.append(cells.sums[is_frequent], cells.sums[~is_frequent].sum())
            yield pa.record_batch(
                {
                    "w1": cells.vocabulary.take(w1),
                    "w2": cells.vocabulary.take(w2),
                    "cnt": counts,
                }
            )

    summaries = (
        LinePairs(lines)
        .spans()
        .mapInArrow(count_frequent_pairs, "w1 string, w2 string, cnt bigint")
    )
    merged = checkpoint(
        summaries.groupBy("w1", "w2").agg(F.sum("cnt").alias("cnt")),
        pairs=F.zeroifnull(F.sum("cnt")),
    )
    total = merged.totals["pairs"]
    heavy_hitters = merged.frame.dropna().where(
        F.col("cnt") >= -(-3 * total // (4 * one_in))
    )
    return heavy_hitters.withColumn("total_pairs", F.lit(total).cast("long"))


def approx_pair_lookup(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch of all pair counts, and query it for every pair of watch list terms."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    sketch = PairSketch.build(lines, output or scratch_path(spark, "pair-sketch"))

    watch_list = normalize_watch_list(
        spark.read.schema(WATCH_TERMS).parquet(f"{table_dir}/watch_terms.parquet")
    )
    watch_terms = watch_list.frame.withColumn("listed", F.lit(watch_list.rows))
    left = watch_terms.withColumnRenamed("term", "w1")
    right = watch_terms.withColumnRenamed("term", "w2")
    return sketch.estimate(tiled_join(left, right, [], "listed", "listed"))


@dataclass(frozen=True)
class PairSketch:
    """A count-min sketch (Cormode and Muthukrishnan 2005) of all pair counts, stored as a table ``[counter, cnt]``.

    It has at most ``COUNTER_ROWS * 2**COUNTER_BITS`` rows. Sketches of several corpora can be merged by summing
    ``cnt`` per counter.
    """

    counters: Sized

    @classmethod
    def build(cls, lines: DataFrame, path: str) -> PairSketch:
        """Build a sketch of the term pairs in `lines` and write it to a new `path`."""
        updates = LinePairs(lines).counted().select(_counter_indices(), "cnt")
        return cls(
            store(
                updates.groupBy("counter").agg(F.sum("cnt").alias("cnt")),
                path,
                pairs=_total_pair_count(),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairSketch:
        return cls(measure(spark.read.parquet(path), pairs=_total_pair_count()))

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Estimate counts for distinct ``[w1, w2]`` pairs, never underestimating: ``[w1, w2, cnt, total_pairs]``."""
        lookup_keys = checkpoint(pairs.select("w1", "w2", _counter_indices()))
        matched_counters = lookup_keys.derive(
            self.counters.frame.join(lookup_keys.hinted, "counter", "left_semi")
        )
        joined = lookup_keys.frame.join(matched_counters.hinted, "counter", "left")
        estimates = joined.groupBy("w1", "w2").agg(
            F.min(F.zeroifnull("cnt")).alias("cnt")
        )
        return estimates.withColumn(
            "total_pairs", F.lit(self.counters.totals["pairs"]).cast("long")
        )


def _counter_indices() -> Column:
    """Generate one counter index per sketch row for ``(w1, w2)``, each from separate bits of one 64-bit hash."""
    digest = F.xxhash64("w1", "w2")
    width = 1 << COUNTER_BITS
    indices = (
        F.shiftrightunsigned(digest, row * COUNTER_BITS)
        .bitwiseAND(width - 1)
        .cast("int")
        + row * width
        for row in range(COUNTER_ROWS)
    )
    return F.explode(F.array(*indices)).alias("counter")


def _total_pair_count() -> Column:
    """Sum the first sketch row to get the total pair count, since each row counts every pair once."""
    return sum_if(F.col("counter") < 1 << COUNTER_BITS, "cnt")


def approx_weight_quantiles(
    spark: SparkSession, table_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the TF-IDF weights, to choose a threshold for pruning the index.

    Returns ``[percentile, weight, n_postings]``. Each estimate is an actual weight with a rank error of at most
    1 / `accuracy` of the postings.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    weights = tfidf(docs)
    summary = weights.agg(
        F.percentile_approx("weight", [n / 100 for n in range(1, 100)], accuracy).alias(
            "weights"
        ),
        F.count("*").alias("n_postings"),
    )
    quantiles = summary.select(
        F.posexplode("weights").alias("index", "weight"), "n_postings"
    )
    return quantiles.select(
        (F.col("index") + 1).alias("percentile"), "weight", "n_postings"
    )
