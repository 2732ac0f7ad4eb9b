"""Co-occurrence queries: pairs, stripes, relative frequencies and derived measures.

A stripe is an array of ``(w2, cnt)`` entries: the followers of one term ``w1``. It is convenient to store and
serve, but it grows with the vocabulary. Counts are therefore always aggregated by ``(w1, w2)``, which spreads
a hot key across the cluster, and are only collected into stripes in the final step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.columns import (
    tokens_after,
    score_sort_key,
    exact_product,
    histogram,
    log_likelihood_ratio,
    sum_if,
    utc_week,
)
from termloom.operators import cooccurrence
from termloom.operators.cooccurrence import (
    LinePairs,
    followers,
    margin_table,
    marginals,
    aggregate_by_pair,
    stored_with_margins,
    symmetric_counts,
    with_margins,
    with_relative_frequency,
)
from termloom.operators.counts import (
    merge_counts,
    terms_in_context,
    normalize_watch_list,
)
from termloom.plans.joins import lookup_join, lookup_join_materialized
from termloom.plans.ranking import pack_blocks, top_per_group
from termloom.plans.sized import Sized, checkpoint, repartition_small_input
from termloom.queries import sql
from termloom.sources.tables import CORPUS_LINES, KEYED_STRIPES, WATCH_TERMS

WATCHED_PER_BAND = 48

_STRIPE = "list(struct_pack(w2, cnt) ORDER BY w2)"


def forward_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """List every pair of terms on every line, earlier term first, without aggregation: ``[w1, w2]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return followers(LinePairs(lines).tails())


FORWARD_PAIRS_SQL = f"SELECT w1, w2 FROM {sql.PAIRS}"


def pair_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count how often one term occurs anywhere after another on the same line."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return cooccurrence.pair_counts(lines)


PAIR_COUNTS_SQL = f"SELECT w1, w2, count(*) AS cnt FROM {sql.PAIRS} GROUP BY ALL"


def relative_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each pair's count and its relative frequency among pairs with the same first term."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return cooccurrence.relative_frequency(lines)


RELATIVE_FREQUENCY_SQL = f"SELECT w1, w2, cnt, rel_freq FROM {sql.PAIR_STATS}"


def term_marginals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the pairs that start with each term."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return marginals(lines)


TERM_MARGINALS_SQL = f"SELECT w1, count(*) AS marginal FROM {sql.PAIRS} GROUP BY w1"


def occurrence_stripes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build one stripe per term occurrence, counting the terms that follow it on its line."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    occurrences = LinePairs(lines, ["file_id", "byte_offset"]).occurrences()
    return occurrences.select(
        "file_id",
        "byte_offset",
        "pos",
        "w1",
        histogram("tail", "w2", "cnt").alias("stripe"),
    )


OCCURRENCE_STRIPES_SQL = f"""
WITH tokens AS MATERIALIZED (SELECT row_id, file_id, byte_offset, pos, term FROM {sql.TERMS}),
counts AS (
    SELECT a.row_id, a.file_id, a.byte_offset, a.pos, a.term AS w1, b.term AS w2, count(*) AS cnt
    FROM tokens a LEFT JOIN tokens b ON a.row_id = b.row_id AND a.pos < b.pos GROUP BY ALL
)
SELECT file_id, byte_offset, pos, w1, coalesce({_STRIPE} FILTER (w2 IS NOT NULL), []) AS stripe
FROM counts GROUP BY row_id, file_id, byte_offset, pos, w1
"""


def term_stripes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build one stripe per term with the counts of all its followers, sorted by follower: ``[w1, stripe]``.

    A row has at most one entry per vocabulary term. Use `term_stripe_segments` where that is too wide.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    cells = cooccurrence.pair_counts(lines)
    return cells.groupBy("w1").agg(
        F.sort_array(F.collect_list(F.struct("w2", "cnt"))).alias("stripe")
    )


TERM_STRIPES_SQL = (
    f"SELECT w1, {_STRIPE} AS stripe FROM ({PAIR_COUNTS_SQL}) GROUP BY w1"
)


def term_stripe_segments(
    spark: SparkSession, table_dir: str, width: int = 1_024
) -> DataFrame:
    """Split each term's stripe into numbered segments of at most `width` entries to bound the row size."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return pack_blocks(
        cooccurrence.pair_counts(lines), "w1", ["w2", "cnt"], width
    ).toDF("w1", "segment_no", "stripe")


TERM_STRIPE_SEGMENTS_SQL = f"""
SELECT w1, segment_no, {_STRIPE} AS stripe
FROM (SELECT *, (row_number() OVER (PARTITION BY w1 ORDER BY w2) - 1) // 1024 AS segment_no FROM ({PAIR_COUNTS_SQL}))
GROUP BY w1, segment_no
"""


def flatten_stripes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode the stripes in ``keyed_stripes`` into one row per entry, unchanged: ``[run_id, w1, w2, cnt]``."""
    stripes = spark.read.schema(KEYED_STRIPES).parquet(
        f"{table_dir}/keyed_stripes.parquet"
    )
    return stripes.select("run_id", "w1", F.inline("stripe"))


FLATTEN_STRIPES_SQL = """
SELECT run_id, w1, entry.w2 AS w2, entry.cnt AS cnt FROM (SELECT run_id, w1, unnest(stripe) AS entry FROM keyed_stripes)
"""


def merge_stripes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum the stripes from all runs in ``keyed_stripes`` into one per term, ignoring nulls."""
    stripes = spark.read.schema(KEYED_STRIPES).parquet(
        f"{table_dir}/keyed_stripes.parquet"
    )
    cells = merge_counts(stripes.select("w1", F.inline_outer("stripe")), ["w1", "w2"])
    return cells.groupBy("w1").agg(
        F.sort_array(F.collect_list(F.struct("w2", "cnt"))).alias("stripe")
    )


MERGE_STRIPES_SQL = f"""
SELECT w1, {_STRIPE} AS stripe
FROM (
    SELECT w1, w2, sum(cnt)::BIGINT AS cnt FROM ({FLATTEN_STRIPES_SQL})
    WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND cnt IS NOT NULL GROUP BY w1, w2
) GROUP BY w1
"""


def top_followers(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most frequent followers of each term: ``[w1, w2, cnt, rel_freq, rank]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    margins = margin_table(lines)
    top_k = top_per_group(
        cooccurrence.pair_counts(lines), ["w1"], [F.desc("cnt"), "w2"], k
    )
    return with_relative_frequency(top_k, margins).select(
        "w1", "w2", "cnt", "rel_freq", "rank"
    )


TOP_FOLLOWERS_SQL = f"""
SELECT w1, w2, cnt, rel_freq, (row_number() OVER (PARTITION BY w1 ORDER BY cnt DESC, w2))::INT AS rank
FROM {sql.PAIR_STATS} QUALIFY rank <= 5
"""


def symmetric_cooccurrence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the co-occurrences of each unordered term pair, in total and per direction."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return symmetric_counts(lines)


SYMMETRIC_COOCCURRENCE_SQL = f"""
SELECT least(a, b) AS w1, greatest(a, b) AS w2,
       count(*) FILTER (a <= b) AS forward_cnt, count(*) FILTER (a > b) AS backward_cnt, count(*) AS cnt
FROM (SELECT w1 AS a, w2 AS b FROM {sql.PAIRS}) GROUP BY ALL
"""


def windowed_cooccurrence(
    spark: SparkSession, table_dir: str, reach: int = 5
) -> DataFrame:
    """Count the pairs at most `reach` positions apart, weighting each by 1 / distance: ``[w1, w2, cnt, weight]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    window_pairs = terms_in_context(lines).select(
        F.col("term").alias("w1"),
        F.posexplode(tokens_after("terms", F.col("pos"), reach)).alias("gap", "w2"),
    )
    # Scale the weights to integers with a common denominator so the sum does not depend on aggregation order.
    denominator = float(math.lcm(*range(1, reach + 1)))
    weight = F.sum(denominator / (F.col("gap") + 1)) / denominator
    return aggregate_by_pair(
        window_pairs, F.count("*").alias("cnt"), weight.alias("weight")
    )


WINDOWED_COOCCURRENCE_SQL = f"""
SELECT w1, w2, count(*) AS cnt, sum(60 // distance) / 60 AS weight FROM {sql.PAIRS} WHERE distance <= 5 GROUP BY w1, w2
"""


def pair_pmi(spark: SparkSession, table_dir: str, min_count: int = 5) -> DataFrame:
    """Score the pairs seen at least `min_count` times by pointwise mutual information: ``[w1, w2, cnt, pmi]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    margins = margin_table(lines)
    frequent_pairs = cooccurrence.pair_counts(lines).where(F.col("cnt") >= min_count)
    return _with_pmi(frequent_pairs, margins).select("w1", "w2", "cnt", "pmi")


PAIR_PMI_SQL = f"SELECT w1, w2, cnt, pmi FROM {sql.PAIR_STATS} WHERE cnt >= 5"


def collocations(
    spark: SparkSession, table_dir: str, min_count: int = 5, min_score: float = 10.83
) -> DataFrame:
    """Find bigrams that occur significantly more often than expected by chance: ``[w1, w2, cnt, expected, score]``.

    The score is Dunning's (1993) log-likelihood ratio. Unlike PMI it grows with the sample size, so rare
    pairs do not dominate the ranking. The default `min_score` is its critical value for p = 0.001.
    """
    adjacent_pairs = windowed_cooccurrence(spark, table_dir, reach=1)
    bigrams = checkpoint(
        adjacent_pairs.drop("weight"), pairs=F.zeroifnull(F.sum("cnt"))
    )
    cells = bigrams.frame.where(F.col("cnt") >= min_count)
    for term_col, margin_col in (("w1", "starts"), ("w2", "ends")):
        margins = checkpoint(
            bigrams.frame.groupBy(term_col).agg(F.sum("cnt").alias(margin_col))
        )
        cells = lookup_join(cells, margins, term_col, load=margin_col)

    total = bigrams.totals["pairs"]
    joint_count = F.col("cnt")
    w1_count = F.col("starts")
    w2_count = F.col("ends")

    def expected(row_sum: Column, col_sum: Column) -> Column:
        return row_sum / total * col_sum

    contingency_table = [
        (joint_count, w1_count, w2_count),
        (w1_count - joint_count, w1_count, total - w2_count),
        (w2_count - joint_count, total - w1_count, w2_count),
        (total - w1_count - w2_count + joint_count, total - w1_count, total - w2_count),
    ]
    score = log_likelihood_ratio(
        (count, expected(row_sum, col_sum))
        for count, row_sum, col_sum in contingency_table
    )
    scored = cells.select(
        "w1",
        "w2",
        "cnt",
        expected(w1_count, w2_count).alias("expected"),
        score.alias("score"),
    )
    return scored.where(
        (joint_count > F.col("expected")) & (F.col("score") >= min_score)
    )


COLLOCATIONS_SQL = f"""
WITH margins AS (
    SELECT *, sum(cnt) OVER (PARTITION BY w1) AS r, sum(cnt) OVER (PARTITION BY w2) AS c, sum(cnt) OVER () AS t
    FROM (SELECT w1, w2, count(*) AS cnt FROM {sql.PAIRS} WHERE distance = 1 GROUP BY ALL)
)
SELECT w1, w2, cnt, r * c / t AS expected,
       2 * (cnt * ln(cnt * t / (r * c))
            + (r - cnt) * ln(greatest(r - cnt, 1) * t / (r * (t - c)))
            + (c - cnt) * ln(greatest(c - cnt, 1) * t / ((t - r) * c))
            + (t - r - c + cnt) * ln(greatest(t - r - c + cnt, 1) * t / ((t - r) * (t - c)))) AS score
FROM margins WHERE cnt >= 5 AND cnt > expected AND score >= 10.83
"""


def frequent_phrases(
    spark: SparkSession, table_dir: str, min_count: int = 5, max_terms: int = 4
) -> DataFrame:
    """Find frequent n-grams of two to `max_terms` terms: ``[phrase, n_terms, cnt, rel_freq]``.

    ``rel_freq`` is the probability of the last term given the prefix, excluding prefix occurrences that end a line.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    n_remaining = F.size("terms") - F.col("pos")
    lengths = F.sequence(F.lit(1), F.least(n_remaining, F.lit(max_terms)))
    ngrams = terms_in_context(lines).withColumn("n_terms", F.explode(lengths))
    phrase = F.array_join(F.slice("terms", F.col("pos") + 1, F.col("n_terms")), " ")
    counts = ngrams.groupBy(phrase.alias("phrase"), "n_terms").agg(
        F.count("*").alias("cnt"),
        F.count_if(n_remaining > F.col("n_terms")).alias("continued"),
    )
    # A prefix occurs at least as often as any n-gram that extends it, so this filter keeps every denominator.
    frequent = checkpoint(counts.where(F.col("cnt") >= min_count))
    prefix = F.array_join(F.slice(F.split("phrase", " "), 1, F.col("n_terms") - 1), " ")
    phrases = frequent.frame.where(F.col("n_terms") > 1).select(
        "phrase", "n_terms", "cnt", prefix.alias("opening")
    )
    prefix_counts = frequent.select(F.col("phrase").alias("opening"), "continued")
    joined = lookup_join(phrases, prefix_counts, "opening", load="continued")
    return joined.select(
        "phrase",
        "n_terms",
        "cnt",
        (F.col("cnt") / F.col("continued")).alias("rel_freq"),
    )


FREQUENT_PHRASES_SQL = f"""
WITH runs AS (
    SELECT ahead, unnest(range(2, len(ahead) + 1)) AS n
    FROM (
        SELECT list(term) OVER (PARTITION BY row_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
        FROM {sql.TERMS}
    )
), counts AS (
    SELECT array_to_string(ahead[:n], ' ') AS phrase, ahead[:n - 1] AS opening, n, count(*) AS cnt
    FROM runs GROUP BY ALL
)
SELECT phrase, n::INT AS n_terms, cnt, cnt / sum(cnt) OVER (PARTITION BY opening) AS rel_freq
FROM counts QUALIFY cnt >= 5
"""


def similar_terms(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` terms most similar to each watch term: ``[watch_term, term, similarity, rank]``.

    Each term is a vector of the positive PMI of its followers, and vectors are compared by cosine similarity.
    The watch term vectors are packed into dense blocks, so that one joined row multiplies a matrix entry
    by up to `WATCHED_PER_BAND` of them.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    watch_terms = normalize_watch_list(
        spark.read.schema(WATCH_TERMS).parquet(f"{table_dir}/watch_terms.parquet")
    )
    margins = margin_table(lines)
    cells = stored_with_margins(
        cooccurrence.pair_counts(lines),
        margins,
        "id1",
        "id2",
        _pmi(margins).alias("pmi"),
    )
    ppmi = cells.frame.where(F.col("pmi") > 0)
    norms = ppmi.groupBy("id1").agg(
        F.sqrt(F.sum(F.col("pmi") ** 2)).alias("norm"), F.count("*").alias("cells")
    )
    term_norms = checkpoint(
        norms.join(margins.select(F.col("term_id").alias("id1"), "term").hinted, "id1")
    )

    block_size = min(max(watch_terms.rows, 1), WATCHED_PER_BAND)
    watch_ids = checkpoint(
        watch_terms.frame.withColumn("place", F.monotonically_increasing_id())
    )
    watch_norms = watch_ids.derive(term_norms.frame.join(watch_ids.hinted, "term"))
    block_id = F.floor(F.col("place") / block_size)
    offset = F.col("place") % block_size
    weight = F.col("pmi") / F.col("norm")
    weights = F.array(
        *(F.sum(F.when(offset == i, weight).otherwise(0.0)) for i in range(block_size))
    )
    blocks = (
        lookup_join(ppmi, watch_norms, "id1", load="cells")
        .groupBy("id2", block_id.alias("band"))
        .agg(weights.alias("units"))
    )
    blocks = checkpoint(
        blocks.join(margins.select(F.col("term_id").alias("id2"), "ends").hinted, "id2")
    )

    dot_products = lookup_join_materialized(ppmi, blocks, "id2", load="ends").groupBy(
        "id1", "band"
    )
    product_sums = F.array(
        *(F.sum(F.col("pmi") * F.col("units")[i]) for i in range(block_size))
    )
    dot_products = dot_products.agg(product_sums.alias("dots")).join(
        term_norms.hinted, "id1"
    )
    similarities = dot_products.select(
        "*", F.posexplode_outer("dots").alias("slot", "dot")
    ).select(
        (F.col("band") * block_size + F.col("slot")).alias("place"),
        "term",
        (F.col("dot") / F.col("norm")).alias("similarity"),
    )
    sort_order = [score_sort_key("similarity").desc(), "term"]
    top_with_self = top_per_group(
        similarities.where(F.col("similarity") > 0), ["place"], sort_order, k + 1
    )
    candidates = top_with_self.join(
        watch_ids.select("place", F.col("term").alias("watch_term")).hinted, "place"
    )
    top_k = top_per_group(
        candidates.where(F.col("term") != F.col("watch_term")), ["place"], sort_order, k
    )
    return top_k.select("watch_term", "term", "similarity", "rank")


SIMILAR_TERMS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT w1 AS term, w2, pmi / sqrt(sum(pmi * pmi) OVER (PARTITION BY w1)) AS unit FROM {sql.PAIR_STATS} WHERE pmi > 0
), cosines AS (
    SELECT a.term AS watch_term, b.term, sum(a.unit * b.unit) AS similarity
    FROM (FROM vectors SEMI JOIN {sql.WATCHED_TERMS} USING (term)) a JOIN vectors b ON a.w2 = b.w2 AND a.term <> b.term
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY watch_term ORDER BY round(similarity, 9) DESC, term))::INT AS rank
FROM cosines QUALIFY rank <= 10
"""


def follower_drift(
    spark: SparkSession, table_dir: str, min_pairs: int = 100
) -> DataFrame:
    """Measure weekly drift in each term's follower distribution: ``[w1, week_start, marginal, prior_marginal, drift]``.

    ``drift`` is the total variation distance between consecutive weeks' relative frequencies, from 0 to 1.
    A term must start at least `min_pairs` pairs in both weeks. Lines with a null ``written_at`` are excluded.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    weekly = lines.where(F.col("written_at").isNotNull()).withColumn(
        "week_start", utc_week("written_at")
    )
    frequent = marginals(weekly, ["week_start"]).where(F.col("marginal") >= min_pairs)
    frequent = frequent.withColumns(
        {
            "prior_marginal": _value_at_week_offset("marginal", -1, "w1"),
            "next_marginal": _value_at_week_offset("marginal", 1, "w1"),
        }
    )
    eligible = checkpoint(
        frequent.dropna(how="all", subset=["prior_marginal", "next_marginal"]).drop(
            "next_marginal"
        )
    )

    cells = lookup_join(
        cooccurrence.pair_counts(weekly, ["week_start"]),
        eligible,
        ["week_start", "w1"],
        load="marginal",
    )
    week_cols = ["week_start", "marginal", "prior_marginal"]
    cells = cells.withColumn(
        "prior_cnt", F.zeroifnull(_value_at_week_offset("cnt", -1, "w1", "w2"))
    )

    # The distance is one minus the overlap of the two distributions, computed over their common denominator.
    marginal = F.col("marginal")
    prior_marginal = F.col("prior_marginal")
    denominator = exact_product(marginal, prior_marginal)
    overlap = F.least(
        exact_product(F.col("cnt"), prior_marginal),
        exact_product(F.col("prior_cnt"), marginal),
    )
    drift = (denominator - sum_if(F.col("prior_cnt") > 0, overlap)).cast(
        "double"
    ) / denominator.cast("double")
    return (
        cells.where(prior_marginal.isNotNull())
        .groupBy("w1", *week_cols)
        .agg(drift.alias("drift"))
    )


FOLLOWER_DRIFT_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT w1, w2, {sql.utc_week("written_at")} AS week_start, count(*) AS cnt
    FROM {sql.PAIRS} WHERE written_at IS NOT NULL GROUP BY ALL
), both_weeks AS (
    SELECT w1, week_start, coalesce(cnt, 0) AS current, coalesce(prior_cnt, 0) AS earlier,
           sum(cnt) OVER (PARTITION BY w1, week_start) AS total,
           sum(prior_cnt) OVER (PARTITION BY w1, week_start) AS prior_total
    FROM cells
    FULL JOIN (SELECT w1, w2, week_start + 7 AS week_start, cnt AS prior_cnt FROM cells) USING (w1, w2, week_start)
)
SELECT w1, week_start, total::BIGINT AS marginal, prior_total::BIGINT AS prior_marginal,
       sum(abs(current / total - earlier / prior_total)) / 2 AS drift
FROM both_weeks WHERE total >= 100 AND prior_total >= 100 GROUP BY w1, week_start, total, prior_total
"""


def _value_at_week_offset(value_col: str, week_offset: int, *keys: str) -> Column:
    """Return `value_col` for the same keys exactly `week_offset` calendar weeks away, or null if there is no row."""
    days = 7 * week_offset
    return F.max(value_col).over(
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(days, days)
    )


def _with_pmi(cells: DataFrame, margins: Sized) -> DataFrame:
    """Join the marginal counts using `with_margins` and add a ``pmi`` column."""
    return with_margins(cells, margins).withColumn("pmi", _pmi(margins))


def _pmi(margins: Sized) -> Column:
    """Compute PMI: the log2 ratio of a pair's observed count to its expected count under independence."""
    observed = F.col("cnt") * float(margins.totals["pairs"])
    expected = F.col("starts").cast("double") * F.col("ends")
    return F.log2(observed / expected)
