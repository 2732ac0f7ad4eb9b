"""Word, letter and term counts, and the reports derived from them.

A null feed or language forms its own group. Time series reports exclude lines with a null ``written_at`` and aggregate
counts by day before applying window functions, so window partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.columns import (
    score_sort_key,
    exact_product,
    log_likelihood_ratio,
    sum_if,
    utc_day,
)
from termloom.operators import counts
from termloom.operators.edits import CONTEXT_COLUMNS, edit_contexts
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import with_prefix_sums, top_per_group
from termloom.plans.sized import checkpoint, measure, repartition_small_input
from termloom.queries import sql
from termloom.sources.tables import CORPUS_FILES, CORPUS_LINES, DOCUMENTS, KEYED_COUNTS

RANKS_PER_ROW = 10_000


def word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus (case-sensitive)."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return counts.word_count(lines)


WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM {sql.WORDS} GROUP BY word"


def letter_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the words of the corpus by initial letter."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    return counts.letter_count(lines)


LETTER_COUNT_SQL = f"""
SELECT letter, count(*) AS cnt FROM (SELECT {sql.initial_letter("word")} AS letter FROM {sql.WORDS})
WHERE letter IS NOT NULL GROUP BY letter
"""


def merge_count_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum the partial counts from all runs in ``keyed_counts`` by key."""
    partial_counts = spark.read.schema(KEYED_COUNTS).parquet(
        f"{table_dir}/keyed_counts.parquet"
    )
    return counts.merge_counts(partial_counts, ["count_key"])


MERGE_COUNT_TABLES_SQL = """
SELECT count_key, sum(cnt)::BIGINT AS cnt FROM keyed_counts
WHERE count_key IS NOT NULL AND cnt IS NOT NULL GROUP BY count_key
"""


def top_words_by_feed(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """Rank each feed's `k` most frequent words, with their share of its tokens: ``[feed, word, cnt, share, rank]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    catalogue = spark.read.schema(CORPUS_FILES).parquet(
        f"{table_dir}/corpus_files.parquet"
    )
    lines = lookup_join(
        lines, measure(catalogue.select("file_id", "feed")), "file_id", "left"
    )
    per_feed = checkpoint(counts.word_count(lines, ["feed"])).frame
    top_words = _with_total(
        top_per_group(per_feed, ["feed"], [F.desc("cnt"), "word"], k),
        per_feed,
        "feed",
        "total",
    )
    return top_words.select(
        "feed", "word", "cnt", (F.col("cnt") / F.col("total")).alias("share"), "rank"
    )


TOP_WORDS_BY_FEED_SQL = f"""
SELECT feed, word, cnt, cnt / sum(cnt) OVER (PARTITION BY feed) AS share,
       (row_number() OVER (PARTITION BY feed ORDER BY cnt DESC, word))::INT AS rank
FROM (SELECT feed, word, count(*) AS cnt FROM {sql.WORDS} LEFT JOIN corpus_files USING (file_id) GROUP BY ALL)
QUALIFY rank <= 100
"""


def word_frequency_spectrum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the distinct words at each frequency: ``[cnt, n_words, words_at_least, coverage]``.

    The last two columns are the vocabulary size and the share of tokens retained by a minimum frequency of ``cnt``.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    n_tokens = F.col("cnt") * F.col("n_words")
    by_count = (
        counts.word_count(lines).groupBy("cnt").agg(F.count("*").alias("n_words"))
    )
    spectrum = checkpoint(by_count, tokens=F.sum(n_tokens))
    cumulative = with_prefix_sums(
        spectrum.frame,
        [],
        [F.desc("cnt")],
        words_above=F.col("n_words"),
        tokens_above=n_tokens,
    )
    return cumulative.select(
        "cnt",
        "n_words",
        (F.col("words_above") + F.col("n_words")).alias("words_at_least"),
        ((F.col("tokens_above") + n_tokens) / F.lit(spectrum.totals["tokens"])).alias(
            "coverage"
        ),
    )


WORD_FREQUENCY_SPECTRUM_SQL = f"""
SELECT cnt, n_words, (sum(n_words) OVER (ORDER BY cnt DESC))::BIGINT AS words_at_least,
       sum(cnt * n_words) OVER (ORDER BY cnt DESC) / sum(cnt * n_words) OVER () AS coverage
FROM (SELECT cnt, count(*) AS n_words FROM ({WORD_COUNT_SQL}) GROUP BY cnt)
"""


def word_case_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find words with multiple case variants: ``[folded, spellings, cnt, top_word, top_cnt]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    word_counts = counts.word_count(lines)
    variants = word_counts.groupBy(F.lower("word").alias("folded")).agg(
        F.count("*").alias("spellings"),
        F.sum("cnt").alias("cnt"),
        F.min_by("word", F.struct(-F.col("cnt"), "word")).alias("top_word"),
        F.max("cnt").alias("top_cnt"),
    )
    return variants.where(F.col("spellings") > 1)


WORD_CASE_VARIANTS_SQL = f"""
SELECT folded, count(*) AS spellings, sum(n)::BIGINT AS cnt,
       first(word ORDER BY n DESC, word) AS top_word, max(n) AS top_cnt
FROM (SELECT {sql.lower("word")} AS folded, word, cnt AS n FROM ({WORD_COUNT_SQL}))
GROUP BY folded HAVING spellings > 1
"""


def letter_profile_by_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each initial letter's ``share`` per language in ``documents``, and its ``lift`` over all languages."""
    documents = repartition_small_input(
        spark.read.schema(DOCUMENTS).parquet(f"{table_dir}/documents.parquet")
    )
    letter_counts = checkpoint(
        counts.letter_count(documents, ["lang"], "text"), words=F.sum("cnt")
    )
    totals = _with_total(
        letter_counts.frame, letter_counts.frame, "lang", "in_language"
    )
    totals = _with_total(totals, letter_counts.frame, "letter", "overall")
    share = F.col("cnt") / F.col("in_language")
    overall_share = F.col("overall") / F.lit(letter_counts.totals["words"])
    return totals.select(
        "lang",
        "letter",
        "cnt",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


LETTER_PROFILE_BY_LANGUAGE_SQL = f"""
WITH letters AS (
    SELECT lang, {sql.initial_letter("word")} AS letter
    FROM (SELECT lang, unnest({sql.words("text")}) AS word FROM documents)
)
SELECT lang, letter, cnt, cnt / sum(cnt) OVER (PARTITION BY lang) AS share,
       share / (sum(cnt) OVER (PARTITION BY letter) / sum(cnt) OVER ()) AS lift
FROM (SELECT lang, letter, count(*) AS cnt FROM letters WHERE letter IS NOT NULL GROUP BY ALL)
"""


def feed_distinctive_terms(
    spark: SparkSession, table_dir: str, k: int = 25
) -> DataFrame:
    """Find the `k` most overrepresented terms in each feed relative to the other feeds.

    The score is the log-likelihood keyness of Rayson and Garside (2000).
    Returns ``[feed, term, cnt, other_cnt, score, rank]``.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    catalogue = spark.read.schema(CORPUS_FILES).parquet(
        f"{table_dir}/corpus_files.parquet"
    )
    lines = lookup_join(
        lines, measure(catalogue.select("file_id", "feed")), "file_id", "left"
    )
    per_feed = checkpoint(counts.term_count(lines, ["feed"]), tokens=F.sum("cnt"))
    totals = _with_total(per_feed.frame, per_feed.frame, "feed", "size")
    totals = _with_total(totals, per_feed.frame, "term", "overall")

    total_tokens = F.lit(per_feed.totals["tokens"]).cast("long")
    feed_count = F.col("cnt")
    feed_size = F.col("size")
    other_count = F.col("overall") - feed_count
    other_size = total_tokens - feed_size
    rate = F.col("overall") / total_tokens
    scored = totals.where(
        exact_product(feed_count, other_size) > exact_product(other_count, feed_size)
    ).select(
        "feed",
        "term",
        "cnt",
        other_count.alias("other_cnt"),
        log_likelihood_ratio(
            [(feed_count, feed_size * rate), (other_count, other_size * rate)]
        ).alias("score"),
    )
    return top_per_group(
        scored, ["feed"], [score_sort_key("score", 6).desc(), "term"], k
    )


FEED_DISTINCTIVE_TERMS_SQL = f"""
WITH compared AS (
    SELECT feed, term, cnt, sum(cnt) OVER (PARTITION BY term) - cnt AS outside,
           sum(cnt) OVER (PARTITION BY feed) AS size, sum(cnt) OVER () - size AS other_size,
           sum(cnt) OVER (PARTITION BY term) / sum(cnt) OVER () AS rate
    FROM (SELECT feed, term, count(*) AS cnt FROM {sql.TERMS} LEFT JOIN corpus_files USING (file_id) GROUP BY ALL)
), scored AS (
    SELECT feed, term, cnt, outside::BIGINT AS other_cnt,
           2 * (cnt * ln(cnt / (size * rate)) + outside * ln(greatest(outside, 1) / (other_size * rate))) AS score
    FROM compared WHERE cnt * other_size > outside * size
)
SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY round(score, 6) DESC, term))::INT AS rank
FROM scored QUALIFY rank <= 25
"""


def term_dispersion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure how unevenly each term is distributed across files: ``[term, cnt, n_files, deviation]``.

    ``deviation`` is the deviation of proportions of Gries (2008): 0 for a term distributed in proportion to file size,
    and near 1 for one confined to a small part of the corpus. It separates general vocabulary from file-specific terms.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    per_file = checkpoint(counts.term_count(lines, ["file_id"]), tokens=F.sum("cnt"))
    totals = _with_total(per_file.frame, per_file.frame, "file_id", "size")
    totals = _with_total(totals, per_file.frame, "term", "overall")
    excess = F.col("cnt") / F.col("overall") - F.col("size") / F.lit(
        per_file.totals["tokens"]
    )
    return totals.groupBy("term").agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("n_files"),
        sum_if(excess > 0, excess).alias("deviation"),
    )


TERM_DISPERSION_SQL = f"""
WITH shares AS (
    SELECT term, n, n / sum(n) OVER (PARTITION BY term) AS of_term,
           sum(n) OVER (PARTITION BY file_id) / sum(n) OVER () AS of_text
    FROM (SELECT file_id, term, count(*) AS n FROM {sql.TERMS} GROUP BY ALL)
)
SELECT term, sum(n)::BIGINT AS cnt, count(*) AS n_files,
       (sum(abs(of_term - of_text)) + 1 - sum(of_text)) / 2 AS deviation
FROM shares GROUP BY term
"""


def zipf_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit Zipf's law to each language in ``documents`` by least-squares regression of log10 count on log10 rank.

    Returns ``[lang, n_words, slope, intercept, r2]``. Words with equal counts occupy consecutive ranks
    and their order does not affect the fit, so only the distinct counts are ranked and the words are never sorted.
    """
    documents = repartition_small_input(
        spark.read.schema(DOCUMENTS).parquet(f"{table_dir}/documents.parquet")
    )
    ties = (
        counts.word_count(documents, ["lang"], "text")
        .groupBy("lang", "cnt")
        .agg(F.count("*").alias("length"))
    )
    ties = with_prefix_sums(ties, ["lang"], [F.desc("cnt")], ahead=F.col("length"))
    last_rank = F.col("ahead") + F.col("length")
    # Words that occur once make up about half of a vocabulary, so split rank ranges into chunks to avoid skew.
    chunks = ties.withColumn(
        "first",
        F.explode(F.sequence(F.col("ahead") + 1, last_rank, F.lit(RANKS_PER_ROW))),
    )
    chunks = chunks.repartition(spark.sparkContext.defaultParallelism)
    ranks = F.sequence("first", F.least(F.col("first") + RANKS_PER_ROW - 1, last_rank))
    points = chunks.select("lang", "cnt", F.explode(ranks).alias("rank"))

    y, x = F.log10("cnt"), F.log10("rank")
    has_variance = F.min("cnt") < F.max("cnt")
    return points.groupBy("lang").agg(
        F.count("*").alias("n_words"),
        F.when(has_variance, F.regr_slope(y, x))
        .when(F.count("*") > 1, 0.0)
        .alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r2"),
    )


ZIPF_FIT_SQL = f"""
WITH points AS (
    SELECT lang, log10(count(*)) AS y, log10(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC)) AS x
    FROM (SELECT lang, unnest({sql.words("text")}) AS word FROM documents) GROUP BY lang, word
)
SELECT lang, count(*) AS n_words,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points GROUP BY lang
"""


_DAILY_COUNTS = f"""(
    SELECT {sql.utc_day("written_at")} AS day, term, count(*) AS cnt
    FROM {sql.TERMS} WHERE written_at IS NOT NULL GROUP BY ALL
)"""


def vocabulary_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily vocabulary growth: ``[day, n_tokens, n_terms, new_terms, vocabulary]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    dated_lines = lines.where(F.col("written_at").isNotNull()).withColumn(
        "day", utc_day("written_at")
    )
    first_day = F.min("day").over(Window.partitionBy("term"))
    daily_stats = (
        counts.term_count(dated_lines, ["day"])
        .withColumn("is_new", F.col("day") == first_day)
        .groupBy("day")
        .agg(
            F.sum("cnt").alias("n_tokens"),
            F.count("*").alias("n_terms"),
            F.count_if("is_new").alias("new_terms"),
        )
    )
    cumulative = with_prefix_sums(daily_stats, [], ["day"], known=F.col("new_terms"))
    return cumulative.select(
        *daily_stats.columns, (F.col("known") + F.col("new_terms")).alias("vocabulary")
    )


VOCABULARY_GROWTH_SQL = f"""
SELECT *, (sum(new_terms) OVER (ORDER BY day))::BIGINT AS vocabulary
FROM (
    SELECT day, sum(cnt)::BIGINT AS n_tokens, count(*) AS n_terms, count(*) FILTER (day = first_day) AS new_terms
    FROM (SELECT *, min(day) OVER (PARTITION BY term) AS first_day FROM {_DAILY_COUNTS}) GROUP BY day
)
"""


def trending_terms(
    spark: SparkSession,
    table_dir: str,
    min_count: int = 5,
    min_lift: int = 3,
    prior_days: int = 7,
) -> DataFrame:
    """Find terms whose daily share of tokens is at least `min_lift` times their share over the preceding `prior_days`.

    The prior count uses add-one smoothing, so that a new term has a finite lift.
    Returns ``[day, term, cnt, prior_cnt, lift]``.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    dated_lines = lines.where(F.col("written_at").isNotNull()).withColumn(
        "day", utc_day("written_at")
    )
    daily_counts = checkpoint(counts.term_count(dated_lines, ["day"])).frame
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    candidates = daily_counts.withColumn(
        "prior_cnt", F.zeroifnull(F.sum("cnt").over(lookback_window))
    )

    # Each day's total contributes to its own token count and to the lookback totals of the following days.
    day_offset = F.col("age")
    contributions = daily_counts.groupBy("day").agg(F.sum("cnt").alias("cnt"))
    contributions = contributions.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(prior_days)))
    )
    daily_totals = contributions.groupBy(
        F.date_add("day", day_offset).alias("day")
    ).agg(
        sum_if(day_offset == 0, "cnt").alias("tokens"),
        sum_if(day_offset > 0, "cnt").alias("prior_tokens"),
    )

    joined = lookup_join(
        candidates.where(F.col("cnt") >= min_count),
        checkpoint(daily_totals),
        "day",
        load="tokens",
    )
    numerator = exact_product(F.col("cnt"), F.col("prior_tokens"))
    denominator = exact_product(F.col("prior_cnt") + 1, F.col("tokens"))
    lift = numerator.cast("double") / denominator.cast("double")
    return joined.where(numerator >= denominator * min_lift).select(
        "day", "term", "cnt", "prior_cnt", lift.alias("lift")
    )


TRENDING_TERMS_SQL = f"""
WITH compared AS (
    SELECT day, term, cnt,
           coalesce(sum(cnt) OVER (
               PARTITION BY term ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0) AS earlier,
           sum(cnt) OVER (PARTITION BY day) AS tokens,
           sum(cnt) OVER (
               ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS prior_tokens
    FROM {_DAILY_COUNTS}
)
SELECT day, term, cnt, earlier::BIGINT AS prior_cnt, cnt * prior_tokens / (tokens * (earlier + 1)) AS lift
FROM compared WHERE cnt >= 5 AND cnt * prior_tokens >= 3 * tokens * (earlier + 1)
"""


def spelling_suggestions(
    spark: SparkSession, table_dir: str, times: int = 10
) -> DataFrame:
    """Return the most likely correction for each term: ``[term, cnt, n_candidates, suggestion, suggestion_cnt]``.

    A candidate has at least `times` times the term's count and is one edit away: an insertion, deletion, substitution
    or adjacent transposition of code points. The most frequent candidate is chosen, with ties broken by byte order.
    Terms with no candidate are omitted.

    Terms one edit apart share the prefix and suffix around the edit, so that context is used as an equi-join key.
    The join carries term ids rather than text, so the cost of even a huge token is linear in its length.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    vocabulary = checkpoint(
        counts.term_count(lines).select(
            F.monotonically_increasing_id().alias("id"), "term", "cnt"
        )
    )
    sanitized = vocabulary.frame.withColumn("term", F.make_valid_utf8("term"))
    rename_map = {"id": "suggestion_id", "term": "suggestion", "cnt": "suggestion_cnt"}

    candidates = checkpoint(
        edit_contexts(sanitized.where(F.col("cnt") >= times)).withColumnsRenamed(
            rename_map
        )
    )
    is_eligible = (F.col("suggestion_cnt") >= times * F.col("cnt")) & (
        F.col("suggestion_id") != F.col("id")
    )
    pairs = (
        lookup_join(edit_contexts(sanitized), candidates, CONTEXT_COLUMNS)
        .where(is_eligible)
        .select("id", "suggestion_id")
        .distinct()
    )
    frequent_terms = vocabulary.derive(
        vocabulary.frame.where(F.col("cnt") >= times).withColumnsRenamed(rename_map)
    )
    best = F.min(F.struct(-F.col("suggestion_cnt"), "suggestion"))["suggestion"]
    suggestions = (
        lookup_join(checkpoint(pairs).frame, frequent_terms, "suggestion_id")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_candidates"),
            best.alias("suggestion"),
            F.max("suggestion_cnt").alias("suggestion_cnt"),
        )
    )
    return vocabulary.hinted.join(suggestions, "id").drop("id")


def _with_total(
    rows: DataFrame, counts_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Sum ``cnt`` in `counts_df` by `key` and join the total to `rows` as column `name`."""
    totals = checkpoint(
        counts_df.groupBy(key).agg(
            F.sum("cnt").alias(name), F.count("*").alias("_load")
        )
    )
    return lookup_join(rows, totals, key, load="_load", match_nulls=True).drop("_load")
