"""Batch search queries that run every search in ``saved_searches`` in one pass over a collection.

Search text is tokenized like a document; there are no query operators. Terms that appear in no search
are filtered out before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import tokens_after, score_sort_key, sum_if
from termloom.functions.tokens import index_terms, terms
from termloom.operators.cooccurrence import LinePairs, followers, aggregate_by_pair
from termloom.operators.counts import terms_in_context
from termloom.operators.tfidf import (
    idf,
    idf_table,
    index_entries,
    is_header,
    search_terms,
)
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import top_per_group
from termloom.plans.sized import Sized, checkpoint, repartition_small_input
from termloom.queries import sql
from termloom.sources.tables import CORPUS_LINES, DOC_RECORDS, SAVED_SEARCHES

_RANK_DOCUMENTS = "(row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id))::INT AS rank"


def ranked_search(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` documents per search by summed TF-IDF: ``[search_id, doc_id, matched, score, rank]``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{table_dir}/saved_searches.parquet"
    )
    entries, hits = _find_search_hits(docs, searches)
    scores = hits.groupBy("search_id", "doc_id").agg(
        F.count("*").cast("int").alias("matched"),
        F.sum(F.col("tf") * idf(entries.totals["records"])).alias("score"),
    )
    return top_per_group(
        scores, ["search_id"], [score_sort_key("score").desc(), "doc_id"], k
    )


RANKED_SEARCH_SQL = f"""
SELECT *, {_RANK_DOCUMENTS}
FROM (
    SELECT search_id, doc_id, count(*)::INT AS matched, sum(weight) AS score
    FROM {sql.WEIGHTS} JOIN {sql.SEARCH_TERMS} USING (term) GROUP BY search_id, doc_id
) QUALIFY rank <= 10
"""


def bm25_search(
    spark: SparkSession, table_dir: str, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top `k` documents per search by Okapi BM25: ``[search_id, doc_id, score, rank]``.

    :param k1: term frequency saturation; higher values saturate more slowly.
    :param b: strength of document length normalization, from 0 to 1.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{table_dir}/saved_searches.parquet"
    )
    entries, hits = _find_search_hits(docs, searches)
    n_documents = entries.totals["documents"]
    avg_doc_length = entries.totals["tokens"] / max(n_documents, 1)
    doc_lengths = entries.where(is_header()).select(
        "doc_id", F.col("tf").alias("length")
    )

    tf, doc_freq = F.col("tf"), F.col("holders")
    bm25_idf = F.log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_weight = (
        tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("length") / avg_doc_length))
    )
    grouped_hits = hits.join(doc_lengths.hinted, "doc_id").groupBy(
        "search_id", "doc_id"
    )
    scores = grouped_hits.agg(F.sum(bm25_idf * tf_weight).alias("score"))
    return top_per_group(
        scores, ["search_id"], [score_sort_key("score").desc(), "doc_id"], k
    )


BM25_SEARCH_SQL = f"""
WITH postings AS (
    SELECT term, doc_id, tf, count(*) OVER (PARTITION BY term) AS holders,
           (SELECT count(DISTINCT doc_id) FROM doc_records) AS documents,
           sum(tf) OVER (PARTITION BY doc_id) / sum(tf) OVER () AS text_share
    FROM {sql.WEIGHTS}
)
SELECT *, {_RANK_DOCUMENTS}
FROM (
    SELECT search_id, doc_id,
           sum(ln(1 + (documents - holders + 0.5) / (holders + 0.5))
               * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * text_share * documents))) AS score
    FROM postings JOIN {sql.SEARCH_TERMS} USING (term) GROUP BY search_id, doc_id
) QUALIFY rank <= 10
"""


def all_terms_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find documents containing all terms of a search and count the occurrences: ``[search_id, doc_id, hits]``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{table_dir}/saved_searches.parquet"
    )
    query_terms = search_terms(searches)
    postings = index_entries(docs, only=query_terms).where(~is_header())
    grouped_hits = lookup_join(postings, query_terms, "term").groupBy(
        "search_id", "doc_id", "n_terms"
    )
    match_counts = grouped_hits.agg(
        F.count("*").alias("matched"), F.sum("tf").alias("hits")
    )
    return match_counts.where(F.col("matched") == F.col("n_terms")).select(
        "search_id", "doc_id", "hits"
    )


ALL_TERMS_SEARCH_SQL = f"""
SELECT search_id, doc_id, count(*) AS hits
FROM {sql.INDEX_TERMS}
JOIN (SELECT *, count(*) OVER (PARTITION BY search_id) AS needed FROM {sql.SEARCH_TERMS}) USING (term)
GROUP BY search_id, doc_id, needed HAVING count(DISTINCT term) = needed
"""


def phrase_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find documents with an exact phrase match within one record: ``[search_id, doc_id, hits, first_pos]``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{table_dir}/saved_searches.parquet"
    )
    phrases = searches.select(
        "search_id", index_terms("search_text").alias("phrase")
    ).where(F.size("phrase") > 0)
    phrases = checkpoint(
        phrases.withColumn("term", F.get("phrase", 0)), longest=F.max(F.size("phrase"))
    )
    lookahead = tokens_after("terms", F.col("pos") - 1, phrases.totals["longest"] or 0)
    tokens = terms_in_context(docs, ["doc_id"], index_terms, "text")
    spans = tokens.select("doc_id", "pos", "term", lookahead.alias("ahead"))
    hits = lookup_join(spans, phrases, "term").where(
        F.slice("ahead", 1, F.size("phrase")).eqNullSafe(F.col("phrase"))
    )
    return hits.groupBy("search_id", "doc_id").agg(
        F.count("*").alias("hits"), F.min("pos").alias("first_pos")
    )


PHRASE_SEARCH_SQL = f"""
WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS needed
    FROM {sql.explode_tokens("saved_searches", sql.index_terms("search_text"), "term")}
), found AS (
    SELECT search_id, doc_id, held.pos - wanted.pos AS opening
    FROM {sql.INDEX_TERMS} held JOIN wanted USING (term)
    GROUP BY search_id, doc_id, held.row_id, opening, needed HAVING count(*) = needed
)
SELECT search_id, doc_id, count(*) AS hits, min(opening) AS first_pos FROM found GROUP BY search_id, doc_id
"""


def search_expansion(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` query expansion terms per search: ``[search_id, term, score, rank]``.

    A candidate's score is its likelihood of following the query terms on a line, times its line-level IDF.
    Only pairs that start with a query term are generated.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{table_dir}/saved_searches.parquet"
    )
    query_terms = search_terms(searches, terms).select(
        "search_id", F.col("term").alias("w1")
    )
    tails = lookup_join(
        LinePairs(lines).tails(), query_terms.select("w1"), "w1", "left_semi"
    )
    pair_counts = checkpoint(
        aggregate_by_pair(followers(tails), F.count("*").alias("cnt"))
    ).frame
    totals = pair_counts.groupBy("w1").agg(F.sum("cnt").alias("marginal"))
    pairs = lookup_join(
        pair_counts,
        query_terms.derive(totals.join(query_terms.hinted, "w1")),
        "w1",
        load="marginal",
    )
    candidates = pairs.groupBy("search_id", F.col("w2").alias("term")).agg(
        F.sum(F.col("cnt") / F.col("marginal")).alias("likelihood")
    )
    original_terms = query_terms.select("search_id", F.col("w1").alias("term"))
    new_terms = lookup_join(
        candidates, original_terms, ["search_id", "term"], "left_anti"
    )
    with_idf = new_terms.join(idf_table(lines, terms, "line").hinted, "term")
    scores = with_idf.select(
        "search_id", "term", (F.col("idf") * F.col("likelihood")).alias("score")
    )
    return top_per_group(
        scores, ["search_id"], [score_sort_key("score").desc(), "term"], k
    )


SEARCH_EXPANSION_SQL = f"""
WITH wanted AS (SELECT DISTINCT search_id, unnest({sql.terms("search_text")}) AS term FROM saved_searches),
rarities AS (
    SELECT term, log10((SELECT count(*) FROM corpus_lines) / count(DISTINCT row_id)) AS idf
    FROM {sql.TERMS} GROUP BY term
), candidates AS (
    SELECT search_id, w2 AS term, sum(rel_freq) AS likelihood
    FROM {sql.PAIR_STATS} JOIN wanted ON w1 = wanted.term GROUP BY search_id, w2
)
SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, term))::INT AS rank
FROM (
    SELECT search_id, term, idf * likelihood AS score
    FROM candidates ANTI JOIN wanted USING (search_id, term) JOIN rarities USING (term)
) QUALIFY rank <= 5
"""


def _find_search_hits(docs: DataFrame, searches: DataFrame) -> tuple[Sized, DataFrame]:
    """Return the index entries for the query terms, and a ``[search_id, doc_id, term, tf, df, holders]`` row per hit.

    ``holders`` is the number of documents containing the term, whereas ``df`` is the number of records.
    """
    query_terms = search_terms(searches)
    entries = checkpoint(
        index_entries(docs, only=query_terms),
        records=sum_if(is_header(), "records"),
        documents=sum_if(is_header(), F.lit(1)),
        tokens=sum_if(is_header(), "tf"),
    )
    postings = entries.frame.where(~is_header())
    doc_freqs = postings.groupBy("term").agg(
        F.sum("records").alias("df"), F.count("*").alias("holders")
    )
    return entries, lookup_join(
        postings,
        query_terms.derive(doc_freqs.join(query_terms.hinted, "term")),
        "term",
        load="holders",
    )
