"""Queries for the TF-IDF index, its underlying statistics and its export formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import score_sort_key, sum_if
from termloom.functions.tokens import index_terms
from termloom.incremental import EditableIndex
from termloom.operators import tfidf
from termloom.plans.ranking import (
    pack_blocks,
    with_prefix_sums,
    top_per_group,
    with_sequential_ids,
)
from termloom.plans.sized import scratch_path, repartition_small_input, store
from termloom.queries import sql
from termloom.sources import files
from termloom.sources.tables import CONVERSATIONS, DOC_CHANGES, DOC_RECORDS, DOCUMENTS


def term_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each index term in each document of ``doc_records``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    return tfidf.term_frequency(docs)


TERM_FREQUENCY_SQL = (
    f"SELECT term, doc_id, count(*) AS tf FROM {sql.INDEX_TERMS} GROUP BY ALL"
)


def document_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the records that contain each index term: ``[term, df]``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    record_terms = docs.select(
        F.explode(F.array_distinct(index_terms("text"))).alias("term")
    )
    return record_terms.groupBy("term").agg(F.count("*").alias("df"))


DOCUMENT_FREQUENCY_SQL = (
    f"SELECT term, count(DISTINCT row_id) AS df FROM {sql.INDEX_TERMS} GROUP BY term"
)


def inverse_document_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each index term's document frequency and IDF, ``log10(N / df)``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    return tfidf.idf_table(docs).frame.select("term", "df", "idf")


INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, df, log10((SELECT count(*) FROM doc_records) / df) AS idf FROM ({DOCUMENT_FREQUENCY_SQL})
"""


def corpus_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize ``doc_records`` and its index in one row: ``[n, n_ids, n_empty, n_tokens, n_terms, n_postings]``.

    These count records, documents, records without terms, term occurrences, distinct terms and
    distinct (term, document) pairs.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    # A record without terms produces one row, with a null position and a null term.
    tokens = docs.select(
        "doc_id", F.posexplode_outer(index_terms("text")).alias("pos", "term")
    )
    postings = tokens.groupBy("doc_id", "term").agg(
        F.count("term").alias("tf"),
        F.count_if(F.zeroifnull("pos") == 0).alias("opened"),
    )
    return postings.agg(
        F.zeroifnull(F.sum("opened")).alias("n"),
        F.count_distinct("doc_id").alias("n_ids"),
        sum_if(F.col("term").isNull(), "opened").alias("n_empty"),
        F.zeroifnull(F.sum("tf")).alias("n_tokens"),
        F.count_distinct("term").alias("n_terms"),
        F.count("term").alias("n_postings"),
    )


CORPUS_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM doc_records) AS n,
       (SELECT count(DISTINCT doc_id) FROM doc_records) AS n_ids,
       (SELECT count(*) FROM doc_records) - count(DISTINCT row_id) AS n_empty,
       count(*) AS n_tokens, count(DISTINCT term) AS n_terms, count(DISTINCT (term, doc_id)) AS n_postings
FROM {sql.INDEX_TERMS}
"""


def tfidf_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each row of ``documents``."""
    documents = repartition_small_input(
        spark.read.schema(DOCUMENTS).parquet(f"{table_dir}/documents.parquet")
    )
    return tfidf.tfidf(documents, unique_ids=True)


TFIDF_WEIGHTS_SQL = f"SELECT term, doc_id, weight FROM {sql.weights('documents')}"


def document_keywords(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` terms per document by TF-IDF weight: ``[doc_id, term, weight, rank]``."""
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    weights = tfidf.tfidf(docs)
    top_k = top_per_group(
        weights, ["doc_id"], [score_sort_key("weight").desc(), "term"], k
    )
    return top_k.select("doc_id", "term", "weight", "rank")


DOCUMENT_KEYWORDS_SQL = f"""
SELECT doc_id, term, weight, (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term))::INT AS rank
FROM {sql.WEIGHTS} QUALIFY rank <= 10
"""


def sorted_term_dictionary(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write all index terms in byte order: ``[term, term_id, n_postings, first_posting, min_doc_id, max_doc_id]``.

    ``term_id`` is sequential from 0, and ``first_posting`` is the term's offset in the sorted postings.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    postings = tfidf.term_frequency(docs).groupBy("term")
    summary = postings.agg(
        F.count("*").alias("n_postings"),
        F.min("doc_id").alias("min_doc_id"),
        F.max("doc_id").alias("max_doc_id"),
    )
    indexed_terms = with_prefix_sums(
        summary, [], ["term"], term_id=F.lit(1), first_posting=F.col("n_postings")
    )
    dictionary = indexed_terms.select(
        "term", "term_id", "n_postings", "first_posting", "min_doc_id", "max_doc_id"
    )

    output = output or scratch_path(spark, "dictionary")
    dictionary.orderBy("term").write.parquet(output)
    return spark.read.schema(dictionary.schema).parquet(output)


SORTED_TERM_DICTIONARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS n_postings,
       (sum(count(*)) OVER (ORDER BY term) - count(*))::BIGINT AS first_posting,
       min(doc_id) AS min_doc_id, max(doc_id) AS max_doc_id
FROM ({TERM_FREQUENCY_SQL}) GROUP BY term
"""


def posting_blocks(
    spark: SparkSession,
    table_dir: str,
    output: str | None = None,
    block_size: int = 128,
) -> DataFrame:
    """Write each term's postings in blocks, sorted by document id: ``[term, block_no, doc_ids, tfs, max_weight]``.

    ``max_weight`` lets a search service skip a block that cannot improve its results.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    packed = pack_blocks(
        tfidf.term_frequency(docs), "term", ["doc_id", "tf"], block_size
    ).select(
        "term",
        "block_no",
        F.col("entries.doc_id").alias("doc_ids"),
        F.col("entries.tf").alias("tfs"),
    )
    with_max_weight = tfidf.add_tfidf_weights(
        packed.withColumn("tf", F.array_max("tfs")), tfidf.idf_table(docs)
    )
    blocks = with_max_weight.select(
        *packed.columns, F.col("weight").alias("max_weight")
    )

    output = output or scratch_path(spark, "blocks")
    blocks.write.parquet(output)
    return spark.read.schema(blocks.schema).parquet(output)


POSTING_BLOCKS_SQL = f"""
SELECT term, block_no, list(doc_id ORDER BY doc_id) AS doc_ids, list(tf ORDER BY doc_id) AS tfs,
       max(weight) AS max_weight
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 128 AS block_no FROM {sql.WEIGHTS})
GROUP BY term, block_no
"""


def document_unit_vectors(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix of L2-normalized TF-IDF document vectors to ``<output>/matrix``, and return it.

    The vocabulary, with ids assigned in byte order, is written to ``<output>/terms``.
    """
    output = output or scratch_path(spark, "vectors")
    files.require_not_exists(spark, output)
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    indexed_terms = with_sequential_ids(tfidf.idf_table(docs).frame, "term", "term_id")
    vocabulary = store(
        indexed_terms.select("term_id", "term", "df", "idf"), f"{output}/terms"
    )
    matrix = tfidf.unit_vectors(docs, vocabulary)
    matrix.write.parquet(f"{output}/matrix")
    return spark.read.schema(matrix.schema).parquet(f"{output}/matrix")


DOCUMENT_UNIT_VECTORS_SQL = f"""
SELECT doc_id, term_id, weight / norm AS unit_weight, norm
FROM (
    SELECT *, dense_rank() OVER (ORDER BY term) - 1 AS term_id,
           sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm
    FROM {sql.WEIGHTS}
) WHERE weight > 0
"""


def weigh_new_texts(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save IDF on ``documents``, then compute TF-IDF per conversation; unseen terms get a null weight."""
    documents = repartition_small_input(
        spark.read.schema(DOCUMENTS).parquet(f"{table_dir}/documents.parquet")
    )
    turns = repartition_small_input(
        spark.read.schema(CONVERSATIONS).parquet(f"{table_dir}/conversations.parquet")
    )
    idfs = tfidf.idf_table(documents).frame.select("term", "df", "idf")
    saved_idfs = store(idfs, output or scratch_path(spark, "idf"))
    return tfidf.add_tfidf_weights(
        tfidf.term_frequency(turns, "conv_id"), saved_idfs, "left"
    ).select("conv_id", "term", "tf", "weight")


WEIGH_NEW_TEXTS_SQL = f"""
WITH frequencies AS (
    SELECT conv_id, term, count(*) AS tf
    FROM (SELECT conv_id, unnest({sql.index_terms("text")}) AS term FROM conversations) GROUP BY ALL
)
SELECT conv_id, term, tf, tf * log10((SELECT count(*) FROM documents) / df) AS weight
FROM frequencies LEFT JOIN (SELECT DISTINCT term, df FROM {sql.weights("documents")}) USING (term)
"""


def tfidf_index_upsert(
    spark: SparkSession, table_dir: str, output: str | None = None
) -> DataFrame:
    """Write the index of ``doc_records``, apply ``doc_changes`` in weekly batches, and return the final weights.

    Given the `output` of an earlier complete or partial run, only new or changed weeks are applied.
    """
    docs = repartition_small_input(
        spark.read.schema(DOC_RECORDS).parquet(f"{table_dir}/doc_records.parquet")
    )
    changes = spark.read.schema(DOC_CHANGES).parquet(f"{table_dir}/doc_changes.parquet")
    index = EditableIndex(spark, output or scratch_path(spark, "index"))
    index.load(docs)
    index.apply_weeks(changes)
    return index.read()


TFIDF_INDEX_UPSERT_SQL = f"""
WITH newest AS (
    FROM doc_changes WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
), edited AS (
    SELECT doc_id, text FROM doc_records ANTI JOIN newest USING (doc_id)
    UNION ALL SELECT doc_id, text FROM newest WHERE change_kind = 'put'
)
SELECT term, doc_id, tf, weight FROM {sql.weights("edited")}
"""
