"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and all but the last preserve
the input columns. Every stage processes full texts without truncation and returns no rows for empty input.
Columns outside the ``documents`` schema never affect processing, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.byte_bpe import encode, load_multilingual_vocabulary
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.jaccard_join import drop_near_duplicates
from termloom.llm.quality_rules import filter_by_quality
from termloom.llm.substring_dedup import remove_duplicate_passages
from termloom.plans.sized import scratch_path, repartition_small_input
from termloom.session import DEFAULT_SETTINGS


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Ties on id are broken by text hash, and one copy of duplicate rows is kept. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents left empty.

    Duplicate rows are edited identically, and texts that had no words are kept. ``n_chars`` is recomputed.
    """
    deduped = remove_duplicate_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Duplicate rows get the same result, and texts with no words are kept.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``[doc_id, n_tokens, ids]``, failing if any does not round-trip to its original text.

    Duplicate rows are encoded separately, and a null or empty text produces no tokens.
    """
    return encode(docs, load_multilingual_vocabulary(), offsets=False, verify=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply `STAGES` to the ``documents`` table, materializing each result as Parquet for the next stage.

    :param output: a new directory for the results, one table per stage. Defaults to this run's scratch space in the
        shared checkpoint directory, which is retained until the application exits.
    """
    output = output or scratch_path(spark, "pipeline")
    docs = repartition_small_input(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config(map=DEFAULT_SETTINGS)
        .getOrCreate()
    )
    run_pipeline(session, args.tables, args.output)
