"""Token counts. Map-side aggregation means a hot key adds only one row per task to the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.columns import sum_if
from termloom.functions.tokens import Tokenizer, initial_letter, terms, words
from termloom.plans.sized import Sized, checkpoint


def word_count(
    lines: DataFrame, by: Sequence[str] = (), column: str = "line"
) -> DataFrame:
    """Count the occurrences of each word, preserving case and punctuation: ``[*by, word, cnt]``.

    Line breaks separate words, so `column` can also hold entire documents.
    """
    tokens = lines.select(*by, F.explode(words(column)).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def letter_count(
    lines: DataFrame, by: Sequence[str] = (), column: str = "line"
) -> DataFrame:
    """Count the words that start with each letter: ``[*by, letter, cnt]``."""
    tokens = lines.select(*by, F.explode(words(column)).alias("word"))
    # Pre-aggregate by raw first character so case mapping and the letter check run on only a few thousand rows.
    first_char_counts = tokens.groupBy(
        *by, F.substring("word", 1, 1).alias("first")
    ).agg(F.count("*").alias("cnt"))
    letters = first_char_counts.withColumn("letter", initial_letter("first"))
    counts = letters.groupBy(*by, "letter").agg(
        sum_if(F.col("letter").isNotNull(), "cnt").alias("cnt")
    )
    return counts.where(F.col("cnt") > 0)


def term_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term, using the co-occurrence tokenizer: ``[*by, term, cnt]``."""
    tokens = lines.select(*by, F.explode(terms("line")).alias("term"))
    return tokens.groupBy(*by, "term").agg(F.count("*").alias("cnt"))


def merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts as 64-bit integers, dropping rows with a null key or count: ``[*keys, cnt]``."""
    for name in (*keys, "cnt"):
        counts = counts.where(F.col(name).isNotNull())
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def terms_in_context(
    lines: DataFrame,
    keep: Sequence[str] = (),
    tokenize: Tokenizer = terms,
    column: str = "line",
) -> DataFrame:
    """Explode each row into its terms, keeping the full term array alongside: ``[*keep, terms, pos, term]``.

    The array is not copied per term as long as it is dropped before the next shuffle.
    """
    tokenized = lines.select(*keep, tokenize(column).alias("terms"))
    # A plain explode would make Spark tokenize two more times just to check whether the array is empty.
    return tokenized.select(
        "*", F.posexplode_outer("terms").alias("pos", "term")
    ).where(F.col("term").isNotNull())


def normalize_watch_list(entries: DataFrame) -> Sized:
    """Lowercase and deduplicate the non-null values of the ``term`` column. Values are not trimmed or split."""
    return checkpoint(
        entries.where(F.col("term").isNotNull())
        .select(F.lower("term").alias("term"))
        .distinct()
    )
