"""
TF-IDF: ``weight = tf * log10(N / df)``, neither smoothed nor normalised.

``tf`` counts a term's occurrences across all records of a document. ``df`` and ``N`` count *records*: those containing
the term, and the total including duplicate and empty records. A term in every record is kept, with weight 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.columns import histogram, sum_if
from termloom.functions.tokens import INDEX_TERM_DELIMITERS, Tokenizer, index_terms
from termloom.plans.joins import SALT, SaltingPlan, lookup_join
from termloom.plans.sized import Sized, checkpoint, tasks_for


def term_frequency(
    docs: DataFrame, key: str = "doc_id", unique_ids: bool = False
) -> DataFrame:
    """Count the occurrences of each term in each document: ``[term, key, tf]``.

    :param unique_ids: whether record ids are guaranteed to be unique, which avoids the shuffle.
    """
    if unique_ids:
        tokenized = docs.select(key, index_terms("text").alias("terms"))
        return tokenized.select(key, F.inline(histogram("terms", "term", "tf"))).select(
            "term", key, "tf"
        )
    return _explode_terms(docs, key).groupBy("term", key).agg(F.count("*").alias("tf"))


def _explode_terms(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    return docs.select(key, F.explode(index_terms("text")).alias("term"))


def idf_table(
    docs: DataFrame, tokenize: Tokenizer = index_terms, text_col: str = "text"
) -> Sized:
    """Compute ``[term, term_id, df, idf]`` in a single pass over the documents.

    The totals are ``records`` (N) and ``df_sum``. Term ids are unique, but neither consecutive nor ordered.
    """
    # Each record has exactly one row at position 0 (or null if it has no terms), so counting those rows gives N.
    counts = (
        docs.select(
            F.posexplode_outer(F.array_distinct(tokenize(text_col))).alias(
                "pos", "term"
            )
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            F.count_if(F.zeroifnull("pos") == 0).alias("opened"),
        )
        .withColumn("term_id", F.monotonically_increasing_id())
    )
    stats = checkpoint(
        counts, records=F.zeroifnull(F.sum("opened")), df_sum=F.zeroifnull(F.sum("df"))
    )
    return stats.where(F.col("term").isNotNull()).select(
        "term", "term_id", "df", idf(stats.totals["records"])
    )


def idf(n_records: int) -> Column:
    """Return the inverse document frequency of the ``df`` column for a corpus of `n_records` records."""
    return F.log10(F.lit(n_records) / F.col("df")).alias("idf")


def add_tfidf_weights(
    frequencies: DataFrame, idfs: Sized, how: str = "inner", n_rows: int | None = None
) -> DataFrame:
    """Join ``[term, tf]`` rows with `idfs` and add the TF-IDF ``weight`` column.

    With ``how="left"``, terms missing from `idfs` are kept, with a null weight. See `lookup_join` for `n_rows`.
    """
    joined = lookup_join(frequencies, idfs, "term", how, load="df", n_rows=n_rows)
    return joined.withColumn("weight", F.col("tf") * F.col("idf"))


def weighted_term_frequency(docs: DataFrame, idfs: Sized) -> DataFrame:
    """Compute the `term_frequency` of the documents and add TF-IDF weights, as in `add_tfidf_weights`.

    If `idfs` is the documents' own `idf_table`, its totals estimate the output row count. A single shuffle, sized
    for that count, then serves both the term frequency aggregation and the IDF join.
    """
    if "df_sum" not in idfs.totals:
        return add_tfidf_weights(term_frequency(docs), idfs)
    tasks = tasks_for(docs.sparkSession, idfs.totals["df_sum"])
    tf = F.count("*").alias("tf")
    if idfs.fits_broadcast:
        return add_tfidf_weights(
            _explode_terms(docs)
            .repartition(tasks, "term", "doc_id")
            .groupBy("term", "doc_id")
            .agg(tf),
            idfs,
        )
    salting = SaltingPlan.for_loads(idfs.frame, ["term"], F.col("df"), tasks)
    keys = ["term", SALT]
    counts = (
        salting.scatter(_explode_terms(docs), by=["doc_id"])
        .repartition(tasks, *keys)
        .groupBy(*keys, "doc_id")
        .agg(tf)
    )
    joined = counts.join(
        salting.replicate(idfs.frame).repartition(tasks, *keys).hint("merge"), keys
    )
    return joined.drop(SALT).withColumn("weight", F.col("tf") * F.col("idf"))


def tfidf(docs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Build the weighted inverted index: ``[term, doc_id, weight]``. See `term_frequency` for `unique_ids`."""
    idfs = idf_table(docs)
    if unique_ids:
        weighted = add_tfidf_weights(
            term_frequency(docs, unique_ids=True), idfs, n_rows=idfs.totals["df_sum"]
        )
    else:
        weighted = weighted_term_frequency(docs, idfs)
    return weighted.select("term", "doc_id", "weight")


def weight_matrix(docs: DataFrame, idfs: Sized) -> DataFrame:
    """Return the sparse document-term matrix of positive weights: ``[doc_id, term_id, tf, df, weight]``."""
    weights = weighted_term_frequency(docs, idfs).where(F.col("weight") > 0)
    return weights.select("doc_id", "term_id", "tf", "df", "weight")


def unit_vectors(docs: DataFrame, idfs: Sized) -> DataFrame:
    """L2-normalise each document vector of the `weight_matrix`: ``[doc_id, term_id, unit_weight, norm]``."""
    # Partition by document so that a task aggregating by document only holds state for its own subset of documents.
    matrix = checkpoint(
        weight_matrix(docs, idfs)
        .select("doc_id", "term_id", "weight")
        .repartition("doc_id")
    ).frame
    norms = matrix.groupBy("doc_id").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.count("*").alias("n_terms")
    )
    with_norms = lookup_join(matrix, checkpoint(norms), "doc_id", load="n_terms")
    return with_norms.select(
        "doc_id",
        "term_id",
        (F.col("weight") / F.col("norm")).alias("unit_weight"),
        "norm",
    )


def index_entries_upper_bound() -> Column:
    """Return an aggregate that upper-bounds the `index_entries` row count by counting the delimiters in ``text``."""
    text = F.coalesce("text", F.lit(""))
    n_delimiters = sum(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sep)))
        for sep in INDEX_TERM_DELIMITERS
    )
    return F.zeroifnull(F.sum(n_delimiters + 2)).alias("entries")


def index_entries(
    docs: DataFrame,
    group_cols: Sequence[str] = ("doc_id",),
    only: Sized | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the additive counts needed to build an index: ``[*group_cols, term, tf, records]``.

    ``records`` counts the document's records that contain the term. Each document also has a *header*
    entry with a null term, whose ``tf`` is the document length and whose ``records`` is its total record count.

    :param only: an allowlist with a ``term`` column. Other terms are filtered out before the shuffle.
    :param n_rows: the estimated number of entries, used to choose the number of shuffle partitions.
    """
    tokenized = docs.select(*group_cols, index_terms("text").alias("terms"))
    header = F.struct(
        F.lit(None).cast("string").alias("term"),
        F.size("terms").cast("long").alias("tf"),
    )
    entries = tokenized.select(
        *group_cols,
        F.inline(F.concat(F.array(header), histogram("terms", "term", "tf"))),
    )
    if only is not None:
        allowed_terms = only.frame.select("term").union(
            docs.sparkSession.range(1).select(F.lit(None))
        )
        entries = lookup_join(
            entries, only.derive(allowed_terms), "term", "left_semi", match_nulls=True
        )
    if n_rows is not None:
        entries = entries.repartition(
            tasks_for(docs.sparkSession, n_rows), *group_cols, "term"
        )
    return entries.groupBy(*group_cols, "term").agg(
        F.sum("tf").alias("tf"), F.count("*").alias("records")
    )


def is_header() -> Column:
    return F.col("term").isNull()


def compute_weighted_index(entries: DataFrame) -> DataFrame:
    """Build the weighted index from `index_entries`, scanning them twice: ``[term, doc_id, tf, df, weight]``."""
    counts = entries.groupBy("term").agg(F.sum("records").alias("df"))
    stats = checkpoint(
        counts, records=sum_if(is_header(), "df"), df_sum=sum_if(~is_header(), "df")
    )
    idfs = stats.where(~is_header()).select("term", "df", idf(stats.totals["records"]))
    weighted = add_tfidf_weights(
        entries.where(~is_header()), idfs, n_rows=stats.totals["df_sum"]
    )
    return weighted.select("term", "doc_id", "tf", "df", "weight")


def search_terms(searches: DataFrame, tokenize: Tokenizer = index_terms) -> Sized:
    """Return the distinct terms of each search along with their count: ``[search_id, n_terms, term]``."""
    distinct = searches.select(
        "search_id", F.array_distinct(tokenize("search_text")).alias("terms")
    )
    return checkpoint(
        distinct.select(
            "search_id",
            F.size("terms").alias("n_terms"),
            F.explode("terms").alias("term"),
        )
    )
