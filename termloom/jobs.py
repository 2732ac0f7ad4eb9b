"""Batch jobs that turn text directories into sorted text, a resumable runner, and jobs that consume their output.

Each text job reads a file or directory of UTF-8 lines and writes a new directory. It fails fast if that
directory exists, and writes the ``_SUCCESS`` marker only once all output is complete.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import score_sort_key, explode_range, sum_if
from termloom.operators.cooccurrence import (
    MAX_TASKS,
    MODEST_PAIRS_PER_CORE,
    PAIRS_PER_TASK,
    margin_table,
    pair_counts,
    with_relative_frequency,
)
from termloom.operators.counts import letter_count, word_count
from termloom.operators.stripes import sorted_pair_counts
from termloom.operators.tfidf import search_terms, tfidf
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import with_prefix_sums, top_per_group
from termloom.plans.sized import (
    Sized,
    checkpoint,
    scan_parallelism,
    store,
    store_in_chunks,
    tasks_for,
)
from termloom.sources import files
from termloom.sources.keyed_text import (
    LETTER_COUNTS,
    PAIR_COUNTS,
    PAIR_SHARES,
    POSTINGS,
    WORD_COUNTS,
    read_validated,
    validate_shard_count,
    list_shard_files,
    shard_for_term,
    write_sharded,
    write_sorted,
)
from termloom.sources.text import (
    OPEN_COST_BYTES,
    TextTree,
    parse_documents,
    write_lines,
)

log = logging.getLogger(__name__)

WRITTEN = "written"
KEPT = "kept"
FAILED = "failed"

# The two output subdirectories of `document_export_job`.
EXPORT, CATALOGUE = "export", "catalogue"

# Sorting scans its input twice, once for sampling. From this size up, materializing counts is cheaper than recomputing.
LARGE_BYTES_PER_CORE = 8 << 20

# Typical bytes per line, used to estimate an index's posting count from its size.
TYPICAL_POSTING_BYTES = 30

# Weights within this absolute difference are treated as equal, even near zero.
_ABSOLUTE_TOLERANCE = 1e-9


class Corpus:
    """The text corpus at `path` and its co-occurrence statistics. Files are listed eagerly and read lazily.

    :param shared: whether several jobs will use the corpus, making expensive results worth materializing.
    :param needs_margins: whether `margins` will be accessed. The marginal counts give the number of pairs up front,
        which determines the number of tasks used to generate them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shared: bool = False,
        needs_margins: bool = False,
    ):
        self.spark = spark
        self.shared = shared
        self.needs_margins = needs_margins
        self.tree = TextTree(spark, path)
        has_small_files = self.tree.n_bytes < self.tree.n_files * OPEN_COST_BYTES
        self._stores_lines = shared and has_small_files

    @cached_property
    def lines(self) -> DataFrame:
        return (
            checkpoint(self.tree.lines()).frame
            if self._stores_lines
            else self.tree.lines()
        )

    @cached_property
    def margins(self) -> Sized:
        return margin_table(self.lines)

    @cached_property
    def pair_counts(self) -> DataFrame:
        return (
            self._stored_pairs.frame if self._stored_pairs else pair_counts(self.lines)
        )

    @property
    def n_cells(self) -> int | None:
        """The row count of `pair_counts`, or None if it is not materialized."""
        return self._stored_pairs.rows if self._stored_pairs else None

    @cached_property
    def _stored_pairs(self) -> Sized | None:
        n_cores = self.spark.sparkContext.defaultParallelism
        known_pairs = self.margins.totals["pairs"] if self.needs_margins else 0
        is_large = (
            self.tree.n_bytes >= LARGE_BYTES_PER_CORE * n_cores
            or known_pairs > MODEST_PAIRS_PER_CORE * n_cores
        )
        if not (self.shared or is_large):
            return None
        # Each task buffers the stripes for all its lines until the shuffle, and they are much larger than the input.
        n_tasks = min(math.ceil(known_pairs / PAIRS_PER_TASK), MAX_TASKS)
        lines = (
            self.lines if self._stores_lines else self.tree.in_tasks(n_tasks).lines()
        )
        with scan_parallelism(self.spark, n_tasks):
            return store_in_chunks(pair_counts(lines))


def word_count_job(spark: SparkSession, source: str | Corpus, target: str) -> None:
    """Count words, case-sensitively. Writes ``word TAB count``, sorted."""
    files.require_not_exists(spark, target)
    corpus = source if isinstance(source, Corpus) else Corpus(spark, source)
    write_sorted(word_count(corpus.lines), target, WORD_COUNTS)


def letter_count_job(spark: SparkSession, source: str | Corpus, target: str) -> None:
    """Count words by initial letter. Writes ``letter TAB count``, sorted."""
    files.require_not_exists(spark, target)
    corpus = source if isinstance(source, Corpus) else Corpus(spark, source)
    write_sorted(letter_count(corpus.lines), target, LETTER_COUNTS)


def cooccurrence_pairs_job(
    spark: SparkSession, source: str | Corpus, target: str
) -> None:
    """Count how often a term occurs anywhere after another on the same line. Writes ``w1 w2 TAB count``, sorted."""
    files.require_not_exists(spark, target)
    corpus = source if isinstance(source, Corpus) else Corpus(spark, source)
    write_sorted(corpus.pair_counts, target, PAIR_COUNTS, corpus.n_cells)


def cooccurrence_stripes_job(
    spark: SparkSession, source: str | Corpus, target: str
) -> None:
    """Count co-occurrences by merging partial stripes per term. Writes the same output as the pairs job."""
    files.require_not_exists(spark, target)
    corpus = source if isinstance(source, Corpus) else Corpus(spark, source)
    write_lines(sorted_pair_counts(corpus.lines).select(PAIR_COUNTS.format()), target)


def relative_frequency_job(
    spark: SparkSession, source: str | Corpus, target: str
) -> None:
    """Compute each pair's relative frequency given its first term. Writes ``w1 w2 TAB frequency``, sorted."""
    files.require_not_exists(spark, target)
    corpus = (
        source
        if isinstance(source, Corpus)
        else Corpus(spark, source, needs_margins=True)
    )
    frequencies = with_relative_frequency(
        corpus.pair_counts, corpus.margins, corpus.n_cells
    )
    write_sorted(frequencies, target, PAIR_SHARES, corpus.n_cells)


def relative_frequency_sharded_job(
    spark: SparkSession, source: str | Corpus, target: str, shards: int = 2
) -> None:
    """Write the relative frequencies as a fixed number of sorted files, partitioned by first term."""
    validate_shard_count(shards)
    files.require_not_exists(spark, target)
    corpus = (
        source
        if isinstance(source, Corpus)
        else Corpus(spark, source, needs_margins=True)
    )
    frequencies = with_relative_frequency(
        corpus.pair_counts, corpus.margins, corpus.n_cells
    )
    write_sharded(frequencies, target, PAIR_SHARES, shards, corpus.n_cells)


def tfidf_index_job(
    spark: SparkSession, source: str, target: str, shards: int, strict: bool = True
) -> None:
    """Build a TF-IDF index from ``id text`` lines. Writes ``term TAB id,weight`` as sorted files partitioned by term.

    A line with an invalid id fails the job, or is skipped if `strict` is false. Blank lines are always skipped.
    """
    validate_shard_count(shards)
    files.require_not_exists(spark, target)
    docs = parse_documents(Corpus(spark, source).lines, strict)
    write_sharded(tfidf(docs), target, POSTINGS, shards)


def folder_tree_count_job(spark: SparkSession, source: str, target: str) -> None:
    """Count words per folder, with and without subfolders. Writes a Parquet table ``[folder, word, own_cnt, cnt]``.

    Folder paths are relative to the source, whose own path is empty. Counts are aggregated before the rollup.
    """
    files.require_not_exists(spark, target)
    path_parts = F.split("folder", "/")
    folder_counts = (
        word_count(TextTree(spark, source).lines("folder"), ["folder"])
        .withColumn(
            "depth", F.when(F.col("folder") == "", 0).otherwise(F.size(path_parts))
        )
        .withColumn("level", explode_range(F.col("depth") + 1))
        .groupBy(
            F.array_join(F.slice(path_parts, 1, F.col("level")), "/").alias("folder"),
            "word",
        )
        .agg(
            sum_if(F.col("level") == F.col("depth"), "cnt").alias("own_cnt"),
            F.sum("cnt").alias("cnt"),
        )
    )
    folder_counts.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(target)
    files.mark_complete(spark, target)


def document_export_job(spark: SparkSession, source: str, target: str) -> None:
    """Convert each file to one ``id text`` line for `tfidf_index_job`. Writes ``export`` and ``catalogue`` directories.

    Every non-hidden file is a document, including empty and duplicate files. Ids are assigned from 1 in byte order of
    file name, with ties broken by path. The text is the file's lines joined by spaces, with leading spaces
    trimmed. The catalogue is a Parquet table ``[doc_id, folder, file_name, n_bytes]``.

    Ids are assigned from the listing before any file is opened, so each text is written by the task that reads it.
    """
    files.require_not_exists(spark, target)
    tree = TextTree(spark, source)
    files_with_ids = with_prefix_sums(
        tree.files.frame, [], ["file_name", "path"], doc_id=F.lit(1)
    )
    catalogue = checkpoint(
        files_with_ids.withColumn("doc_id", F.col("doc_id") + 1)
    ).frame
    writer = catalogue.select("doc_id", "folder", "file_name", "n_bytes").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{target}/{CATALOGUE}"
    )

    text = F.ltrim(
        F.regexp_replace(
            F.regexp_replace("text", r"(\r\n?|\n)\z", ""), r"\r\n?|\n", " "
        )
    )
    lines = tree.texts(catalogue, "doc_id").select(
        F.concat_ws(" ", "doc_id", text).alias("line")
    )
    write_lines(lines, f"{target}/{EXPORT}")
    files.mark_complete(spark, target)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the completed output of `document_export_job` as ``[doc_id, folder, file_name, text]``."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete output at {path}")
    catalogue = spark.read.parquet(files.escape_glob(f"{path}/{CATALOGUE}")).drop(
        "n_bytes"
    )
    return catalogue.join(
        parse_documents(TextTree(spark, f"{path}/{EXPORT}").lines()).hint("merge"),
        "doc_id",
    )


# Jobs that read plain lines and require no extra arguments, keyed by name.
LINE_JOBS = {
    job.__name__: job
    for job in (
        word_count_job,
        letter_count_job,
        cooccurrence_pairs_job,
        cooccurrence_stripes_job,
        relative_frequency_job,
        relative_frequency_sharded_job,
    )
}


@dataclass(frozen=True)
class JobReport:
    job: str
    output: str
    #: `WRITTEN` by this run, `KEPT` from an earlier one, or `FAILED`
    status: str
    error: str | None = None


def run_jobs(
    spark: SparkSession, jobs: Sequence[str], source: str, target: str
) -> list[JobReport]:
    """Run the named `LINE_JOBS` in order, writing each to ``<target>/<job>``, and return one report per job.

    Unknown job names and missing input are rejected before anything is written. Pair counts are reused across
    jobs, and a failed job does not stop the others. A rerun executes only the jobs without complete output;
    partial output from an interrupted job is moved to ``<target>/_incomplete-<job>-<id>``.
    """
    unknown = [job for job in jobs if job not in LINE_JOBS]
    if unknown:
        raise ValueError(
            f"unknown jobs: {', '.join(unknown)}; choose from {', '.join(LINE_JOBS)}"
        )
    needs_margins = any(job.startswith("relative_frequency") for job in jobs)
    corpus = Corpus(spark, source, shared=True, needs_margins=needs_margins)
    return [_run_job(spark, job, corpus, target) for job in dict.fromkeys(jobs)]


def raise_on_failed_jobs(reports: Sequence[JobReport]) -> None:
    """Raise if any job failed."""
    failures = [
        f"{report.job}: {report.error}" for report in reports if report.status == FAILED
    ]
    if failures:
        raise RuntimeError(f"the run is not finished; {'; '.join(failures)}")


def output_totals(spark: SparkSession, reports: Sequence[JobReport]) -> DataFrame:
    """Return control totals ``[job, output_lines, value_sum]`` for a completed run, summing each line's last field."""
    raise_on_failed_jobs(reports)
    value = F.substring_index("value", "\t", -1).cast("double")
    totals = (
        spark.read.text(report.output).agg(
            F.lit(report.job).alias("job"),
            F.count("*").alias("output_lines"),
            F.zeroifnull(F.sum(value)).alias("value_sum"),
        )
        for report in reports
    )
    return reduce(DataFrame.unionByName, totals)


def _run_job(spark: SparkSession, job: str, corpus: Corpus, target: str) -> JobReport:
    output = f"{target}/{job}"
    if files.is_complete(spark, output):
        return JobReport(job, output, KEPT)
    try:
        if files.exists(spark, output):
            files.rename(
                spark, output, f"{target}/_incomplete-{job}-{uuid.uuid4().hex[:8]}"
            )
        LINE_JOBS[job](spark, corpus, output)
    except Exception as error:
        log.exception("%s failed", job)
        return JobReport(job, output, FAILED, str(error))
    return JobReport(job, output, WRITTEN)


def search_index(
    spark: SparkSession, index: str, searches: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` documents per search by total posting weight: ``[search_id, doc_id, matched, score, rank]``.

    The index is hash-partitioned by term, so only shards that can contain a search term are read.
    A frequent term's postings are colocated and match many searches, so they are repartitioned to avoid skew.
    """
    shards = list_shard_files(spark, index)
    query_terms = search_terms(searches)
    shard_ids = (
        query_terms.frame.select(shard_for_term("term", len(shards)))
        .distinct()
        .collect()
    )
    matches = _matches(
        spark, [shards[shard_id] for (shard_id,) in shard_ids], query_terms
    ).groupBy("search_id", "doc_id")
    scores = matches.agg(
        F.count("*").cast("int").alias("matched"), F.sum("weight").alias("score")
    )
    return top_per_group(
        scores, ["search_id"], [score_sort_key("score").desc(), "doc_id"], k
    )


def _matches(spark: SparkSession, shards: Sequence[str], wanted: Sized) -> DataFrame:
    """Join postings to searches on term, in small partitions that colocate the matches of each (search, document)."""
    search_counts = wanted.derive(
        wanted.frame.groupBy("term").agg(F.count("*").alias("searches"))
    )
    postings = lookup_join(
        read_validated(spark, shards, POSTINGS),
        search_counts,
        "term",
        n_rows=_estimate_posting_count(spark, *shards),
    )
    matched = store(postings, matches=F.zeroifnull(F.sum("searches")))
    n_tasks = tasks_for(spark, matched.totals["matches"])
    if wanted.fits_broadcast:
        return lookup_join(matched.frame.repartition(n_tasks, "doc_id"), wanted, "term")
    return lookup_join(
        matched.frame, wanted, "term", n_rows=matched.totals["matches"]
    ).repartition(n_tasks, "search_id", "doc_id")


def compare_indexes(
    spark: SparkSession, old: str, new: str, tolerance: float = 0.01
) -> DataFrame:
    """Return the postings that differ between two indexes: ``[term, doc_id, status, old_weight, new_weight]``.

    The status is ``added``, ``removed``, or ``changed`` if the weight differs by more than `tolerance` relative to
    the old weight. Fails on an incomplete index, a malformed line or a duplicate posting.
    """
    old_df, new_df = (
        read_validated(
            spark, list_shard_files(spark, path), POSTINGS
        ).withColumnRenamed("weight", name)
        for path, name in ((old, "old_weight"), (new, "new_weight"))
    )
    old_weight = F.col("old_weight")
    new_weight = F.col("new_weight")
    occurrences = F.greatest(F.count(old_weight), F.count(new_weight)).alias("listings")
    n_tasks = tasks_for(spark, _estimate_posting_count(spark, old, new))
    keys = ["term", "doc_id"]
    grouped = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
    )
    merged = grouped.agg(
        occurrences,
        F.max(old_weight).alias("old_weight"),
        F.max(new_weight).alias("new_weight"),
    )
    status = (
        F.when(
            F.col("listings") > 1,
            F.raise_error(
                F.concat_ws(" ", F.lit("posting listed twice:"), "term", "doc_id")
            ),
        )
        .when(old_weight.isNull(), "added")
        .when(new_weight.isNull(), "removed")
        .when(
            F.abs(new_weight - old_weight)
            > tolerance * old_weight + _ABSOLUTE_TOLERANCE,
            "changed",
        )
    )
    differences = merged.select(
        "term", "doc_id", status.alias("status"), old_weight, new_weight
    )
    return checkpoint(differences.where(F.col("status").isNotNull())).frame


def _estimate_posting_count(spark: SparkSession, *paths: str) -> int:
    """Estimate the number of postings in the given indexes or shards from their file sizes."""
    return (
        sum(files.count_and_size(spark, path)[1] for path in paths)
        // TYPICAL_POSTING_BYTES
    )
