"""Term statistics for large text collections. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from termloom import jobs
from termloom.incremental import EditableIndex, PairTable, finished_weeks
from termloom.operators.counts import normalize_watch_list
from termloom.queries import named_queries
from termloom.session import DEFAULT_SETTINGS, SINGLE_MACHINE_SETTINGS
from termloom.sources import files
from termloom.sources.tables import (
    CORPUS_LINES,
    DOC_CHANGES,
    DOC_RECORDS,
    SAVED_SEARCHES,
    SCHEMAS,
)
from termloom.streaming import (
    DailyTermCounts,
    LiveIndex,
    PairFrequencies,
    SearchAlerts,
    StreamJob,
    WatchTermBursts,
    WatchTermWindows,
    WordCounts,
)

log = logging.getLogger(__name__)

# Per streaming job: its class, the table whose columns arrive, and the side tables it is made with.
STREAMS: dict[str, tuple[type[StreamJob], str, tuple[str, ...]]] = {
    "word_count": (WordCounts, "corpus_lines", ()),
    "relative_frequency": (PairFrequencies, "corpus_lines", ()),
    "daily_term_counts": (DailyTermCounts, "corpus_lines", ()),
    "watch_term_windows": (
        WatchTermWindows,
        "corpus_lines",
        ("watch_terms", "corpus_files"),
    ),
    "watch_term_bursts": (WatchTermBursts, "corpus_lines", ("watch_terms",)),
    "tfidf_index": (LiveIndex, "doc_lines", ()),
    "search_alerts": (SearchAlerts, "doc_lines", ("saved_searches",)),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, on the given session or a new one, and give its exit code."""
    return run_command(_build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Call the ``handler`` of a ``command`` that a `session_parser` has parsed, and give its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    if spark is None:
        builder = SparkSession.builder.appName("termloom").config(map=DEFAULT_SETTINGS)
        if args.cores:
            sizing = {
                "spark.driver.memory": args.memory,
                "spark.sql.shuffle.partitions": args.cores,
            }
            builder = builder.master(f"local[{args.cores}]").config(
                map=SINGLE_MACHINE_SETTINGS | sizing
            )
        spark = builder.getOrCreate()
    try:
        args.handler(spark, args)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    log.info("%s succeeded", args.command)
    return 0


def create_session_parser(program: str, description: str) -> argparse.ArgumentParser:
    """A parser with the options that size a new session."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on so many cores of this machine; leave out under spark-submit",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="the heap to use with --cores (default: %(default)s)",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = create_session_parser("termloom", __doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        name: str, handler: Callable, described_by: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(described_by or handler)
        sub = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        sub.set_defaults(handler=handler)
        return sub

    def with_text_paths(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("source", help="a text file or a folder of them")
        sub.add_argument("target", help="the folder to write")
        return sub

    for job in (
        *jobs.LINE_JOBS.values(),
        jobs.tfidf_index_job,
        jobs.folder_tree_count_job,
        jobs.document_export_job,
    ):
        sub = with_text_paths(command(job.__name__, _text_job, job))
        sub.set_defaults(job=job)
        if job is jobs.relative_frequency_sharded_job:
            sub.add_argument(
                "shards",
                type=int,
                nargs="?",
                default=2,
                help="the number of files (default: 2)",
            )
        if job is jobs.tfidf_index_job:
            sub.add_argument("shards", type=int, help="the number of files")
            sub.add_argument(
                "--skip-bad-ids",
                dest="strict",
                action="store_false",
                help="do not fail on a bad id",
            )

    sub = with_text_paths(command("run", _run))
    sub.add_argument(
        "--jobs",
        nargs="+",
        default=list(jobs.LINE_JOBS),
        metavar="JOB",
        help="default: all six",
    )

    sub = command("search_index", _search_index)
    sub.add_argument("index", help="a folder written by tfidf_index_job")
    sub.add_argument("tables", help="the folder with saved_searches")
    sub.add_argument("target", help="the folder to write")

    sub = command("compare_indexes", _compare_indexes)
    sub.add_argument("old", help="a folder written by tfidf_index_job")
    sub.add_argument("new", help="another one")
    sub.add_argument("target", help="the folder to write")
    sub.add_argument(
        "--tolerance",
        type=float,
        default=0.01,
        help="the share a weight may move (default: %(default)s)",
    )

    sub = command("query", _query)
    sub.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    sub.add_argument("tables", help="the folder of Parquet tables")
    sub.add_argument("target", help="the folder to write")

    sub = command("stream", _stream)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument("landing", help="the folder in which Parquet files arrive")
    sub.add_argument("folder", help="where the job keeps its progress and results")
    sub.add_argument(
        "--tables",
        help="the folder with the watch list, file catalogue or saved searches",
    )
    sub.add_argument(
        "--every",
        help="keep running at this interval, say '1 minute'; default: catch up and stop",
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    sub.add_argument(
        "--partitions",
        type=int,
        help="the number of state partitions, fixed at the first start",
    )
    sub.add_argument(
        "--export", help="afterwards, write the results to this new folder"
    )

    sub = command("merge_pairs", _merge_pairs)
    sub.add_argument("tables", help="the folder with corpus_lines")
    sub.add_argument("folder", help="where the pair table is kept")
    sub.add_argument("--export", help="afterwards, write the table to this new folder")

    sub = command("update_index", _update_index)
    sub.add_argument("tables", help="the folder with doc_records and doc_changes")
    sub.add_argument("folder", help="where the index is kept")
    sub.add_argument(
        "--export", help="afterwards, write the weighted index to this new folder"
    )
    return parser


def _text_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(args).items()
        if name in ("shards", "strict")
    }
    args.job(spark, args.source, args.target, **options)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run several line jobs over one input; repeat the command to finish a stopped run."""
    reports = jobs.run_jobs(spark, args.jobs, args.source, args.target)
    for report in reports:
        print(f"{report.job}\t{report.status}\t{report.output}")
    jobs.raise_on_failed_jobs(reports)


def _search_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the saved searches from a written index, opening only the shards that can hold their terms."""
    searches = spark.read.schema(SAVED_SEARCHES).parquet(
        f"{args.tables}/saved_searches.parquet"
    )
    jobs.search_index(spark, args.index, searches).write.parquet(args.target)


def _compare_indexes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the postings that were added, removed or changed between two written indexes."""
    jobs.compare_indexes(spark, args.old, args.new, args.tolerance).write.parquet(
        args.target
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query. Its rows go to TARGET/result, and any tables it keeps to TARGET/stored."""
    files.require_not_exists(spark, args.target)
    query = named_queries()[args.name]
    stored = (
        {"output": f"{args.target}/stored"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    query(spark, args.tables, **stored).write.parquet(f"{args.target}/result")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a result current as files arrive; a restart goes on where the job stopped."""
    job_class, table, side_names = STREAMS[args.name]
    if side_names and not args.tables:
        raise ValueError(
            f"--tables must name the folder with {' and '.join(side_names)}"
        )
    sides = {
        name: spark.read.schema(SCHEMAS[name]).parquet(f"{args.tables}/{name}.parquet")
        for name in side_names
    }
    if "watch_terms" in sides:
        sides["watch_terms"] = normalize_watch_list(sides["watch_terms"])
    job = job_class(spark, args.folder, *sides.values())
    reader = spark.readStream.schema(SCHEMAS[table])
    if args.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", args.files_per_batch)
    job.start(
        reader.parquet(args.landing), args.every, args.partitions
    ).awaitTermination()
    if args.export:
        job.read().write.parquet(args.export)


def _merge_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the finished weeks of lines that are not in a stored co-occurrence table yet."""
    table = PairTable(spark, args.folder)
    lines = spark.read.schema(CORPUS_LINES).parquet(
        f"{args.tables}/corpus_lines.parquet"
    )
    _print_batches(table.merge_weeks(finished_weeks(lines)))
    if args.export:
        table.read().write.parquet(args.export)


def _update_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the finished weeks of changes that are not in a stored index yet, building it first if need be."""
    index = EditableIndex(spark, args.folder)
    index.load(
        spark.read.schema(DOC_RECORDS).parquet(f"{args.tables}/doc_records.parquet")
    )
    changes = spark.read.schema(DOC_CHANGES).parquet(
        f"{args.tables}/doc_changes.parquet"
    )
    _print_batches(index.apply_weeks(finished_weeks(changes)))
    if args.export:
        index.read().write.parquet(args.export)


def _print_batches(taken: dict[str, bool]) -> None:
    for batch, is_new in taken.items():
        print(f"{batch}\t{'added' if is_new else 'known'}")
