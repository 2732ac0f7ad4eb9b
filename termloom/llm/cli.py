"""Run a training-data job over a folder of tables. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from termloom.cli import run_command, create_session_parser
from termloom.llm.byte_bpe import bpe_round_trip
from termloom.llm.conversation_repair import repaired_conversations
from termloom.llm.decontamination import benchmark_overlap
from termloom.llm.jaccard_join import jaccard_components
from termloom.llm.language_id import predicted_languages
from termloom.llm.lexical_search import benchmark_search
from termloom.llm.quality_classifier import quality_scores
from termloom.llm.quality_rules import rule_verdicts
from termloom.llm.style_tree import main_texts
from termloom.llm.substring_dedup import repeated_passages
from termloom.llm.url_filter import url_verdicts
from termloom.llm.vector_search import nearest_embeddings
from termloom.llm.warc import warc_round_trip
from termloom.sources import files

JOBS = (
    warc_round_trip,
    url_verdicts,
    main_texts,
    predicted_languages,
    rule_verdicts,
    quality_scores,
    jaccard_components,
    repeated_passages,
    benchmark_overlap,
    bpe_round_trip,
    repaired_conversations,
    nearest_embeddings,
    benchmark_search,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one of `JOBS` on the given session, or a new one, and return its exit code."""
    parser = create_session_parser("termloom.llm", __doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("tables", help="the folder of Parquet tables")
        job_parser.add_argument(
            "target", help="a new folder for the result, a Parquet table"
        )
        job_parser.set_defaults(handler=_write_result, job=job)
    return run_command(parser.parse_args(argv), spark)


def _write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    files.require_not_exists(spark, args.target)
    args.job(spark, args.tables).write.parquet(args.target)
