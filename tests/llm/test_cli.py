"""Tests for the training-data CLI."""

import re
from itertools import groupby

import pytest

from termloom.llm.cli import JOBS, main
from termloom.llm.vector_search import NEAREST_EMBEDDINGS_SQL
from tests.compare import assert_matches_sql, collect_rows


def test_job_writes_output_and_does_not_overwrite(spark, small_tables, tmp_path):
    command = ["nearest_embeddings", small_tables, str(tmp_path / "out")]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    assert (
        assert_matches_sql(
            spark.read.parquet(command[-1]), NEAREST_EMBEDDINGS_SQL, small_tables
        )
        > 0
    )


def test_repaired_conversations_have_alternating_roles(spark, small_tables, tmp_path):
    assert (
        main(["repaired_conversations", small_tables, str(tmp_path / "out")], spark)
        == 0
    )
    turns = sorted(
        collect_rows(
            spark.read.parquet(str(tmp_path / "out")).select("conv_id", "step", "role")
        )
    )
    role_sequences = [
        "".join(role[0] for _, _, role in group)
        for _, group in groupby(turns, lambda turn: turn[0])
    ]
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", sequence) for sequence in role_sequences
    )


def test_missing_table_fails_without_writing_output(spark, tmp_path):
    assert main(["benchmark_search", str(tmp_path), str(tmp_path / "out")], spark) == 1
    assert not (tmp_path / "out").exists()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
