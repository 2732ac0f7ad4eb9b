"""Tests for the command-line interface."""

import shutil

from pyspark.sql import functions as F

from termloom.cli import main
from termloom.queries.index import POSTING_BLOCKS_SQL, TFIDF_INDEX_UPSERT_SQL
from termloom.queries.pairs import PAIR_COUNTS_SQL
from tests.compare import assert_matches_sql, assert_rows_equal


def test_job_exit_code_reports_success_or_failure(spark, tmp_path):
    (tmp_path / "docs").write_text("1 a b\nheader\n2 a\n")
    command = ["tfidf_index_job", str(tmp_path / "docs"), str(tmp_path / "out"), "3"]
    assert main(command, spark) == 1
    assert main([*command, "--skip-bad-ids"], spark) == 0
    assert len(list(tmp_path.glob("out/part-*"))) == 3
    assert main([*command, "--skip-bad-ids"], spark) == 1


def test_run_reports_status_of_each_job(spark, tmp_path, capsys):
    (tmp_path / "text").write_text("a b\n")
    command = [
        "run",
        str(tmp_path / "text"),
        str(tmp_path / "out"),
        "--jobs",
        "word_count_job",
    ]
    assert main(command, spark) == 0
    assert main([*command, "letter_count_job"], spark) == 0
    assert [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()] == [
        "written",
        "kept",
        "written",
    ]
    assert main([*command, "nonsense"], spark) == 1


def test_query_writes_result_and_stored_table(spark, odd_tables, tmp_path):
    assert (
        main(["query", "posting_blocks", odd_tables, str(tmp_path / "out")], spark) == 0
    )
    for subdir in ("result", "stored"):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "out" / subdir)),
            POSTING_BLOCKS_SQL,
            odd_tables,
        )


def test_stream_processes_backlog_and_exports(spark, odd_tables, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{odd_tables}/corpus_lines.parquet", tmp_path / "landing")
    command = [
        "stream",
        "watch_term_windows",
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
    ]
    assert main(command, spark) == 1
    assert (
        main(
            [*command, "--tables", odd_tables, "--export", str(tmp_path / "out")], spark
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .where(F.col("term") == "surge")
        .count()
        > 0
    )


def test_stored_tables_are_updated_and_exported(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "merge_pairs",
                odd_tables,
                str(tmp_path / "pairs"),
                "--export",
                str(tmp_path / "a"),
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "a")).select("w1", "w2", "cnt"),
        PAIR_COUNTS_SQL,
        odd_tables,
    )
    assert (
        main(
            [
                "update_index",
                odd_tables,
                str(tmp_path / "index"),
                "--export",
                str(tmp_path / "b"),
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "b")), TFIDF_INDEX_UPSERT_SQL, odd_tables
    )


def test_folder_tree_count_job_rolls_up_counts_and_rejects_rerun(spark, tmp_path):
    (tmp_path / "tree" / "day=1" / "late").mkdir(parents=True)
    (tmp_path / "tree" / "top").write_text("a b")
    (tmp_path / "tree" / "day=1" / "late" / "deep").write_text("a a")
    command = ["folder_tree_count_job", str(tmp_path / "tree"), str(tmp_path / "out")]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    expected = [
        ("", "a", 1, 3),
        ("", "b", 1, 1),
        ("day=1", "a", 0, 2),
        ("day=1/late", "a", 2, 2),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected)
    assert (tmp_path / "out" / "_SUCCESS").exists()
