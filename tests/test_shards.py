"""Tests for writing sorted shard files from multiple tasks in parallel."""

import pytest

from termloom import jobs
from termloom.sources import keyed_text
from termloom.sources.shards import _stretches
from tests.compare import assert_rows_equal


@pytest.fixture
def no_single_writer(spark, monkeypatch):
    """Fail on any repartition that sends an entire shard to a single task."""
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionById

    def guarded_repartition(df, num_partitions, column):
        assert column != "shard", "a shard goes through one task"
        return original_repartition(df, num_partitions, column)

    monkeypatch.setattr(df_class, "repartitionById", guarded_repartition)


def read_part_files(directory):
    return [path.read_bytes() for path in sorted(directory.glob("part-*"))]


def test_parallel_write_is_byte_identical_to_single_writer(
    spark, frame, tmp_path, many_partitions, no_single_writer, monkeypatch
):
    rows = [(f"\ufeffé{n % 700}", n, n / 7) for n in range(5_000)]
    postings_df = frame(rows, "term string, doc_id bigint, weight double")
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "by many%20"), keyed_text.POSTINGS, shards=3
    )
    assert_rows_equal(
        keyed_text.read_output(
            spark, str(tmp_path / "by many%20"), keyed_text.POSTINGS
        ),
        rows,
        tolerance=0,
    )

    monkeypatch.undo()
    monkeypatch.setattr(keyed_text, "can_write_in_place", lambda *_: False)
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "single"), keyed_text.POSTINGS, shards=3
    )
    assert read_part_files(tmp_path / "by many%20") == read_part_files(
        tmp_path / "single"
    )


def test_offsets_are_computed_without_rescanning_lines(
    spark, frame, tmp_path, monkeypatch
):
    row_counts = []

    def stretches_spy(runs_df):
        row_counts.append(runs_df.count())
        return _stretches(runs_df)

    monkeypatch.setattr("termloom.sources.shards._stretches", stretches_spy)
    rows = [(f"t\t,{n % 700}", n, n / 7) for n in range(40_000)] + [
        ("", 1, 0.0),
        ("twice", 1, 1.0),
        ("twice", 1, 1.0),
    ]
    postings_df = frame(
        [*rows, (None, None, None)], "term string, doc_id bigint, weight double"
    )
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "blocks"), keyed_text.POSTINGS, shards=3
    )
    assert 0 < sum(row_counts) < len(rows) / 1_000

    monkeypatch.setattr(keyed_text, "can_write_in_place", lambda *_: False)
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "lines"), keyed_text.POSTINGS, shards=3
    )
    assert read_part_files(tmp_path / "blocks") == read_part_files(tmp_path / "lines")


def test_compare_indexes_avoids_repartition_by_shard(
    spark, frame, tmp_path, no_single_writer
):
    for name, weight, num_shards in (("old", 1.0, 4), ("new", 2.0, 3)):
        postings_df = frame(
            [("a", 1, weight), ("b", 1, 0.5)],
            "term string, doc_id bigint, weight double",
        )
        keyed_text.write_sharded(
            postings_df, str(tmp_path / name), keyed_text.POSTINGS, num_shards
        )
    diff_df = jobs.compare_indexes(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert_rows_equal(diff_df, [("a", 1, "changed", 1.0, 2.0)])


def test_run_jobs_rewrites_partial_output_without_repartition_by_shard(
    spark, tmp_path, no_single_writer
):
    job_name = "relative_frequency_sharded_job"
    (tmp_path / "in").write_text("a b\n")
    (tmp_path / "run" / job_name).mkdir(parents=True)
    (tmp_path / "run" / job_name / "part-00000-shard.txt").write_text("half a li")
    jobs.raise_on_failed_jobs(
        jobs.run_jobs(spark, [job_name], str(tmp_path / "in"), str(tmp_path / "run"))
    )
    assert sorted(read_part_files(tmp_path / "run" / job_name)) == [b"", b"a b\t1.0\n"]


def test_search_index_avoids_repartition_by_shard(
    spark, frame, tmp_path, no_single_writer
):
    postings_df = frame(
        [("a", 1, 1.0), ("b", 1, 0.5), ("c", 2, 3.0)],
        "term string, doc_id bigint, weight double",
    )
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "index"), keyed_text.POSTINGS, shards=4
    )
    searches_df = frame([(7, "a b")], "search_id bigint, search_text string")
    assert_rows_equal(
        jobs.search_index(spark, str(tmp_path / "index"), searches_df),
        [(7, 1, 2, 1.5, 1)],
    )


def test_empty_index_writes_all_shard_files(spark, tmp_path, no_single_writer):
    (tmp_path / "docs").write_text("1\n2\n")
    jobs.tfidf_index_job(
        spark, str(tmp_path / "docs"), str(tmp_path / "index"), shards=4
    )
    assert (
        read_part_files(tmp_path / "index") == [b""] * 4
        and (tmp_path / "index" / "_SUCCESS").exists()
    )
