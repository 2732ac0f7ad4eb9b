"""Tests that task count, not task size, grows with row count, even when the session has few shuffle partitions."""

import math

import pytest
from pyspark.sql import functions as F

from termloom import jobs
from termloom.operators import tfidf
from termloom.plans import sized
from termloom.sources import keyed_text
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import EDGE_CASE_LINES, timestamp_at

TASK_ROWS = 300
POSTING_SCHEMA = "term string, doc_id bigint, weight double"
RECORDS = [
    (
        n,
        " ".join(
            f"w{n % modulus} w{n % modulus}"
            for modulus in (2, 7, 11, 97, 101, 103, 499)
        ),
    )
    for n in range(700)
]


@pytest.fixture(autouse=True, params=["broadcast", "shuffled"])
def small_tasks(request, monkeypatch):
    """Lower the rows-per-task target and run each test with and without broadcast joins."""
    monkeypatch.setattr(sized, "ROWS_PER_TASK", TASK_ROWS)
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def handed_to(monkeypatch):
    """Spy on a module function and capture the DataFrames passed as its first argument."""

    def install_spy(module, name):
        original, captured_dfs = getattr(module, name), []

        def spy(df, *args):
            captured_dfs.append(df)
            return original(df, *args)

        monkeypatch.setattr(module, name, spy)
        return captured_dfs

    return install_spy


@pytest.fixture
def fed_in_small_tasks(monkeypatch):
    """Check partition sizes of a module function's input, or `get_df(input)`, under the config active at call time."""

    def install_spy(module, name, get_df=lambda df: df):
        original, captured_dfs = getattr(module, name), []

        def spy(df, *args, **kwargs):
            captured_dfs.append(df)
            assert_small_partitions(get_df(df))
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return captured_dfs

    return install_spy


@pytest.fixture
def few_pairs_per_task(monkeypatch):
    monkeypatch.setattr(jobs, "PAIRS_PER_TASK", TASK_ROWS)
    monkeypatch.setattr(jobs, "MODEST_PAIRS_PER_CORE", 1)
    monkeypatch.setattr("termloom.sources.text.SMALLEST_PIECE_BYTES", 64)


def assert_small_partitions(df):
    sizes = [
        count
        for _, count in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) > 10 * TASK_ROWS and max(sizes) < 3 * TASK_ROWS


def expected_postings(records):
    docs_by_term = {}
    for doc_id, text in records:
        for term in set(terms := text.split()):
            docs_by_term.setdefault(term, []).append((doc_id, terms.count(term)))
    return [
        (term, doc_id, tf * math.log10(len(records) / len(docs)))
        for term, docs in docs_by_term.items()
        for doc_id, tf in docs
    ]


def test_weight_matrix_uses_small_partitions(docs_of):
    docs_df = docs_of(RECORDS)
    weights_df = tfidf.weight_matrix(docs_df, tfidf.idf_table(docs_df))
    assert_small_partitions(weights_df)
    assert_rows_equal(
        weights_df.select("doc_id", "weight"),
        [posting[1:] for posting in expected_postings(RECORDS)],
    )


def test_index_sort_and_comparison_use_small_partitions(
    spark, frame, tmp_path, handed_to
):
    sorted_run_dfs = handed_to(keyed_text, "write_in_place")
    for name, weight, num_shards in (("old", 1.0, 4), ("new", 2.0, 3)):
        postings_df = frame([("a", n, weight) for n in range(4_000)], POSTING_SCHEMA)
        keyed_text.write_sharded(
            postings_df, str(tmp_path / name), keyed_text.POSTINGS, num_shards
        )
    diff_df = jobs.compare_indexes(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert_small_partitions(diff_df)
    assert_small_partitions(sorted_run_dfs[0])
    assert_rows_equal(diff_df, [("a", n, "changed", 1.0, 2.0) for n in range(4_000)])


def test_pair_jobs_normalize_and_sort_in_small_partitions(spark, tmp_path, handed_to):
    (tmp_path / "in").write_text("".join(f"the w{n:04d}\n" for n in range(4_096)))
    frequency_dfs = handed_to(jobs, "write_sharded")
    sorted_run_dfs = handed_to(keyed_text, "write_in_place")
    job_names = [
        "cooccurrence_pairs_job",
        "relative_frequency_job",
        "relative_frequency_sharded_job",
    ]
    jobs.raise_on_failed_jobs(
        jobs.run_jobs(spark, job_names, str(tmp_path / "in"), str(tmp_path / "run"))
    )
    for job_name, value in zip(job_names, ["1", "2.44140625E-4"]):
        parts = [
            path.read_text().splitlines()
            for path in sorted((tmp_path / "run" / job_name).glob("part-*"))
        ]
        assert max(map(len, parts)) < 3 * TASK_ROWS
        assert [line for part in parts for line in part] == [
            f"the w{n:04d}\t{value}" for n in range(4_096)
        ]
    assert_small_partitions(sorted_run_dfs[0])
    if spark.conf.get(sized.BROADCAST_SETTING, None) == "0":
        assert_small_partitions(frequency_dfs[0])


@pytest.mark.parametrize(
    "job, writer",
    [
        (jobs.relative_frequency_job, "write_lines"),
        (jobs.relative_frequency_sharded_job, "write_in_place"),
    ],
)
def test_relative_frequency_shuffle_inputs_use_small_partitions(
    spark, tmp_path, handed_to, fed_in_small_tasks, few_pairs_per_task, job, writer
):
    (tmp_path / "in").write_text("".join(f"the w{n:04d}\n" for n in range(4_096)))
    line_dfs = fed_in_small_tasks(jobs, "pair_counts")
    pair_count_dfs = handed_to(jobs, "with_relative_frequency")
    written_dfs = fed_in_small_tasks(keyed_text, writer, lambda _: pair_count_dfs[0])
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert line_dfs and written_dfs
    frequencies_df = keyed_text.read_output(
        spark, str(tmp_path / "out"), keyed_text.PAIR_SHARES
    )
    assert_rows_equal(
        frequencies_df, [("the", f"w{n:04d}", 1 / 4_096) for n in range(4_096)]
    )
    assert not any(
        spark.conf.get(key, None)
        for key in (sized.FILE_ROWS_SETTING, sized.SCAN_TASKS_SETTING)
    )


@pytest.mark.parametrize(
    "job", [jobs.relative_frequency_job, jobs.relative_frequency_sharded_job]
)
def test_small_partitions_preserve_frequencies_for_edge_case_and_duplicate_lines(
    spark, tmp_path, few_pairs_per_task, job
):
    lines = [line or "" for line in EDGE_CASE_LINES] * 2
    (tmp_path / "in").write_bytes("\n".join(lines).encode())
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    frequencies_df = keyed_text.read_output(
        spark, str(tmp_path / "out"), keyed_text.PAIR_SHARES
    )
    assert_rows_equal(
        frequencies_df,
        [(w1, w2, freq) for w1, w2, _, freq in brute_force.relative_frequencies(lines)],
    )


def test_skewed_search_term_is_scored_in_small_partitions(
    spark, frame, tmp_path, handed_to
):
    postings_df = frame(
        [("the", n, float(n)) for n in range(200)] + [("rare", 7, 500.0)],
        POSTING_SCHEMA,
    )
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "index"), keyed_text.POSTINGS, shards=4
    )
    searches_df = frame(
        [(n, "the" if n else "the rare") for n in range(20)],
        "search_id bigint, search_text string",
    )
    score_dfs = handed_to(jobs, "top_per_group")
    top_hits_df = jobs.search_index(spark, str(tmp_path / "index"), searches_df, k=1)
    assert_rows_equal(
        top_hits_df,
        [(0, 7, 2, 507.0, 1), *((n, 199, 1, 199.0, 1) for n in range(1, 20))],
    )
    assert_small_partitions(score_dfs[0])


def test_index_job_computes_weights_and_sorts_in_small_partitions(
    spark, tmp_path, handed_to
):
    (tmp_path / "docs").write_text(
        "".join(f"{doc_id} {text}\n" for doc_id, text in RECORDS)
    )
    weight_dfs = handed_to(jobs, "write_sharded")
    sorted_run_dfs = handed_to(keyed_text, "write_in_place")
    jobs.tfidf_index_job(
        spark, str(tmp_path / "docs"), str(tmp_path / "index"), shards=4
    )
    assert_small_partitions(weight_dfs[0])
    assert_small_partitions(sorted_run_dfs[0])
    assert_rows_equal(
        keyed_text.read_output(spark, str(tmp_path / "index"), keyed_text.POSTINGS),
        expected_postings(RECORDS),
    )
