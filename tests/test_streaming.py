"""Tests for the streaming jobs, with one file per micro-batch and restarts between runs."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from termloom.operators.counts import normalize_watch_list
from termloom.operators.tfidf import search_terms
from termloom.sources.tables import SCHEMAS
from termloom.streaming import (
    DailyTermCounts,
    LiveIndex,
    PairFrequencies,
    SearchAlerts,
    WatchTermBursts,
    WatchTermWindows,
    WordCounts,
    find_matching_records,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import (
    timestamp_at,
    edge_case_document_lines,
    edge_case_lines,
    to_arrow,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes one file per batch, then runs a new job instance over the unprocessed files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def process_batches(job_class, *batches, table="corpus_lines", static_dfs=()):
        for rows in batches:
            pq.write_table(
                to_arrow(rows, SCHEMAS[table]),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        job = job_class(spark, str(tmp_path / "job"), *static_dfs)
        job.catch_up(
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(landing_dir))
        )
        return job

    return process_batches


def line_texts(rows):
    return [row[2] for row in rows]


def to_naive_datetime(timestamp):
    return timestamp.replace(tzinfo=None)


def test_word_counts_are_current_after_each_run(feed):
    rows = edge_case_lines()
    assert_rows_equal(
        feed(WordCounts, rows[:100]).read(),
        brute_force.word_counts(line_texts(rows[:100])).items(),
    )
    assert_rows_equal(
        feed(WordCounts, [], rows[100:]).read(),
        brute_force.word_counts(line_texts(rows)).items(),
    )


def test_state_partition_count_is_independent_of_session_config(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = WordCounts(spark, str(tmp_path / "job"))
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stream_df = spark.readStream.schema(SCHEMAS["corpus_lines"]).parquet(
        str(tmp_path / "landing")
    )
    query = job.start(stream_df, "1 second", partitions=2)
    try:
        assert (
            spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
            and job.read().isEmpty()
        )
        pq.write_table(
            to_arrow([(1, 0, "a a", None, timestamp_at())], SCHEMAS["corpus_lines"]),
            tmp_path / "first",
        )
        (tmp_path / "first").rename(tmp_path / "landing" / "first")
        query.processAllAvailable()
        assert_rows_equal(job.read(), [("a", 2)])
        assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 2
        assert list(
            tmp_path.glob("job/progress/state/0/0/*.changelog")
        ), "the state is not in RocksDB"
    finally:
        query.stop()


def test_earlier_pair_counts_are_normalized_by_latest_totals(feed):
    rows = edge_case_lines()
    feed(PairFrequencies, rows[:150])
    assert_rows_equal(
        feed(PairFrequencies, rows[150:]).read(),
        brute_force.relative_frequencies(line_texts(rows)),
    )


def test_redelivered_lines_are_deduplicated_and_counted_by_event_date(feed):
    rows = edge_case_lines()
    counts, late_counts = Counter(), Counter()
    for _, _, line, event_time, arrival_time in set(rows):
        for term in brute_force.terms(line) if event_time else []:
            counts[event_time.date(), term] += 1
            late_counts[event_time.date(), term] += (
                arrival_time.date() > event_time.date()
            )
    feed(DailyTermCounts, rows[100:])
    assert_rows_equal(
        feed(DailyTermCounts, rows[:200]).read(),
        [(*key, n, late_counts[key]) for key, n in counts.items()],
    )


def test_mentions_count_in_three_sliding_windows_even_when_late(
    feed, frame, as_if_huge
):
    watch_terms_df = normalize_watch_list(
        frame([("Ka",), ("ka",), (None,)], "term string")
    )
    static_dfs = (watch_terms_df, frame([(1, "a", "news")], SCHEMAS["corpus_files"]))
    feed(
        WatchTermWindows,
        [
            (1, 0, "ka lo KA", timestamp_at(hours=6), timestamp_at()),
            (7, 0, "ka", timestamp_at(20), timestamp_at(20)),
        ],
        static_dfs=static_dfs,
    )
    late_rows = [
        (1, 1, "ka", timestamp_at(hours=8, microseconds=-1), timestamp_at(21)),
        (1, 2, "ka", None, timestamp_at(21)),
    ]
    assert_rows_equal(
        feed(WatchTermWindows, late_rows, static_dfs=static_dfs).read(),
        [
            *(
                (to_naive_datetime(timestamp_at(hours=start)), "news", "ka", 3, 2)
                for start in (2, 4, 6)
            ),
            *(
                (to_naive_datetime(timestamp_at(20, hours=start)), None, "ka", 1, 1)
                for start in (-4, -2, 0)
            ),
        ],
    )


def test_late_mention_merges_two_bursts(feed, frame):
    def make_mentions(*minutes):
        return [
            (1, 0, "ka lo ka", timestamp_at(minutes=minute), timestamp_at(9))
            for minute in minutes
        ]

    def make_burst(start, end, count):
        return (
            "ka",
            to_naive_datetime(timestamp_at(minutes=start)),
            to_naive_datetime(timestamp_at(minutes=end)),
            count,
        )

    static_dfs = (normalize_watch_list(frame([("ka",)], "term string")),)
    just_past_gap = 90 + timedelta(microseconds=1) / timedelta(minutes=1)
    job = feed(
        WatchTermBursts, make_mentions(0, 60, just_past_gap), static_dfs=static_dfs
    )
    assert_rows_equal(
        job.read(),
        [
            make_burst(0, 0, 2),
            make_burst(60, 60, 2),
            make_burst(just_past_gap, just_past_gap, 2),
        ],
    )
    job = feed(
        WatchTermBursts, make_mentions(30), make_mentions(10, 10), static_dfs=static_dfs
    )
    assert_rows_equal(
        job.read(), [make_burst(0, 60, 10), make_burst(just_past_gap, just_past_gap, 2)]
    )
    assert job.table.unused_folders() == [], "stored bursts were rewritten"


def test_first_batch_produces_fully_merged_bursts(feed, frame):
    rows = [
        (1, 0, "ka", timestamp_at(minutes=minute), timestamp_at(9))
        for minute in range(0, 200, 20)
    ]
    job = feed(
        WatchTermBursts,
        rows,
        static_dfs=(normalize_watch_list(frame([("ka",)], "term string")),),
    )
    assert_rows_equal(
        job.read(),
        [
            (
                "ka",
                to_naive_datetime(timestamp_at()),
                to_naive_datetime(timestamp_at(minutes=180)),
                10,
            )
        ],
    )


def test_live_index_matches_full_rebuild_and_quarantines_invalid_lines(feed):
    rows = edge_case_document_lines()
    for end, batch in ((20, rows[:20]), (len(rows), rows[20:])):
        job = feed(LiveIndex, batch, table="doc_lines")
        assert_rows_equal(
            job.read(),
            brute_force.postings(
                list(filter(None, map(brute_force.record, line_texts(rows[:end]))))
            ),
        )
    invalid_rows = [
        (line,)
        for line in line_texts(rows)
        if (line or "").strip(" ") and not brute_force.record(line)
    ]
    assert_rows_equal(job.quarantine.read().select("line"), invalid_rows)


def test_each_matching_record_emits_one_alert(feed, frame, as_if_huge):
    rows = edge_case_document_lines()
    searches = list(enumerate([None, " ", "KA ka", "lo ka", "ka nowhere", "7"]))
    static_dfs = (frame(searches, SCHEMAS["saved_searches"]),)
    expected = [
        (search_id, line_id, record[0], to_naive_datetime(arrival_time))
        for line_id, _, line, arrival_time in rows
        if (record := brute_force.record(line))
        for search_id, text in searches
        if set()
        < set(brute_force.index_terms(text))
        <= set(brute_force.index_terms(record[1]))
    ]
    feed(SearchAlerts, rows[:20], table="doc_lines", static_dfs=static_dfs)
    assert_rows_equal(
        feed(SearchAlerts, rows[20:], table="doc_lines", static_dfs=static_dfs).read(),
        expected,
    )


def test_records_are_exploded_into_terms_before_shuffle(docs_of, frame, as_if_huge):
    search_terms_df = search_terms(frame([(1, "a b")], SCHEMAS["saved_searches"]))
    plan = (
        find_matching_records(docs_of([(1, "b a c")]), search_terms_df)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    nodes = (plan.p(i) for i in range(len(plan.toString().splitlines())))
    left_schemas = [
        node.left().schema().simpleString()
        for node in nodes
        if node and node.nodeName() == "SortMergeJoin"
    ]
    assert left_schemas and not any(
        "array" in schema or "text" in schema for schema in left_schemas
    )
