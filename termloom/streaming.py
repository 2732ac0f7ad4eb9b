"""Structured Streaming jobs that incrementally update stored results with exactly-once semantics.

The count and watch-term jobs take a stream with the ``corpus_lines`` schema; the index and alert jobs take raw
``<id> <text>`` lines with the ``doc_lines`` schema. No job uses a watermark: late data is always processed and
updates previously stored results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termloom.functions.columns import utc_day
from termloom.functions.tokens import index_terms, terms
from termloom.operators.cooccurrence import (
    merged_relative_frequency,
    pair_counts,
    aggregate_by_pair,
)
from termloom.operators.counts import terms_in_context, word_count
from termloom.operators.spans import merge_spans
from termloom.operators.tfidf import index_entries, search_terms, compute_weighted_index
from termloom.plans.joins import lookup_join
from termloom.plans.sized import Sized, checkpoint, measure
from termloom.session import session_settings
from termloom.sources.batch_table import BatchTable, Merge
from termloom.sources.tables import DOC_LINES
from termloom.sources.text import BAD_ID, classify_lines, parse_documents

# State is unbounded without a watermark, so use RocksDB to let it grow beyond the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results under `folder`.

    A new job with the same folder resumes from the checkpoint. Results can be read at
    any time, including from another application.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as ``"1 minute"``; by default, process only available data.

        State is kept on disk in RocksDB unless the session configures another state store provider.

        :param partitions: the number of shuffle partitions, defaulting to the session's. Each partition has a
            state store that every batch must commit, and the count is fixed when the job first starts.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        state_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(self.spark, state_conf | shuffle_conf):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()


def write_updates(aggregated: DataFrame, table: BatchTable) -> DataStreamWriter:
    """Return a writer that appends each micro-batch's updated aggregate rows to `table`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(str(batch_id), batch_df):
            # A batch replayed after a restart is already stored, but Spark commits state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    return aggregated.writeStream.outputMode("update").foreachBatch(write_batch)


def merge_latest_counts(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest counts per key. Counts only increase, so the max is the latest."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in keys)
    )


class WordCounts(StreamJob):
    """Running word counts: ``[word, cnt]``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/counts",
            "word string, cnt bigint",
            merge_latest_counts(["word"]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return write_updates(word_count(stream), self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class PairFrequencies(StreamJob):
    """Running pair counts and their relative frequencies: ``[w1, w2, cnt, rel_freq]``.

    A new pair changes the relative frequency of every pair with the same ``w1``, so only counts are stored and
    frequencies are computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark, f"{folder}/counts", "w1 string, w2 string, cnt bigint", self._add_up
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # The co-occurrence matrix is too large for Spark's state store, so each batch stores its own counts.
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.add(str(batch_id), pair_counts(batch_df))

        return stream.select("line").writeStream.foreachBatch(write_batch)

    def read(self) -> DataFrame:
        return merged_relative_frequency(self.table.parts())

    @staticmethod
    def _add_up(partial_counts: DataFrame) -> DataFrame:
        return aggregate_by_pair(partial_counts, F.sum("cnt").alias("cnt"))


class DailyTermCounts(StreamJob):
    """Term counts by the UTC date of ``written_at``: ``[day, term, cnt, late_cnt]``.

    Rows are deduplicated on ``file_id`` and ``byte_offset`` across batches. ``late_cnt``
    is the part of ``cnt`` that landed on a later date than it was written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "day date, term string, cnt bigint, late_cnt bigint"
        self.table = BatchTable(
            spark, f"{folder}/counts", schema, merge_latest_counts(["day", "term"])
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_lines = stream.where(
            F.col("line").isNotNull() & F.col("written_at").isNotNull()
        )
        day = utc_day("written_at")
        tokens = valid_lines.dropDuplicates(["file_id", "byte_offset"]).select(
            day.alias("day"),
            (utc_day("landed_at") > day).alias("is_late"),
            F.explode(terms("line")).alias("term"),
        )
        counts = tokens.groupBy("day", "term").agg(
            F.count("*").alias("cnt"), F.count_if("is_late").alias("late_cnt")
        )
        return write_updates(counts, self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class WatchTermWindows(StreamJob):
    """Watched-term mentions per feed in sliding windows: ``[window_start, feed, term, cnt, n_lines]``.

    Windows have duration `length` and slide interval `slide`, and are aligned to the Unix epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watched: Sized,
        catalogue: DataFrame,
        length: str = "6 hours",
        slide: str = "2 hours",
    ):
        super().__init__(spark, folder)
        self.watched = watched
        self.catalogue = catalogue
        self.window = F.window("written_at", length, slide)
        schema = "window_start timestamp, feed string, term string, cnt bigint, n_lines bigint"
        self.table = BatchTable(
            spark,
            f"{folder}/windows",
            schema,
            merge_latest_counts(["window_start", "feed", "term"]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        feeds = measure(self.catalogue.select("file_id", "feed"))
        mentions = lookup_join(
            _extract_mentions(stream, self.watched, "file_id"), feeds, "file_id", "left"
        )
        counts = mentions.groupBy(self.window, "feed", "term").agg(
            F.count("*").alias("cnt"), F.count_if("is_first").alias("n_lines")
        )
        return write_updates(
            counts.withColumn("window_start", F.col("window.start")), self.table
        )

    def read(self) -> DataFrame:
        return self.table.read()


class WatchTermBursts(StreamJob):
    """Mentions sessionized into bursts with no gap longer than `gap_minutes`: ``[term, first_at, last_at, cnt]``.

    Updating Spark's session windows requires a watermark, which would drop late data, so bursts are stored
    as time spans. Each batch writes only its own spans, regardless of history size; spans within the gap
    of each other are merged on read or during compaction.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watched: Sized, gap_minutes: int = 30
    ):
        super().__init__(spark, folder)
        self.watched = watched
        self.gap_micros = gap_minutes * 60_000_000
        schema = "term string, first_at timestamp, last_at timestamp, cnt bigint"
        self.table = BatchTable(spark, f"{folder}/bursts", schema, self._join_spans)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.add(
                str(batch_id), self._bursts(_extract_mentions(batch_df, self.watched))
            )

        return stream.writeStream.foreachBatch(write_batch)

    def read(self) -> DataFrame:
        return self.table.read()

    def _bursts(self, mentions: DataFrame) -> DataFrame:
        # Mentions in the same gap-sized time bucket belong to one burst, so even a hot term is
        # pre-aggregated to one row per bucket before the shuffle.
        time_bucket = F.floor(F.unix_micros("written_at") / self.gap_micros).alias(
            "slot"
        )
        spans = mentions.groupBy("term", time_bucket).agg(
            F.min("written_at").alias("first_at"),
            F.max("written_at").alias("last_at"),
            F.count("*").alias("cnt"),
        )
        return self._join_spans(checkpoint(spans.drop("slot")).frame)

    def _join_spans(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, "term", self.gap_micros)


def _extract_mentions(lines: DataFrame, watched: Sized, *columns: str) -> DataFrame:
    """Return one row per timestamped occurrence of a watched term: ``[*columns, written_at, term, is_first]``.

    ``is_first`` marks a term's first occurrence on its line.
    """
    tokens = terms_in_context(
        lines.where(F.col("written_at").isNotNull()), [*columns, "written_at"]
    )
    is_first = F.array_position("terms", F.col("term")) == F.col("pos") + 1
    return lookup_join(
        tokens.select(*columns, "written_at", "term", is_first.alias("is_first")),
        watched,
        "term",
    )


class LiveIndex(StreamJob):
    """Incrementally maintained TF-IDF index: ``[term, doc_id, tf, df, weight]``.

    A record with an existing id adds to that document. Lines with an invalid id go to the `quarantine` table. Each
    new record changes N and therefore every weight, so only counts are stored and weights are computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", DOC_LINES)
        self.entries = BatchTable(
            spark,
            f"{folder}/entries",
            "doc_id bigint, term string, tf bigint, records bigint",
            lambda df: df.groupBy("doc_id", "term").agg(
                F.sum("tf").alias("tf"), F.sum("records").alias("records")
            ),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return compute_weighted_index(self.entries.read())

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        bad_lines = (
            classify_lines(lines)
            .where(F.col("status") == BAD_ID)
            .select(*lines.columns)
        )
        self.quarantine.add(str(batch_id), bad_lines)
        self.entries.add(
            str(batch_id), index_entries(parse_documents(lines, strict=False))
        )


class SearchAlerts(StreamJob):
    """One alert per saved search and record containing all its terms: ``[search_id, line_id, doc_id, landed_at]``.

    The job is stateless; each batch's alerts are appended exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, searches: DataFrame):
        super().__init__(spark, folder)
        self.searches = searches
        schema = "search_id bigint, line_id bigint, doc_id bigint, landed_at timestamp"
        self.table = BatchTable(spark, f"{folder}/alerts", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = parse_documents(stream, strict=False).select(
            "line_id", "doc_id", "landed_at", "text"
        )
        query_terms = search_terms(self.searches)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.add(str(batch_id), find_matching_records(batch_df, query_terms))

        return records.writeStream.foreachBatch(write_batch)

    def read(self) -> DataFrame:
        return self.table.read()


def find_matching_records(docs: DataFrame, query_terms: Sized) -> DataFrame:
    """Return each record whose text contains all `search_terms` of a search: ``[search_id, *]``, without ``text``.

    The other columns must uniquely identify a record. Records are exploded to one narrow row per distinct term.
    """
    keys = [name for name in docs.columns if name != "text"]
    doc_terms = docs.select(
        *keys, F.explode(F.array_distinct(index_terms("text"))).alias("term")
    )
    counts = (
        lookup_join(doc_terms, query_terms, "term")
        .groupBy("search_id", "n_terms", *keys)
        .agg(F.count("*").alias("matched"))
    )
    return counts.where(F.col("matched") == F.col("n_terms")).select("search_id", *keys)
