"""Tests that results are unchanged when Spark recomputes part of a shuffle, as it does after executor loss."""

import pytest

from termloom.queries import index, pairs, search
from tests.compare import assert_rows_equal


def simulate_map_output_loss(spark) -> int:
    """Unregister every other map output of each shuffle and return the number removed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    removed_count = 0
    while shuffle_statuses.hasNext():
        shuffle_status = shuffle_statuses.next()
        for map_index in range(0, len(shuffle_status.mapStatuses()), 2):
            shuffle_status.removeMapOutput(map_index, shuffle_server_id)
            removed_count += 1
    tracker.incrementEpoch()
    return removed_count


@pytest.mark.parametrize(
    "query",
    [pairs.relative_frequency, index.document_keywords, search.bm25_search],
)
def test_salted_and_tiled_shuffles_recover_from_map_output_loss(
    spark, odd_tables, as_if_huge, many_partitions, query
):
    result_df = query(spark, odd_tables)
    expected = result_df.collect()
    assert simulate_map_output_loss(spark) > 0
    assert_rows_equal(result_df.collect(), expected)
