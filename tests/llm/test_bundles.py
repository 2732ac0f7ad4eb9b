"""Tests that a bundled shuffle preserves records and keeps each group together."""

import numpy as np
import pytest

from termloom.llm import bundles
from termloom.llm.batches import map_partition_slices
from tests.compare import assert_rows_equal
from tests.llm.texts import get_executed_plan
from tests.test_recovery import simulate_map_output_loss


@pytest.mark.parametrize(("n_groups", "shuffles"), [(1, 1), (5, 1), (97, 3)])
def test_shuffle_groups_all_records_and_recovers_from_map_output_loss(
    spark, monkeypatch, n_groups, shuffles
):
    monkeypatch.setattr(bundles, "FAN_OUT", 5)
    bundler = bundles.RecordBundler(
        np.dtype([("group", "i4"), ("value", "i8")]), n_groups
    )

    def make_records(slices):
        for ids in (batch["id"].to_numpy() for batch in slices):
            yield np.array(list(zip(ids % n_groups, ids << 50)), bundler.record)

    def read_groups(slices):
        for group in bundler.groups(slices):
            yield [np.unique(group["group"]), [np.sort(group["value"]) >> 50]]

    groups = map_partition_slices(
        bundler.shuffle(spark.range(-2_000, 2_000), make_records),
        read_groups,
        "group int, ids array<long>",
    )
    assert get_executed_plan(groups).count("Exchange") == shuffles
    expected = [
        (group, [n for n in range(-2_000, 2_000) if n % n_groups == group])
        for group in range(n_groups)
    ]
    assert_rows_equal(map(tuple, groups.collect()), expected)
    assert simulate_map_output_loss(spark) > 0
    assert_rows_equal(map(tuple, groups.collect()), expected)
