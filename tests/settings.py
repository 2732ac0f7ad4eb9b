"""Temporary overrides of Spark and termloom query planning settings."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from termloom.operators import cooccurrence
from termloom.plans import joins
from termloom.plans.sized import BROADCAST_SETTING
from termloom.session import session_settings


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data plans: disable broadcast joins, tile groups, and merge pairs as partial stripes."""
    with pytest.MonkeyPatch.context() as monkeypatch, session_settings(
        spark, {BROADCAST_SETTING: "0"}
    ):
        monkeypatch.setattr(cooccurrence, "MODEST_PAIRS_PER_CORE", -1)
        monkeypatch.setattr(joins, "TILE_ROWS", 3)
        yield
