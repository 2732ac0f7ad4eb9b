from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from termloom.plans.sized import CHECKPOINT_SETTING
from termloom.session import DEFAULT_SETTINGS, SINGLE_MACHINE_SETTINGS, session_settings
from tests import samples
from tests.settings import plans_for_large_data

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[3]")
        .config(map=DEFAULT_SETTINGS | SINGLE_MACHINE_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 3)
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that writes a table directory from tuples keyed by table name. Omitted tables are empty."""
    return lambda **tables: samples.write_tables(
        tmp_path_factory.mktemp("tables"), tables
    )


@pytest.fixture
def corpus_of(tables_of):
    """Return a factory that writes a table directory with the given texts as ``corpus_lines``."""
    return lambda texts: tables_of(
        corpus_lines=[
            (1, n, text, None, samples.timestamp_at()) for n, text in enumerate(texts)
        ]
    )


@pytest.fixture
def as_if_huge(spark):
    with plans_for_large_data(spark):
        yield


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(samples.to_arrow(rows, schema))


@pytest.fixture
def lines_of(frame):
    return lambda texts: frame([(text,) for text in texts], "line string")


@pytest.fixture
def docs_of(frame):
    return lambda records: frame(records, "doc_id bigint, text string")


@pytest.fixture
def many_partitions(spark):
    """Force 12 shuffle partitions, even for tiny inputs, by disabling AQE partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
