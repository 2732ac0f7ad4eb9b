import pyarrow.parquet as pq
import pytest

from termloom.session import session_settings
from tests.samples import to_arrow

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture
def corpus_tables(spark, tmp_path):
    """Return a factory that writes a table directory from tuples keyed by table name."""

    def write_tables(**tables):
        for name, rows in tables.items():
            pq.write_table(to_arrow(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def pages_of(frame):
    return lambda rows: frame(rows, "page_id bigint, url string, html string")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with small tables broadcast, and again with every join shuffled and salted."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def tiny_transfers(spark):
    """Limit Arrow batches sent to Python workers to three rows."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield
