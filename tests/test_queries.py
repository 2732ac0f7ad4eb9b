"""Compare each named query with its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from termloom.queries import Query, named_queries, sql_definition
from tests.compare import assert_matches_sql
from tests.settings import plans_for_large_data

QUERIES_WITH_SQL = [
    query for query in named_queries().values() if sql_definition(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in named_queries().values() if not sql_definition(query)
]


def submit_selected_comparisons(
    request, spark, table_dir: str
) -> Iterator[dict[Query, Future]]:
    """Submit comparisons for the class's selected tests concurrently, since small queries spend most of their time waiting."""

    def compare(query: Query) -> int:
        return assert_matches_sql(
            query(spark, table_dir), sql_definition(query), table_dir
        )

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected}


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, small_tables):
        yield from submit_selected_comparisons(request, spark, small_tables)

    @pytest.mark.parametrize("query", QUERIES_WITH_SQL)
    def test_result_matches_sql(self, comparisons, query):
        comparisons[query].result()


class TestOnOddRowsWithThePlansForLargeData:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, odd_tables):
        with plans_for_large_data(spark):
            yield from submit_selected_comparisons(request, spark, odd_tables)

    @pytest.mark.parametrize("query", QUERIES_WITH_SQL)
    def test_result_matches_sql_and_is_not_empty(self, comparisons, query):
        assert comparisons[query].result() > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, empty_tables):
        yield from submit_selected_comparisons(request, spark, empty_tables)

    @pytest.mark.parametrize("query", QUERIES_WITH_SQL)
    def test_result_matches_sql(self, comparisons, query):
        comparisons[query].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(
    spark, empty_tables, query
):
    assert query(spark, empty_tables).collect() == []
