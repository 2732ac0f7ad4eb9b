"""
Named queries over a directory of Parquet tables.

Each takes ``(spark, table_dir)`` and returns a DataFrame. Queries that write tables also take an ``output``
path, which must not already exist and defaults to a location in the scratch space.

If a query can be expressed in SQL, a ``<NAME>_SQL`` constant in the same module holds a simple DuckDB reference
implementation over views named after the tables. It defines the expected result, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termloom.queries import estimates, graph, index, pairs, search, text, vocabulary

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries by name for the CLI. A query is any function with a ``table_dir`` parameter."""
    return {
        name: function
        for module in (
            text,
            vocabulary,
            pairs,
            index,
            search,
            estimates,
            graph,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "table_dir" in inspect.signature(function).parameters
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
