"""Discover the named queries and load the SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "collection",
    "ingestion",
    "monitoring",
    "auditing",
    "upkeep",
    "filtering",
    "activity",
)


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, if any. It reads views named after the tables."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_views_sql = (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_views_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
