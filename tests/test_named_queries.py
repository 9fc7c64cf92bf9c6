"""Tests comparing each named query with its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from postharbor.plans.catalog import get_expected_sql, get_named_queries
from tests.support import assert_same_result, get_capture_dir, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]


class SqlParityBase:
    """Base class for SQL parity tests. Subclasses select the dataset by defining a ``data_dir`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, data_dir, side_by_side):
        return side_by_side(lambda name: QUERIES[name](spark, data_dir).toArrow())

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, results, data_dir, name):
        assert_same_result(
            results[name].result(), run_sql(get_expected_sql(QUERIES[name]), data_dir)
        )


class TestOnACapture(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls):
        return get_capture_dir("sf0.001")


class TestOnOddRowsWithHotKeys(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_capture, as_if_large):
        return odd_capture


class TestOnEmptyTables(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_capture):
        return empty_capture

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
    )
    def test_returns_no_rows(self, results, name):
        assert results[name].result().num_rows == 0


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
