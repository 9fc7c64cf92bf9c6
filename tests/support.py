"""Shared test helpers for collecting results and comparing a query with its reference SQL."""

from __future__ import annotations

import contextlib
import io
import json
import math
import os
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postharbor.storage.documents import DocumentStore


def get_capture_dir(name: str) -> str:
    """Return the directory of the named capture under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by ``repr`` for a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def land(landing_dir: Path, file_name: str, lines: Sequence[str]) -> None:
    """Write the lines to a landing directory as one complete file."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / file_name).write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )


def post(post_id: int, text: str, **fields) -> str:
    """Return a synthetic post as one line of JSON."""
    return json.dumps({"id": post_id, "text": text, **fields})


def get_stored_texts(store: DocumentStore) -> dict[str, str]:
    """Return the text of each document in the store, keyed by document id."""
    return {
        doc_id: json.loads(doc)["text"]
        for doc_id, doc in collect_sorted_rows(store.read(), "doc_id", "doc")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    output = io.StringIO()
    with contextlib.redirect_stdout(output):
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a capture's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert _columns(actual) == _columns(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: _row_sort_key(row, exact_columns))
        for table in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(_row_sort_key(row, exact_columns) for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name in float_columns:
            assert actual_row[name] == expected_row[name] or math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9
            ), (actual_row, expected_row)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row: dict, columns: list[str]) -> str:
    return repr(
        [
            row[name].timestamp() if hasattr(row[name], "timestamp") else row[name]
            for name in columns
        ]
    )
