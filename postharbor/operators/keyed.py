"""Deduplicate and rank rows by key, and convert rows to keyed JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.operators.filters import filter_valid_posts

Columns = str | Sequence[str]

EXACT_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def as_list(columns: Columns) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def top_n_by_key(
    rows: DataFrame,
    key: Columns,
    order: Sequence[Column],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so even a skewed key with a third
    of all rows sends only ``count`` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*as_list(key)).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def latest_by_key(rows: DataFrame, key: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the greatest ``order_by`` (upsert semantics)."""
    return top_n_by_key(
        rows, key, [F.desc(name) for name in as_list(order_by)], 1, "_rank"
    ).drop("_rank")


def earliest_by_key(rows: DataFrame, key: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the smallest ``order_by``."""
    return top_n_by_key(
        rows, key, [F.asc(name) for name in as_list(order_by)], 1, "_rank"
    ).drop("_rank")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each non-null id, even if its text is null."""
    return latest_by_key(deliveries.filter(F.col("id").isNotNull()), "id", "seq")


def get_latest_posts(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery with non-null text for each id."""
    return latest_by_key(filter_valid_posts(deliveries), "id", "seq")


def latest_with_count(
    rows: DataFrame, key: str, order_by: str, count: str
) -> DataFrame:
    """Like :func:`latest_by_key`, but add a column named by ``count`` with the number of input rows per key."""
    value_columns = [name for name in rows.columns if name != key]
    return (
        rows.groupBy(key)
        .agg(
            F.max_by(F.struct(*value_columns), order_by).alias("latest"),
            F.count("*").alias(count),
        )
        .select(key, "latest.*", count)
    )


def to_keyed_documents(
    rows: DataFrame, key: str = "id", keep: Columns = ()
) -> DataFrame:
    """Convert each row with a non-null key to ``doc_id`` and ``doc``, a single-line JSON object of all its columns."""
    return rows.filter(F.col(key).isNotNull()).select(
        *as_list(keep),
        F.col(key).cast("string").alias("doc_id"),
        F.to_json(
            F.struct(*[rows[name] for name in rows.columns]), EXACT_TIMESTAMP_OPTIONS
        ).alias("doc"),
    )
