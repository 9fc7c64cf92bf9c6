"""Shared helpers for corpus operators: id deduplication, case folding, fold assignment and filtering by id."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.workspace import stage

MAX_BROADCAST_IDS = 2_000_000


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged. Null becomes the empty string."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def assign_fold(folds: int, key: str = "doc_id") -> Column:
    """Return a row's zero-based cross-validation fold: the CRC-32 of its id as a string, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose results reference rows by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest ``content``
    value is kept. If ids are already unique, the only cost is one pass over the id column.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_ids = (
        rows.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").select(key)
    )
    if duplicate_ids.count() == 0:
        return rows
    duplicate_ids = stage(duplicate_ids, "repeated-ids")
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content, F.to_json(row_struct))).alias(
        "row"
    )
    deduplicated = (
        keep_ids(rows, duplicate_ids, key).groupBy(key).agg(max_row).select("row.*")
    )
    return stage(
        exclude_ids(rows, duplicate_ids, key).union(deduplicated), "unique-ids"
    )


def keep_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose id is in ``ids`` (semi join). ``ids`` is read twice, so it should be materialized."""
    return _filter_by_id(rows, ids, key, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose id is not in ``ids`` (anti join). ``ids`` is read twice, so it should be materialized."""
    return _filter_by_id(rows, ids, key, "left_anti")


def _filter_by_id(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = ids.select(key)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, key, how).select(*map(quoted, rows.columns))
