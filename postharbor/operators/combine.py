"""Combine DataFrames without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_by_name(*aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
