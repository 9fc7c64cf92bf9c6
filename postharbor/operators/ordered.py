"""Skew-tolerant lag and running aggregates for window partitions that are too large for one task.

A plain window sends all rows of a key to one task. Here the rows are range-bucketed into slices by
``SLICE_COLUMN``, which increases with the sort order. Each slice is its own window partition, and a
second window over one summary row per slice propagates results across slice boundaries. A null
slice marks a key that is not split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.operators.keyed import Columns, as_list
from postharbor.operators.skew import HotKeys

SLICE_COLUMN = "_slice"


def slice_hot_keys(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add ``SLICE_COLUMN``, which splits hot keys at the quantiles of a numeric ``order_by`` column."""
    hot_keys = HotKeys.of(df, key)
    if not hot_keys.values:
        return df.withColumn(SLICE_COLUMN, F.lit(None).cast("double"))
    probabilities = [i / hot_keys.splits for i in range(hot_keys.splits)]
    boundaries = df.filter(hot_keys.hold(key)).approxQuantile(
        order_by, probabilities, 0.25 / hot_keys.splits
    )
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    sliced = Bucketizer(
        splits=splits, inputCol=order_by, outputCol=SLICE_COLUMN
    ).transform(df)
    return sliced.withColumn(
        SLICE_COLUMN, F.when(hot_keys.hold(key), F.col(SLICE_COLUMN))
    )


def with_previous_value(
    df: DataFrame, key: Columns, order_by: Columns, value: Column, output_col: str
) -> DataFrame:
    """Add the ``value`` of the previous row with the same key, or null for the key's first row.

    ``value`` itself must never be null; wrap nullable columns in a struct.
    """
    keys = as_list(key)
    order_columns = as_list(order_by)
    previous_slice_values = (
        df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max_by(value, F.struct(*order_columns)).alias("_last"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias("_carried"),
        )
    )
    return (
        df.withColumn(
            output_col,
            F.lag(value).over(
                Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_columns)
            ),
        )
        .join(previous_slice_values, [*keys, SLICE_COLUMN], "left")
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def with_running_sums(
    df: DataFrame, key: Columns, order_by: Columns, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key running sum for each entry in ``sums``, including the current row and its ties on ``order_by``."""
    keys = as_list(key)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            *keys,
            SLICE_COLUMN,
            F.struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in sums]
            ).alias("_carried"),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*as_list(order_by))
    return (
        df.withColumns(
            {name: F.sum(value).over(slice_window) for name, value in sums.items()}
        )
        .join(slice_offsets, [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
                for name in sums
            }
        )
        .drop("_carried")
    )


def with_running_max(
    df: DataFrame, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value`` over all rows up to and including the current one."""
    preceding_slices = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima = (
        df.groupBy(SLICE_COLUMN)
        .agg(F.max(value).alias("_greatest"))
        .select(
            SLICE_COLUMN, F.max("_greatest").over(preceding_slices).alias("_carried")
        )
    )
    return (
        df.withColumn(
            output_col,
            F.max(value).over(Window.partitionBy(SLICE_COLUMN).orderBy(order_by)),
        )
        .join(preceding_maxima, SLICE_COLUMN)
        .withColumn(output_col, F.greatest(output_col, "_carried"))
        .drop("_carried")
    )
