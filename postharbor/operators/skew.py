"""Detect hot keys and salt them to avoid data skew in joins.

A viral post or a bot can account for a third of all rows. Only hot keys are salted; if there are
none, the plan is a regular join. Salting never affects the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 50_000
# Salt buckets grow so that hot-key rows fill at most this many. This also caps the number of hot keys.
FULL_PIECES = 1 << 14


@dataclass(frozen=True)
class HotKeys:
    """Key values with more rows than fit in one salt bucket, and the bucket count (a power of two) for each.

    Hot keys are inlined into plans as literals. Joining to them would hide from Spark that the other side is small.
    """

    values: tuple
    pieces: tuple[int, ...]

    @classmethod
    def of(cls, rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys in a pass that shuffles only key counts. A known, small ``row_count`` skips the pass."""
        if row_count is not None and row_count <= HOT_KEY_ROWS:
            return cls((), ())
        counts = rows.groupBy(key).count().filter(F.col("count") > HOT_KEY_ROWS)
        top_counts = counts.orderBy(F.desc("count")).limit(FULL_PIECES).collect()
        rows_per_bucket = max(
            HOT_KEY_ROWS, sum(count for _, count in top_counts) // FULL_PIECES
        )
        hot_keys = [
            (value, 1 << (count // rows_per_bucket).bit_length())
            for value, count in top_counts
            if count > rows_per_bucket
        ]
        return cls(
            tuple(value for value, _ in hot_keys),
            tuple(num_buckets for _, num_buckets in hot_keys),
        )

    @property
    def splits(self) -> int:
        """The total number of salt buckets across all hot keys."""
        return sum(self.pieces)

    def hold(self, key: str) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return _null_safe_isin(key, self.values)

    def join_columns(self, key: str) -> list[str]:
        """Return the join keys for the salted and replicated sides."""
        return [key, "_salt"] if self.values else [key]

    def salt(self, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Salt hot-key rows with a hash of ``spread_by``, so that task retries are deterministic."""
        if not self.values:
            return rows
        salt_bucket = F.pmod(F.xxhash64(spread_by), self._pieces_of(key)).cast("int")
        return rows.withColumn("_salt", salt_bucket)

    def replicate(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        if not self.values:
            return rows
        return rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._pieces_of(key) - 1))
        )

    def join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        spread_by: str,
        how: str = "left",
    ) -> DataFrame:
        """Join after salting the hot keys in ``fact_df`` and replicating the matching rows in ``lookup_df``."""
        return (
            self.salt(fact_df, key, spread_by)
            .join(self.replicate(lookup_df, key), self.join_columns(key), how)
            .drop("_salt")
        )

    def _pieces_of(self, key: str) -> Column:
        by_bucket_count = groupby(zip(self.pieces, self.values), itemgetter(0))
        cases = [
            F.when(_null_safe_isin(key, [value for _, value in group]), num_buckets)
            for num_buckets, group in by_bucket_count
        ]
        return F.coalesce(*cases, F.lit(1))


def _null_safe_isin(key: str, values: Sequence) -> Column:
    in_values = F.col(key).isin([value for value in values if value is not None])
    return in_values | F.col(key).isNull() if None in values else in_values


def join_many_to_one(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    ``spread_by`` is the ``fact_df`` column hashed for the salt. It should distinguish rows that share a key.
    """
    return HotKeys.of(fact_df, key).join(fact_df, lookup_df, key, spread_by, how)
