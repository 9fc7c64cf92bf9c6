"""Forecast the next minute's post volume so that ingest capacity can scale with load.

A naive last-value forecast reacts to bursts immediately but is sensitive to noise; a rolling
median is stable but lags. While the last count is within Poisson noise of the recent median,
the forecast blends the two, using a lookback window and weight fitted on historical data.
A larger deviation is treated as a real change in traffic, and the forecast uses the last count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.functions.clock import MINUTE
from postharbor.operators.traffic import count_posts_per_minute
from postharbor.workspace import stage

LOOKBACK_WINDOWS = (3, 5, 9)
WEIGHT_STEPS = 10
NOISE_DEVIATIONS = 3


@dataclass(frozen=True)
class Blend:
    """A weighted average of the ``look_back``-minute median (weighted by ``weight``) and the last count."""

    look_back: int
    weight: float

    @classmethod
    def fit(cls, history: DataFrame) -> Blend:
        """Minimize absolute error on the output of :func:`add_recent_counts` with a single-pass grid search."""
        lookbacks = F.lit(list(LOOKBACK_WINDOWS))
        steps = F.sequence(F.lit(0), F.lit(WEIGHT_STEPS))
        trials = history.withColumn("look_back", F.explode(lookbacks)).withColumn(
            "step", F.explode(steps)
        )
        error = F.abs(
            _blended_forecast(F.col("look_back"), F.col("step") / WEIGHT_STEPS)
            - F.col("actual")
        )
        best = (
            trials.groupBy("look_back", "step")
            .agg(F.round(F.sum(error), 3).alias("error"))
            .orderBy("error", "step", "look_back")
            .first()
        )
        return cls(best.look_back, best.step / WEIGHT_STEPS)

    def predict(self) -> Column:
        """Return the forecast expression for the output of :func:`add_recent_counts`."""
        return _blended_forecast(F.lit(self.look_back), F.lit(self.weight))


def add_recent_counts(
    counts: DataFrame, first_minute: int, last_minute: int
) -> DataFrame:
    """Return each minute in the range with its ``actual`` count and lagged counts in ``recent``, newest first."""
    max_lag = max(LOOKBACK_WINDOWS)
    lagged_counts = (
        counts.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .groupBy((F.col("minute") + F.col("ago")).alias("minute"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("ago", "received"))).alias(
                "by_age"
            )
        )
    )

    def count_at_lag(lag: Column) -> Column:
        return F.zeroifnull(F.try_element_at("by_age", lag))

    return (
        counts.sparkSession.range(first_minute, last_minute + 1)
        .toDF("minute")
        .join(lagged_counts, "minute", "left")
        .select(
            "minute",
            count_at_lag(F.lit(0)).alias("actual"),
            F.transform(F.sequence(F.lit(1), F.lit(max_lag)), count_at_lag).alias(
                "recent"
            ),
        )
    )


def backtest(deliveries: DataFrame, holdout_minutes: int = 60) -> DataFrame:
    """Fit on all but the last ``holdout_minutes`` and make a one-step-ahead forecast for each holdout minute.

    Returns an empty DataFrame if the training period is shorter than the holdout period.
    """
    counts = stage(count_posts_per_minute(deliveries), "minutes")
    first_minute, last_minute = counts.agg(F.min("minute"), F.max("minute")).first()
    if first_minute is None or last_minute - first_minute + 1 < 2 * holdout_minutes:
        return deliveries.sparkSession.createDataFrame(
            [], "minute timestamp, actual bigint, predicted double"
        )
    holdout_start = last_minute - holdout_minutes + 1
    blend = Blend.fit(
        add_recent_counts(
            counts,
            min(first_minute + max(LOOKBACK_WINDOWS), holdout_start - 1),
            holdout_start - 1,
        )
    )
    return add_recent_counts(counts, holdout_start, last_minute).select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute"),
        "actual",
        blend.predict().alias("predicted"),
    )


def _blended_forecast(lookback: Column, weight: Column) -> Column:
    last_count = F.col("recent")[0]
    baseline = _recent_median(F.lit(max(LOOKBACK_WINDOWS)))
    is_noise = F.abs(last_count - baseline) <= NOISE_DEVIATIONS * F.sqrt(baseline + 1)
    return F.when(
        is_noise, last_count + weight * (_recent_median(lookback) - last_count)
    ).otherwise(last_count)


def _recent_median(lookback: Column) -> Column:
    return F.get(
        F.sort_array(F.slice("recent", 1, lookback)), (lookback / 2).cast("int")
    )
