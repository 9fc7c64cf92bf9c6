"""Traffic metrics: arrival gaps, delivery lag, volume alerts and ingest backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    micros_between,
    millis_between,
    epoch_period_index,
    period_start,
)
from postharbor.operators.filters import filter_valid_posts
from postharbor.operators.keyed import earliest_by_key
from postharbor.operators.ordered import (
    SLICE_COLUMN,
    with_previous_value,
    with_running_sums,
)

LAG_PERCENTILES = (50, 95, 99)
LAGS_PER_SLICE = 100_000
BASELINE_MINUTES = 15
ALERT_FACTOR = 3


def delivery_lag() -> Column:
    """Return the milliseconds from a post's creation to its arrival. Clock skew can make this negative."""
    return millis_between("created_at", "received_at")


def find_gaps(deliveries: DataFrame, threshold_seconds: int = 30) -> DataFrame:
    """Find arrival gaps longer than ``threshold_seconds`` and classify each as a stall or a restart.

    Arrivals are grouped into periods as long as the threshold. No gap fits inside one period, so only
    each period's first and last arrivals are compared, which avoids sorting the deliveries.
    """
    arrival = F.struct("received_at", "seq", "session_id")
    periods = (
        deliveries.groupBy(
            period_start("received_at", threshold_seconds).alias("period")
        )
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .withColumn(SLICE_COLUMN, epoch_period_index("period", DAY))
    )
    prev_arrival = F.col("before")
    next_arrival = F.col("first")
    return (
        with_previous_value(periods, (), "period", F.col("last"), "before")
        .filter(
            micros_between(prev_arrival["received_at"], next_arrival["received_at"])
            > threshold_seconds * MICROS_PER_SECOND
        )
        .select(
            prev_arrival["received_at"].alias("gap_start"),
            next_arrival["received_at"].alias("gap_end"),
            prev_arrival["seq"].alias("last_seq"),
            next_arrival["seq"].alias("next_seq"),
            millis_between(
                prev_arrival["received_at"], next_arrival["received_at"]
            ).alias("gap_ms"),
            F.when(prev_arrival["session_id"] == next_arrival["session_id"], "stall")
            .otherwise("restart")
            .alias("cause"),
        )
    )


def compute_lag_by_minute(deliveries: DataFrame) -> DataFrame:
    """Compute exact lag percentiles of first deliveries for each arrival minute.

    Percentiles come from a cumulative lag histogram summed in slices, so no single task has to
    hold or sort a high-volume minute.
    """
    first_deliveries = earliest_by_key(
        deliveries.filter(F.col("id").isNotNull()), "id", "seq"
    )
    histogram = (
        first_deliveries.filter(F.col("created_at").isNotNull())
        .groupBy(
            period_start("received_at", MINUTE).alias("minute"),
            delivery_lag().alias("lag"),
        )
        .count()
    )
    sliced_histogram = histogram.withColumn(
        SLICE_COLUMN, floor_div(F.col("lag"), LAGS_PER_SLICE)
    )
    totals = (
        sliced_histogram.groupBy("minute", SLICE_COLUMN)
        .agg(F.sum("count").alias("posts"))
        .withColumn("posts", F.sum("posts").over(Window.partitionBy("minute")))
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("posts") * percentile, F.col("lag"))
        ).alias(f"p{percentile}_ms")
        for percentile in LAG_PERCENTILES
    ]
    return (
        with_running_sums(sliced_histogram, "minute", "lag", {"up_to": F.col("count")})
        .join(totals, ["minute", SLICE_COLUMN])
        .groupBy("minute", "posts")
        .agg(
            *percentile_aggs,
            F.max("lag").alias("max_ms"),
            F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
                "negative"
            ),
        )
    )


def count_posts_per_minute(deliveries: DataFrame) -> DataFrame:
    """Count the posts ``received`` in each non-empty ``minute``, expressed as minutes since the epoch."""
    return (
        filter_valid_posts(deliveries)
        .groupBy(epoch_period_index("received_at", MINUTE).alias("minute"))
        .agg(F.count("*").alias("received"))
    )


def find_volume_alerts(deliveries: DataFrame) -> DataFrame:
    """Find minutes whose volume drops to zero, or is over three times or under a third of the trailing mean.

    Each minute's count is exploded into the later minutes whose baseline includes it, which also
    generates rows for empty minutes.
    """
    counts = count_posts_per_minute(deliveries)
    minute_range = counts.agg(
        F.struct(F.min("minute").alias("first"), F.max("minute").alias("last"))
    ).scalar()
    offset = F.col("ahead")
    received = F.col("received")
    baseline = F.col("previous_15")
    alert = (
        F.when((received == 0) & (baseline > 0), "silent")
        .when(received * BASELINE_MINUTES > baseline * ALERT_FACTOR, "spike")
        .when(received * BASELINE_MINUTES * ALERT_FACTOR < baseline, "drop")
    )
    return (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES)))
        )
        .groupBy((F.col("minute") + offset).alias("minute"))
        .agg(
            F.sum(F.when(offset == 0, received).otherwise(0)).alias("received"),
            F.sum(F.when(offset > 0, received).otherwise(0)).alias("previous_15"),
        )
        .filter(
            F.col("minute").between(
                minute_range["first"] + BASELINE_MINUTES, minute_range["last"]
            )
            & alert.isNotNull()
        )
        .withColumns(
            {"minute": F.timestamp_seconds(F.col("minute") * MINUTE), "alert": alert}
        )
    )


def compute_backlog_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each landed file's ingest wait time and the backlog size when it was closed.

    A file enters the backlog when closed and leaves it when committed, so the backlog is a running
    sum over these events.
    """
    line_counts = lines.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("lines")
    )
    close_event = F.struct(F.col("closed_at").alias("at"), F.lit(1).alias("step"))
    dequeued_at = F.when(
        F.col("committed_at").isNotNull(), F.greatest("committed_at", "closed_at")
    )
    commit_event = F.struct(dequeued_at.alias("at"), F.lit(-1).alias("step"))
    events = (
        files.join(line_counts, "file_name", "left")
        .select(
            "file_name",
            F.zeroifnull("lines").alias("lines"),
            millis_between("closed_at", "committed_at").alias("wait_ms"),
            F.inline(F.array(close_event, commit_event)),
        )
        .filter(F.col("at").isNotNull())
        .withColumn(SLICE_COLUMN, epoch_period_index("at", DAY))
    )
    backlog_deltas = {
        "backlog_files": F.col("step"),
        "backlog_lines": F.col("step") * F.col("lines"),
    }
    return (
        with_running_sums(events, (), "at", backlog_deltas)
        .filter(F.col("step") == 1)
        .select("file_name", "lines", "wait_ms", *backlog_deltas)
    )
