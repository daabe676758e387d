"""Detect terminals that need maintenance because of excess failures or clock faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES
from switchcast.functions.outcomes import is_system_failure, is_response
from switchcast.functions.timegrid import (
    MICROS_PER_SECOND,
    interval_literal,
    floor_time,
    micros_between,
    time_bucket,
)

# Ingestion is never delayed this long, so a larger lag indicates a terminal clock reset.
_CLOCK_RESET_THRESHOLD = timedelta(days=365)

# Smoothing priors: the two weights are pseudo-counts of responses. Half-hour rates are shrunk
# towards the feature's rate, and feature rates towards the baseline rate.
_HALF_HOUR_PRIOR = 1
_FEATURE_PRIOR = 20
_USUAL_RATE = 0.02


def detect_excess_failures(
    transactions: DataFrame, z_threshold: float = 4.0, min_failures: int = 5
) -> DataFrame:
    """Return terminals whose system failure count has a Poisson z-score above ``z_threshold``.

    Expected failures use a leave-one-out rate: that of all other terminals for the same feature
    and half hour. This avoids flagging a terminal that was merely busy during a bank-wide outage,
    and stops a terminal's own failures from inflating its baseline. Where the other terminals had
    few responses, their rate is shrunk towards the feature's overall rate.
    """
    bucket_keys = ["fitur", "half_hour"]
    terminal_counts = (
        transactions.filter(is_response())
        .dropna(subset=["terminal_id", "fitur"])
        .groupBy("terminal_id", "fitur", time_bucket("tanggal").alias("half_hour"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_system_failure()).alias("failures"),
        )
    )
    count_cols = ("responses", "failures")

    def sum_counts(name: str, *keys: str) -> DataFrame:
        return terminal_counts.groupBy(*keys).agg(
            F.struct(*(F.sum(c).alias(c) for c in count_cols)).alias(name)
        )

    def leave_one_out_rate(
        total_col: str, own_col: str, prior: Column | float, weight: int
    ) -> Column:
        other_responses, other_failures = (
            F.col(total_col)[name] - F.col(own_col)[name] for name in count_cols
        )
        return (other_failures + prior * weight) / (other_responses + weight)

    feature_rate = leave_one_out_rate(
        "in_feature", "own_in_feature", _USUAL_RATE, _FEATURE_PRIOR
    )
    failures = F.col("system_failures")
    expected = F.col("expected_failures")
    return (
        terminal_counts.withColumn("own", F.struct(*count_cols))
        .join(
            sum_counts("in_cell", *bucket_keys).join(
                sum_counts("in_feature", "fitur"), "fitur"
            ),
            bucket_keys,
        )
        .join(
            sum_counts("own_in_feature", "terminal_id", "fitur"),
            ["terminal_id", "fitur"],
        )
        .withColumn(
            "rate", leave_one_out_rate("in_cell", "own", feature_rate, _HALF_HOUR_PRIOR)
        )
        .groupBy("terminal_id")
        .agg(
            F.sum("responses").alias("total_trx"),
            F.sum("failures").alias("system_failures"),
            F.sum(F.col("responses") * F.col("rate")).alias("expected_failures"),
        )
        .withColumn("score", F.try_divide(failures - expected, F.sqrt(expected)))
        .filter((failures >= min_failures) & (F.col("score") > z_threshold))
    )


def detect_clock_faults(transactions: DataFrame) -> DataFrame:
    """Return terminals with any event time after its arrival time, or over a year before it.

    ``misplaced_rows`` counts the future-dated rows whose half-hour bucket starts after they arrived.
    """
    event_time = F.col("tanggal")
    arrival_time = F.col("received_at")
    lead_seconds = F.when(
        event_time > arrival_time,
        micros_between(arrival_time, event_time) / MICROS_PER_SECOND,
    )
    in_future_bucket = (event_time > arrival_time) & (
        floor_time(event_time, timedelta(minutes=BUCKET_MINUTES)) > arrival_time
    )
    return (
        transactions.dropna(subset=["terminal_id", "tanggal"])
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count(lead_seconds).alias("ahead_rows"),
            F.max(lead_seconds).alias("max_lead_seconds"),
            F.count_if(in_future_bucket).alias("misplaced_rows"),
            F.count_if(
                event_time < arrival_time - interval_literal(_CLOCK_RESET_THRESHOLD)
            ).alias("reset_rows"),
        )
        .filter((F.col("ahead_rows") > 0) | (F.col("reset_rows") > 0))
    )
