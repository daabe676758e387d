"""Detect periods in which a feature had no traffic or was failing.

The log is first aggregated to one row per feature and time bucket, so the size of the subsequent
window partitions depends on the time range and not on a feature's traffic volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchcast.functions.outcomes import (
    arrived_in_time,
    is_system_failure,
    is_response,
)
from switchcast.functions.timegrid import (
    bucket_number,
    bucket_start,
    interval_literal,
    floor_time,
    time_bucket,
)
from switchcast.schemas import TOTAL_AMOUNT


def silent_periods(transactions: DataFrame, min_half_hours: int = 2) -> DataFrame:
    """Find each feature's runs of empty half-hour buckets between two buckets with responses.

    Rows over a day late are excluded, so a terminal with a reset clock cannot cause a gap of years.
    """
    buckets_df = (
        transactions.filter(
            is_response() & arrived_in_time() & F.col("fitur").isNotNull()
        )
        .groupBy("fitur", time_bucket("tanggal").alias("start"))
        .agg(F.count("*").alias("total_trx"))
        .withColumn("number", bucket_number("start"))
    )
    feature_window = Window.partitionBy("fitur").orderBy("number")
    gaps_df = buckets_df.select(
        "fitur",
        bucket_start(F.col("number") + 1).alias("silent_from"),
        F.lead("start").over(feature_window).alias("silent_until"),
        (F.lead("number").over(feature_window) - F.col("number") - 1).alias(
            "half_hours"
        ),
        F.col("total_trx").alias("trx_before"),
        F.lead("total_trx").over(feature_window).alias("trx_after"),
    )
    return gaps_df.filter(F.col("half_hours") >= min_half_hours)


def detect_failure_episodes(
    transactions: DataFrame, min_failures: int = 3, min_rate: float = 0.25
) -> DataFrame:
    """Find consecutive half hours whose system failures reach both the minimum count and rate."""
    failures = F.col("system_failures")
    failing_buckets_df = (
        transactions.filter(is_response() & F.col("fitur").isNotNull())
        .groupBy("fitur", time_bucket("tanggal").alias("start"))
        .agg(
            F.count("*").alias("total_trx"),
            F.count_if(is_system_failure()).alias("system_failures"),
            F.sum(F.when(is_system_failure(), F.col("amount"))).alias("failed_amount"),
        )
        .filter(
            (failures >= min_failures) & (failures >= min_rate * F.col("total_trx"))
        )
        .withColumn("number", bucket_number("start"))
    )

    # Gaps and islands: bucket number minus row number is constant across consecutive buckets.
    episode_id = F.col("number") - F.row_number().over(
        Window.partitionBy("fitur").orderBy("number")
    )
    return (
        failing_buckets_df.withColumn("run", episode_id)
        .groupBy("fitur", "run")
        .agg(
            F.min("start").alias("episode_start"),
            bucket_start(F.max("number") + 1).alias("episode_end"),
            F.count("*").alias("half_hours"),
            F.sum("total_trx").alias("total_trx"),
            F.sum(failures).alias("system_failures"),
            F.sum("failed_amount").cast(TOTAL_AMOUNT).alias("failed_amount"),
        )
        .drop("run")
    )


def compute_failure_spans(transactions: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate system failures per feature, terminal and time bucket.

    The result is the input to :func:`merge_spans_into_bursts`. Buckets are ``gap`` wide, so a
    feature's failures within one bucket always belong to the same burst.
    """
    is_eligible = (
        is_response()
        & is_system_failure()
        & arrived_in_time()
        & F.col("fitur").isNotNull()
    )
    return (
        transactions.filter(is_eligible)
        .groupBy("fitur", "terminal_id", floor_time("tanggal", gap).alias("cell"))
        .agg(
            F.min("tanggal").alias("burst_start"),
            F.max("tanggal").alias("burst_end"),
            F.count("*").alias("failures"),
        )
        .drop("cell")
    )


def merge_spans_into_bursts(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a feature's spans that are at most ``gap`` apart into one row per burst and terminal.

    The result has the same columns as ``spans``, so it can be merged again with later spans.
    """
    spans = spans.withColumn("cell", floor_time("burst_start", gap))
    feature_window = Window.partitionBy("fitur").orderBy("cell")
    burst_timeout = F.max("last").over(
        feature_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(gap)
    burst_window = Window.partitionBy("fitur", "burst")
    burst_bounds_df = (
        spans.groupBy("fitur", "cell")
        .agg(F.min("burst_start").alias("first"), F.max("burst_end").alias("last"))
        .withColumn("opens_burst", F.col("first") > burst_timeout)
        .withColumn("burst", F.count_if("opens_burst").over(feature_window))
        .select(
            "fitur",
            "cell",
            F.min("first").over(burst_window).alias("burst_start"),
            F.max("last").over(burst_window).alias("burst_end"),
        )
    )
    return (
        spans.drop("burst_start", "burst_end")
        .join(burst_bounds_df, ["fitur", "cell"])
        .groupBy("fitur", "terminal_id", "burst_start", "burst_end")
        .agg(F.sum("failures").alias("failures"))
    )


def aggregate_bursts(terminal_bursts: DataFrame, min_failures: int) -> DataFrame:
    """Return one row per burst from :func:`merge_spans_into_bursts` with at least ``min_failures``."""
    return (
        terminal_bursts.groupBy("fitur", "burst_start", "burst_end")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("terminal_id").alias("terminals"),
        )
        .filter(F.col("failures") >= min_failures)
    )
