"""Time-bucketed totals of the transaction log.

Each rollup uses map-side partial aggregation, so a skewed feature that accounts for a third of the
log shuffles no more rows than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES, RunClock, check_bucket_width
from switchcast.functions.outcomes import RESPONSE_TYPE, is_response, classify_outcome
from switchcast.functions.text import truncate_text
from switchcast.functions.timegrid import (
    bucket_start,
    interval_literal,
    floor_time,
    format_time,
    timestamp_ntz_literal,
    micros_between,
    is_on_days,
    time_bucket,
)
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.schemas import TOTAL_AMOUNT

SUMMARY_KEYS = ("trx_date", "fitur", "isocode", "responcode")


def transaction_aggregates() -> list[Column]:
    """Return the ``total_trx`` and ``total_amount`` aggregates for raw transactions."""
    return [F.count("*").alias("total_trx"), F.sum("amount").alias("total_amount")]


def summary_aggregates() -> list[Column]:
    """Return the ``total_trx`` and ``total_amount`` aggregates for pre-aggregated rows."""
    return [
        F.sum("total_trx").alias("total_trx"),
        F.sum("total_amount").cast(TOTAL_AMOUNT).alias("total_amount"),
    ]


def is_today_through_cutoff(clock: RunClock) -> Column:
    """Match rows from midnight through the cutoff. A row exactly at the cutoff starts a bucket."""
    return F.col("tanggal").between(
        timestamp_ntz_literal(clock.midnight), timestamp_ntz_literal(clock.cutoff)
    )


def is_previous_day(clock: RunClock) -> Column:
    return is_on_days("tanggal", [clock.yesterday])


def roll_up(
    transactions: DataFrame,
    minutes: int = BUCKET_MINUTES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute totals and outcome per bucket, feature, message type and response code.

    Transactions without a timestamp are excluded. ``extra_aggs`` are appended as the last columns.
    """
    grouped = transactions.groupBy(
        time_bucket("tanggal", minutes).alias("trx_date"), *SUMMARY_KEYS[1:]
    )
    return grouped.agg(*transaction_aggregates(), classify_outcome(), *extra_aggs)


def truncate_labels(df: DataFrame) -> DataFrame:
    """Truncate the feature and response code to the column width of the summary tables."""
    return df.withColumns(
        {name: truncate_text(name) for name in ("fitur", "responcode")}
    )


def intraday_rollup(
    transactions: DataFrame, clock: RunClock, message_type: int = RESPONSE_TYPE
) -> DataFrame:
    """Aggregate today's responses through the cutoff into summary rows."""
    today_df = transactions.filter(
        is_response(message_type) & is_today_through_cutoff(clock)
    )
    return roll_up(today_df, clock.bucket_minutes)


def previous_day_rollup(
    transactions: DataFrame, clock: RunClock, message_type: int = RESPONSE_TYPE
) -> DataFrame:
    """Aggregate all of yesterday's responses into summary rows."""
    yesterday_df = transactions.filter(
        is_response(message_type) & is_previous_day(clock)
    )
    return roll_up(yesterday_df, clock.bucket_minutes)


def classify(transactions: DataFrame, clock: RunClock) -> DataFrame:
    """Label each transaction with its bucket, its outcome and the rollup that includes it."""
    run_window = (
        F.when(is_response() & is_today_through_cutoff(clock), "today")
        .when(is_response() & is_previous_day(clock), "yesterday")
        .otherwise("none")
    )
    return transactions.select(
        "trx_id",
        "received_at",
        format_time(floor_time("tanggal", clock.bucket)).alias("bucket_label"),
        classify_outcome(),
        run_window.alias("run_window"),
    )


def multi_width_rollup(transactions: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute response totals per feature and outcome at each bucket width, in minutes.

    The log is aggregated once, at the greatest common divisor of the widths, and only those totals
    are exploded per width. No bucket crosses an hour boundary, so the totals are repartitioned by
    hour first and the exploded rows are never shuffled.
    """
    if not widths:
        raise ValueError("at least one bucket width is needed")
    base_width = math.gcd(*map(check_bucket_width, widths))
    base_df = (
        transactions.filter(is_response())
        .groupBy(
            time_bucket("tanggal", base_width).alias("start"),
            "fitur",
            classify_outcome(),
        )
        .agg(*transaction_aggregates())
    )
    with_hour_df = base_df.withColumn("hour", floor_time("start", timedelta(hours=1)))
    bucket_offset = F.make_dt_interval(mins=F.minute("start") % F.col("width_minutes"))
    return (
        repartition_by_row_count(
            with_hour_df, ["hour", "fitur", "is_success"], transactions.count()
        )
        .withColumn("width_minutes", F.explode(F.lit(sorted(set(widths)))))
        .withColumn("trx_date", F.col("start") - bucket_offset)
        .groupBy("hour", "width_minutes", "trx_date", "fitur", "is_success")
        .agg(*summary_aggregates())
        .drop("hour")
    )


def replay_schedule(
    transactions: DataFrame, clock: RunClock, start_delay: timedelta
) -> DataFrame:
    """Reconstruct the snapshot totals after each of the day's runs, per feature and outcome.

    A run starts ``start_delay`` after its cutoff and reads the rows that have arrived by then. A
    row counted by one run is counted by all later runs, so each row is assigned only to its first
    run. Later totals are cumulative sums over at most one row per run.
    """
    runs_per_day = timedelta(days=1) // clock.bucket
    eligible_at = F.greatest(
        "tanggal", F.col("received_at") - interval_literal(start_delay)
    )
    micros_since_midnight = micros_between(
        timestamp_ntz_literal(clock.midnight), eligible_at
    )
    first_run = F.ceil(
        micros_since_midnight / (clock.bucket // timedelta(microseconds=1))
    )

    snapshot_keys = ("fitur", "responcode", "trx_date")
    increments_df = (
        transactions.filter(is_response() & is_on_days("tanggal", [clock.today]))
        .withColumn("run", first_run)
        .filter(F.col("run") < runs_per_day)
        .withColumn("trx_date", time_bucket("tanggal", clock.bucket_minutes))
        .groupBy(*snapshot_keys, "run")
        .agg(*transaction_aggregates())
        .withColumn(
            "opens_row",
            F.col("run") == F.min("run").over(Window.partitionBy(*snapshot_keys)),
        )
        .groupBy("fitur", classify_outcome(), "run")
        .agg(F.count_if("opens_row").alias("new_rows"), *summary_aggregates())
    )

    cumulative_window = Window.partitionBy("fitur", "is_success").orderBy("run")
    snapshots_df = increments_df.select(
        "fitur",
        "is_success",
        F.sum("new_rows").over(cumulative_window).alias("snapshot_rows"),
        F.sum("total_trx").over(cumulative_window).alias("total_trx"),
        F.sum("total_amount")
        .over(cumulative_window)
        .cast(TOTAL_AMOUNT)
        .alias("total_amount"),
        F.sequence(
            "run", F.lead("run", default=runs_per_day).over(cumulative_window) - 1
        ).alias("unchanged_runs"),
    )
    cutoff = bucket_start("run", clock.bucket_minutes, clock.midnight)
    return (
        snapshots_df.withColumn("run", F.explode("unchanged_runs"))
        .select(cutoff.alias("cutoff"), "*")
        .drop("run", "unchanged_runs")
    )
