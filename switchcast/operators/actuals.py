"""Compute actuals for the half-hour windows of stored forecasts and measure forecast error."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES
from switchcast.functions.numbers import finite_or_null, positive_or_null
from switchcast.functions.outcomes import classify_outcome
from switchcast.functions.text import truncate_text
from switchcast.functions.timegrid import interval_literal, floor_time, time_bucket
from switchcast.operators.history import TAGS
from switchcast.operators.rollup import summary_aggregates, transaction_aggregates
from switchcast.operators.series import METRICS, SERIES

ACTUAL_KEYS = ("trx_date", *TAGS)

_BUCKET_DURATION = timedelta(minutes=BUCKET_MINUTES)


def _with_summary_tags(transactions: DataFrame) -> DataFrame:
    """Normalize transaction tags to match those used by the summaries and forecasts."""
    return transactions.withColumns(
        {"fitur": truncate_text("fitur"), "is_success": classify_outcome()}
    )


def bucket_actuals(transactions: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Aggregate transactions by time bucket and tags."""
    bucket_start = time_bucket("tanggal", minutes).alias("trx_date")
    grouped = _with_summary_tags(transactions).groupBy(bucket_start, *TAGS)
    return grouped.agg(*transaction_aggregates())


def window_actuals(forecasts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by half hour and tags, including forecast windows not aligned to a bucket."""
    totals = bucket_actuals(transactions)
    off_grid = forecasts.filter(
        F.col("trx_date") != floor_time("trx_date", _BUCKET_DURATION)
    )
    if off_grid.isEmpty():
        return totals
    return totals.unionByName(_off_grid_actuals(off_grid, transactions))


def _off_grid_actuals(forecasts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute totals for windows that span two buckets, as the tail of one plus the head of the next.

    Both parts come from running sums within a bucket, which avoids a range join of transactions to
    forecasts. The sums run within each second and then across seconds, so no single task has to
    hold all transactions of a busy half hour.
    """
    bucket_keys = [*TAGS, "bucket"]
    start_time = F.col("trx_date")
    end_time = F.col("trx_date") + interval_literal(_BUCKET_DURATION)
    boundaries = forecasts.select(
        *ACTUAL_KEYS, F.explode(F.array(start_time, end_time)).alias("tanggal")
    )
    boundaries = boundaries.withColumn(
        "bucket", floor_time("tanggal", _BUCKET_DURATION)
    )
    timestamp_totals = (
        _with_summary_tags(transactions)
        .withColumn("bucket", time_bucket("tanggal"))
        .join(boundaries.select(bucket_keys), bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "tanggal")
        .agg(*transaction_aggregates())
    )

    # Boundaries sort before transactions (null trx_date) with the same timestamp or second.
    bucket_window = Window.partitionBy(bucket_keys)
    boundaries_first = F.col("trx_date").asc_nulls_last()
    per_second_window = Window.partitionBy(*bucket_keys, "second").orderBy(
        "tanggal", boundaries_first
    )
    running_window = bucket_window.orderBy("second", boundaries_first)
    partial_totals, aggregates = {}, []
    for metric in METRICS:
        aggregates += [
            F.sum(metric).alias(metric),
            F.max(f"{metric} ahead").alias(f"{metric} ahead"),
        ]
        head = F.zeroifnull(F.sum(metric).over(running_window)) + F.zeroifnull(
            f"{metric} ahead"
        )
        tail = F.sum(metric).over(bucket_window) - head
        partial_totals[metric] = F.when(F.col("is_start"), tail).otherwise(head)
    return (
        boundaries.unionByName(timestamp_totals, allowMissingColumns=True)
        .withColumn("second", floor_time("tanggal", timedelta(seconds=1)))
        .withColumns(
            {
                f"{metric} ahead": F.sum(metric).over(per_second_window)
                for metric in METRICS
            }
        )
        .groupBy(
            *bucket_keys,
            "second",
            "trx_date",
            (F.col("tanggal") == start_time).alias("is_start"),
        )
        .agg(*aggregates)
        .withColumns(partial_totals)
        .dropna(subset="trx_date")
        .groupBy(*ACTUAL_KEYS)
        .agg(*summary_aggregates())
        .filter(F.col("total_trx") > 0)
    )


def join_forecasts_to_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join forecasts to the output of :func:`window_actuals`, filling missing actuals with 0."""
    predicted = forecasts.select(
        *ACTUAL_KEYS,
        finite_or_null(F.col("total_trx")).alias("forecast_trx"),
        finite_or_null(F.col("total_amount")).alias("forecast_amount"),
    )
    actual_trx = F.coalesce("total_trx", F.lit(0))
    return predicted.join(actuals, list(ACTUAL_KEYS), "left").select(
        "trx_date",
        *SERIES,
        "forecast_trx",
        actual_trx.alias("actual_trx"),
        "forecast_amount",
        F.coalesce("total_amount", F.lit(0)).alias("actual_amount"),
        (actual_trx / positive_or_null(F.col("forecast_trx"))).alias("trx_ratio"),
    )


def compute_accuracy_metrics(comparison: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and WAPE per series and metric.

    Takes the output of :func:`join_forecasts_to_actuals`. Error is forecast minus actual.
    """
    metric_structs = [
        F.struct(
            F.lit(f"total_{suffix}").alias("metric"),
            F.col(f"forecast_{suffix}").alias("forecast"),
            F.col(f"actual_{suffix}").cast("double").alias("actual"),
        )
        for suffix in ("trx", "amount")
    ]
    error = F.col("forecast") - F.col("actual")
    return (
        comparison.select(*SERIES, F.inline(F.array(metric_structs)))
        .dropna(subset="forecast")
        .groupBy(*SERIES, "metric")
        .agg(
            F.count("*").alias("n_points"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("wape"),
        )
    )


def detect_volume_alerts(comparison: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the rows of :func:`join_forecasts_to_actuals` whose count is abnormally high or low.

    Assumes Poisson noise: a count with mean ``m`` has a standard deviation of ``sqrt(m)``.
    """
    expected = positive_or_null(F.col("forecast_trx"))
    actual = F.col("actual_trx")
    direction = F.when(actual > expected, "high").otherwise("low")
    return comparison.filter(
        F.abs(actual - expected) > num_stddevs * F.sqrt(expected)
    ).select(
        "trx_date", *SERIES, "forecast_trx", "actual_trx", direction.alias("direction")
    )
