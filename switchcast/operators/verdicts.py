"""Alert evaluation: compare actual counts with forecasts for today's closed half-hour buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.functions.numbers import positive_or_null
from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import time_grid
from switchcast.operators.configs import is_active
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.operators.series import SERIES
from switchcast.operators.settings import get_latest_settings
from switchcast.schemas import DOUBLE, LONG, TEXT, TIME, columns

VERDICTS = columns(
    trx_date=TIME,
    fitur=TEXT,
    is_success=TEXT,
    actual_trx=LONG,
    forecast_trx=DOUBLE,
    alert_ratio=DOUBLE,
    verdict=TEXT,
)


def is_alert() -> Column:
    return F.col("verdict").isin("high", "low")


def evaluate_alerts(
    configs: DataFrame,
    snapshot: DataFrame,
    forecasts: DataFrame,
    settings: DataFrame,
    clock: RunClock,
    default_ratio: float,
    min_volume: float,
) -> DataFrame:
    """Classify each closed bucket of every feature and outcome that has an active config.

    A count is ``high`` or ``low`` if it differs from its forecast by a factor greater than the
    feature's ``alert_ratio`` setting, which must be a plain decimal number above 1. If both count
    and forecast are below ``min_volume``, the ratio is mostly noise and the verdict is ``quiet``.
    """
    keys = ["trx_date", *SERIES]
    raw_ratio = F.col("key_value")
    parsed_ratio = F.when(
        raw_ratio.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), raw_ratio
    ).try_cast("double")
    alert_ratios = get_latest_settings(
        settings.filter(F.col("key_name") == "alert_ratio")
    ).select(
        F.col("key_group").alias("fitur"),
        F.when(parsed_ratio > 1, parsed_ratio).alias("alert_ratio"),
    )
    closed_buckets = time_grid(
        clock.midnight, clock.cutoff - clock.bucket, clock.bucket_minutes
    )
    monitored_df = (
        configs.filter(is_active() & is_response())
        .select(*SERIES)
        .dropna()
        .distinct()
        .join(alert_ratios, "fitur", "left")
        .fillna({"alert_ratio": float(default_ratio)})
        .withColumn("trx_date", F.explode(closed_buckets))
    )
    actual_df = snapshot.filter(is_response()).select(
        *keys, F.col("total_trx").alias("actual_trx")
    )
    forecast_df = forecasts.filter(is_response()).select(
        *keys, positive_or_null(F.col("total_trx")).alias("forecast_trx")
    )
    combined_df = monitored_df.unionByName(actual_df, allowMissingColumns=True)
    combined_df = combined_df.unionByName(forecast_df, allowMissingColumns=True)
    num_buckets = (clock.cutoff - clock.midnight) // clock.bucket
    estimated_rows = (
        configs.count() * num_buckets + actual_df.count() + forecast_df.count()
    )

    actual = F.col("actual_trx")
    forecast = F.col("forecast_trx")
    ratio = F.col("alert_ratio")
    verdict = (
        F.when(forecast.isNull(), "no_forecast")
        .when((actual < min_volume) & (forecast < min_volume), "quiet")
        .when(actual > ratio * forecast, "high")
        .when(forecast > ratio * actual, "low")
        .otherwise("normal")
    )
    return (
        repartition_by_row_count(combined_df, keys, estimated_rows)
        .groupBy(keys)
        .agg(
            F.coalesce(F.sum(actual), F.lit(0)).alias("actual_trx"),
            F.max(forecast).alias("forecast_trx"),
            F.max(ratio).alias("alert_ratio"),
        )
        .dropna(subset="alert_ratio")
        .withColumn("verdict", verdict)
    )
