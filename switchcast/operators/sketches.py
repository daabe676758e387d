"""Approximate percentiles and distinct counts using mergeable sketches.

Each task shuffles one small sketch per group, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.functions.outcomes import (
    arrived_in_time,
    is_system_failure,
    is_response,
    is_successful,
)
from switchcast.functions.timegrid import MICROS_PER_SECOND, micros_between, time_bucket
from switchcast.schemas import AMOUNT, TIME

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The KLL sketch is exact up to this many values; beyond that, its rank error is under 0.1%.
_KLL_SIZE = 4096
# The theta sketch is exact up to 2^14 distinct values; beyond that, its standard error is 0.8%.
_THETA_LG_NOM_ENTRIES = 14


def _percentile_aggregates(
    long_col: Column, to_unit: Callable[[Column], Column]
) -> list[Column]:
    """Build percentile aggregates that return actual input values.

    ``percentile_approx`` is avoided because it rounds the values to doubles.
    """
    sketch = F.kll_sketch_agg_bigint(long_col, _KLL_SIZE)
    return [
        to_unit(F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile))).alias(name)
        for name, quantile in PERCENTILES.items()
    ]


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles of successful responses per day and feature."""
    cents = (F.col("amount") * 100).cast("long")
    return (
        transactions.filter(is_response() & is_successful())
        .dropna(subset=["tanggal", "amount"])
        .groupBy(F.to_date("tanggal").alias("trx_day"), "fitur")
        .agg(
            F.count("*").alias("n"),
            *_percentile_aggregates(
                cents, lambda value: (value.cast("decimal(19,0)") / 100).cast(AMOUNT)
            ),
        )
    )


def estimate_arrival_lag(transactions: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from event time to arrival, in seconds, per arrival hour."""
    lag_micros = micros_between("tanggal", "received_at")
    return (
        transactions.filter(F.col("tanggal").isNotNull())
        .groupBy(time_bucket("received_at", 60).alias("received_hour"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(~arrived_in_time()).alias("over_a_day"),
            *_percentile_aggregates(
                lag_micros, lambda micros: micros / MICROS_PER_SECOND
            ),
        )
    )


def estimate_affected_terminals(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active terminals and those with system failures, per half hour and day.

    Sketches are built once, per half hour. Daily counts come from the union of those sketches.
    """
    terminal_cols = {
        "active_terminals": F.col("terminal_id"),
        "failing_terminals": F.when(is_system_failure(), F.col("terminal_id")),
    }
    half_hour_sketches = (
        transactions.filter(is_response())
        .groupBy(time_bucket("tanggal").alias("half_hour"))
        .agg(
            F.count("*").alias("total_trx"),
            *[
                F.theta_sketch_agg(ids, _THETA_LG_NOM_ENTRIES).alias(name)
                for name, ids in terminal_cols.items()
            ],
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES)).alias(
            name
        )
        for name in terminal_cols
    ]
    return (
        half_hour_sketches.withColumn("day", F.to_date("half_hour").cast(TIME))
        .unpivot(
            ["total_trx", *terminal_cols], ["half_hour", "day"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(F.sum("total_trx").alias("total_trx"), *estimates)
    )
