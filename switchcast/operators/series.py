"""Time series in long format: key columns, a timestamp ``ds`` and a value ``y``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import (
    SLOTS_PER_DAY,
    bucket_number,
    bucket_start,
    time_bucket,
)
from switchcast.operators.partitions import repartition_by_row_count

METRICS = ("total_trx", "total_amount")
SERIES = ("fitur", "is_success")


def unpivot_metrics(values: dict[str, Column]) -> Column:
    """Return a generator expression with one row of ``metric`` and ``y`` (a double) per value."""
    pairs = [
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("y"))
        for name, value in values.items()
    ]
    return F.inline(F.array(pairs))


def aggregate_metrics(
    summary: DataFrame,
    keys: Sequence[str],
    count: int | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Sum each metric per ``keys`` and stored timestamp ``ds``, partitioned by series.

    ``count`` is the summary's approximate row count and is computed if omitted. ``by_time`` also
    partitions by timestamp, for steps that do not need a whole series in one partition.
    """
    valid_df = summary.dropna(subset=["trx_date", *keys])
    partition_keys = [*keys, "trx_date"] if by_time else keys
    return (
        repartition_by_row_count(
            valid_df, partition_keys, summary.count() if count is None else count
        )
        .groupBy(*keys, F.col("trx_date").alias("ds"))
        .agg(*[F.sum(metric).alias(metric) for metric in METRICS])
    )


def as_points(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`aggregate_metrics` to one series per ``keys`` and ``metric``."""
    points_df = totals_df.select(
        *keys, "ds", unpivot_metrics({name: F.col(name) for name in METRICS})
    )
    return points_df.dropna(subset="y").select(*keys, "metric", "ds", "y")


def build_metric_series(
    summary: DataFrame,
    keys: Sequence[str],
    count: int | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Build one series per ``keys`` and ``metric``, summed by timestamp. Gaps are not filled."""
    return as_points(aggregate_metrics(summary, keys, count, by_time), keys)


def _filter_valid_responses(summary: DataFrame) -> DataFrame:
    return summary.filter(is_response()).dropna(
        subset=["trx_date", *SERIES, "total_trx"]
    )


def build_volume_series(summary: DataFrame, by_time: bool = False) -> DataFrame:
    """Build one series per feature and outcome, with the response count at each stored timestamp."""
    partition_keys = [*SERIES, "trx_date"] if by_time else SERIES
    responses_df = repartition_by_row_count(
        _filter_valid_responses(summary), partition_keys, summary.count()
    )
    grouped = responses_df.groupBy(*SERIES, F.col("trx_date").alias("ds"))
    return grouped.agg(F.sum("total_trx").alias("y"))


def fill_gaps(summary: DataFrame) -> DataFrame:
    """Resample each series' volume to every half hour between its first and last observation.

    A missing half hour is 0 if its day was loaded for any series, and null otherwise.
    """
    responses_df = _filter_valid_responses(summary)
    next_bucket = F.lead("number").over(Window.partitionBy(*SERIES).orderBy("number"))
    observed_df = (
        responses_df.groupBy(*SERIES, time_bucket("trx_date").alias("start"))
        .agg(F.sum("total_trx").alias("total"))
        .withColumn("number", bucket_number("start"))
        .withColumn("until", F.coalesce(next_bucket - 1, "number"))
    )

    # Explode gaps one day at a time, so a clock reset to a past century cannot create a huge array.
    day_start = F.col("day") * SLOTS_PER_DAY
    days = F.sequence(
        *[F.floor(F.col(bound) / SLOTS_PER_DAY) for bound in ("number", "until")]
    )
    buckets = F.sequence(
        F.greatest("number", day_start),
        F.least("until", day_start + (SLOTS_PER_DAY - 1)),
    )

    # Safe to broadcast: at most one narrow row per calendar day, regardless of the summary's size.
    loaded_days_df = responses_df.select(
        F.floor(bucket_number("trx_date") / SLOTS_PER_DAY).alias("day"),
        F.lit(0).alias("quiet"),
    ).distinct()

    is_observed = F.col("bucket") == F.col("number")
    return (
        observed_df.withColumn("day", F.explode(days))
        .join(F.broadcast(loaded_days_df), "day", "left")
        .withColumn("bucket", F.explode(buckets))
        .select(
            *SERIES,
            bucket_start("bucket").alias("ds"),
            F.when(is_observed, F.col("total")).otherwise(F.col("quiet")).alias("y"),
            is_observed.alias("observed"),
        )
    )
