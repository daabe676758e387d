"""Lightweight linear trend and mean models, fitted in a single aggregation without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from switchcast.forecasting.model import (
    fit_status,
    summarise_series,
    filter_valid_points,
)
from switchcast.functions.numbers import exact
from switchcast.functions.timegrid import (
    EPOCH,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SLOTS_PER_DAY,
    bucket_number,
    days_between,
    timestamp_ntz_literal,
    micros_between,
)
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.operators.series import SERIES
from switchcast.schemas import TEXT, TIME, columns

_SUM_TYPES = dict.fromkeys(("n", "x", "y", "xx", "xy"), DecimalType(38, 0))
DAILY_SUMS_SCHEMA = columns(
    fitur=TEXT, is_success=TEXT, first_ds=TIME, last_ds=TIME, **_SUM_TYPES
)


class TrendModel:
    """A least-squares line: ``intercept`` at the series' first timestamp, and ``slope_per_day``."""

    # A line fitted to integers often hits exactly zero, so allow for floating-point error.
    zero = 1e-6

    def fit(
        self,
        points: DataFrame,
        keys: Sequence[str],
        min_points: int = 1,
        count: int | None = None,
    ) -> DataFrame:
        seconds = micros_between(timestamp_ntz_literal(EPOCH), "ds") / MICROS_PER_SECOND
        slope = F.regr_slope("y", "seconds")
        intercept = F.avg("y") + slope * (F.min("seconds") - F.avg("seconds"))
        is_constant = F.min("y") == F.max("y")
        return summarise_series(
            filter_valid_points(points, keys, count).withColumn("seconds", seconds),
            keys,
            min_points,
            F.when(is_constant, 0.0)
            .otherwise(slope * SECONDS_PER_DAY)
            .alias("slope_per_day"),
            F.when(is_constant, F.min("y")).otherwise(intercept).alias("intercept"),
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        rise = F.col("slope_per_day") * days_between("first_ds", "ds")
        return df.withColumn("yhat", F.col("intercept") + rise)


def compute_daily_sums(totals_df: DataFrame) -> DataFrame:
    """Compute exact sums for regressing ``total_trx`` on the bucket number, per series and day.

    Totals are stored in time order, so without repartitioning every task would hold every series.
    """
    x = exact(bucket_number("trx_date"))
    y = exact(F.col("total_trx"))
    terms = dict(zip(_SUM_TYPES, (F.lit(1), x, y, x * x, x * y)))
    partitioned_df = repartition_by_row_count(totals_df, SERIES, totals_df.count())
    return partitioned_df.groupBy(*SERIES, F.to_date("trx_date").alias("day")).agg(
        F.min("trx_date").alias("first_ds"),
        F.max("trx_date").alias("last_ds"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )


def fit_trends_from_sums(sums_df: DataFrame) -> DataFrame:
    """Fit a :class:`TrendModel` per series from the output of :func:`compute_daily_sums`."""
    n, x, y, xx, xy = map(F.sum, _SUM_TYPES)
    slope = F.try_divide(
        (n * xy - x * y).cast("double"), (n * xx - x * x).cast("double")
    )
    x_offset_sum = (x - n * bucket_number(F.min("first_ds"))).cast("double")
    partitioned_df = repartition_by_row_count(sums_df, SERIES, sums_df.count())
    return partitioned_df.groupBy(*SERIES).agg(
        fit_status(F.min("first_ds"), F.max("last_ds")).alias("status"),
        F.min("first_ds").alias("first_ds"),
        (slope * SLOTS_PER_DAY).alias("slope_per_day"),
        ((y.cast("double") - slope * x_offset_sum) / n.cast("double")).alias(
            "intercept"
        ),
    )


class MeanModel:
    """A baseline model that predicts the series mean at every timestamp."""

    zero = 0.0

    def fit(
        self,
        points: DataFrame,
        keys: Sequence[str],
        min_points: int = 1,
        count: int | None = None,
    ) -> DataFrame:
        mean = F.avg("y").alias("mean")
        return summarise_series(
            filter_valid_points(points, keys, count), keys, min_points, mean
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        return df.withColumn("yhat", F.col("mean"))
