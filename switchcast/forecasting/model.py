"""The forecasting model interface, with shared helpers for fitting and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.functions.numbers import finite_or_null
from switchcast.functions.timegrid import time_grid
from switchcast.operators.partitions import repartition_by_row_count


class Model(Protocol):
    """A model family. Each fitted model is a DataFrame row, so it can be stored and joined."""

    # Tolerance: predictions up to this value are treated as zero.
    zero: float

    def fit(
        self,
        points: DataFrame,
        keys: Sequence[str],
        min_points: int = 1,
        count: int | None = None,
    ) -> DataFrame:
        """Fit each series with at least ``min_points`` points, returning one row per series.

        Points have non-null ``keys``, ``ds`` and ``y``. Each output row holds the columns of
        :func:`summarise_series` and the model parameters. If the points have not been repartitioned
        yet, pass their approximate row count as ``count``.
        """

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Add ``yhat`` to rows that hold a fitted model and a timestamp ``ds``."""


def filter_valid_points(
    points: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Keep points with a timestamp and a finite value, casting the value to double.

    If ``count`` is given, repartition by both series and timestamp to avoid skew, since a single
    series may hold all the points.
    """
    value = finite_or_null(F.col("y").cast("double"))
    valid_df = points.select(*keys, "ds", value.alias("y")).dropna(subset=["ds", "y"])
    return (
        valid_df
        if count is None
        else repartition_by_row_count(valid_df, [*keys, "ds"], count)
    )


def summarise_series(
    points: DataFrame, keys: Sequence[str], min_points: int, *aggregates: Column
) -> DataFrame:
    """Return each series' fit status, point count, time range and any extra ``aggregates``."""
    summary_df = points.groupBy(*keys).agg(
        fit_status(F.min("ds"), F.max("ds")).alias("status"),
        F.count("*").alias("n_points"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        *aggregates,
    )
    return summary_df.filter(F.col("n_points") >= min_points)


def fit_status(first_ds: Column, last_ds: Column) -> Column:
    """Return ``ok`` if the series has at least two distinct timestamps, otherwise ``too_short``."""
    return F.when(first_ds < last_ds, "ok").otherwise("too_short")


def is_fitted() -> Column:
    return F.col("status") == "ok"


def predict_day(
    model: Model, fitted_df: DataFrame, clock: RunClock, last: datetime | None = None
) -> DataFrame:
    """Predict each series for every bucket from midnight through ``last`` (default: horizon)."""
    grid = time_grid(clock.midnight, last or clock.horizon, clock.bucket_minutes)
    return model.evaluate(
        fitted_df.filter(is_fitted()).withColumn("ds", F.explode(grid))
    )
