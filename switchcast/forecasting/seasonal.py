"""An additive model per series: a piecewise-linear trend plus daily, weekly and yearly seasonality.

Points are pre-aggregated to one cell per series and timestamp, so a series grows with its time span
rather than its row count. The cells are split into shards of bounded size, each shard is reduced to
a small Gram matrix, and the fit is solved from those. This takes one shuffle by series and persists
nothing. Fitted models are evaluated with native column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from switchcast.forecasting import kernels
from switchcast.forecasting.kernels import (
    CHANGEPOINTS,
    KNOTS,
    SEASONS,
    SLOT_MARGIN,
    TREND_WIDTH,
)
from switchcast.forecasting.model import fit_status, is_fitted, filter_valid_points
from switchcast.functions.timegrid import (
    EPOCH,
    days_between,
    timestamp_ntz_literal,
    micros_between,
)
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.schemas import DOUBLE, columns, extend_schema

TERMS = ("trend", *(season.name for season in SEASONS))

_FIT_SCHEMA = columns(weights=ArrayType(DOUBLE), error=DOUBLE)


@dataclass(frozen=True)
class SeasonalModel:
    """Fits ``coefficients`` and reports the training ``rmse``, both in the units of ``y``.

    The coefficients are the trend's value at each of ``KNOTS``, followed by the seasonal weights.
    """

    shard_points: int = 50_000
    zero = 0.0

    def fit(
        self,
        points: DataFrame,
        keys: Sequence[str],
        min_points: int = 1,
        count: int | None = None,
    ) -> DataFrame:
        shards_df = _build_shards(
            filter_valid_points(points, keys, count), keys, self.shard_points, count
        )
        span = F.when(is_fitted(), days_between("first_ds", "last_ds")).otherwise(1.0)
        sorted_df = (
            shards_df.filter(F.col("n_points") >= min_points)
            .sortWithinPartitions(*keys, "shard")
            .withColumns(
                {"first_day": _days_since_epoch("first_ds"), "span_days": span}
            )
        )
        series_cols = [
            *keys,
            "status",
            "n_points",
            "first_ds",
            "last_ds",
            "centre",
            "scale",
        ]
        fitted_df = sorted_df.select(*series_cols, *kernels.SHARD_COLUMNS).mapInArrow(
            kernels.fit_series,
            extend_schema(sorted_df.select(series_cols).schema, fit=_FIT_SCHEMA),
        )

        def denormalize(weight: Column, index: Column) -> Column:
            level = F.when(index < TREND_WIDTH, F.col("centre")).otherwise(0.0)
            return weight * F.col("scale") + level

        parameters = {
            "coefficients": F.when(
                is_fitted(), F.transform("fit.weights", denormalize)
            ),
            "rmse": F.when(is_fitted(), F.col("fit.error") * F.col("scale")),
        }
        return fitted_df.withColumns(parameters).drop("centre", "scale", "fit")

    def components(self, df: DataFrame) -> DataFrame:
        """Add a column for each of :data:`TERMS` to rows with a model and a timestamp ``ds``."""
        progress = micros_between("first_ds", "ds") / micros_between(
            "first_ds", "last_ds"
        )
        return (
            df.withColumns({"day": _days_since_epoch("ds"), "progress": progress})
            .withColumns({"trend": _trend_term(), **_seasonal_terms()})
            .drop("day", "progress")
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        return (
            self.components(df)
            .withColumn("yhat", F.expr(" + ".join(TERMS)))
            .drop(*TERMS)
        )

    def with_interval(
        self, predictions_df: DataFrame, coverage: float = 0.8
    ) -> DataFrame:
        """Add ``yhat_lower`` and ``yhat_upper`` to the result of :meth:`evaluate`.

        The prediction interval covers residual noise and trend uncertainty, assuming the slope
        keeps changing at its historical rate and magnitude. Changes of mean size ``b`` that occur
        ``n`` times per history length give a variance of ``2 b^2 n h^3 / 3`` ``h`` lengths ahead.
        """
        n_changes = len(CHANGEPOINTS)
        change_sql = f"abs({_slope_sql('piece')} - {_slope_sql('piece - 1')})"
        total_change = F.expr(
            f"aggregate(sequence(1, {n_changes}), 0D, (total, piece) -> total + {change_sql})"
        )
        horizon = micros_between("last_ds", "ds") / micros_between(
            "first_ds", "last_ds"
        )
        trend_var = (
            2
            * (total_change / n_changes) ** 2
            * n_changes
            * F.greatest(horizon, F.lit(0)) ** 3
            / 3
        )
        margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
            F.col("rmse") ** 2 + trend_var
        )
        bounds = {
            "yhat_lower": F.expr("yhat - margin"),
            "yhat_upper": F.expr("yhat + margin"),
        }
        return (
            predictions_df.withColumn("margin", margin)
            .withColumns(bounds)
            .drop("margin")
        )


def _build_shards(
    points: DataFrame, keys: Sequence[str], shard_points: int, count: int | None
) -> DataFrame:
    """Return one row per shard, with its ``cells`` and series-level statistics.

    Centring makes the fit of a constant series exact; scaling matches the values to the priors.
    """
    series_window = Window.partitionBy(*keys)
    low = F.min("low")
    high = F.max("high")
    cells_df = points.groupBy(*keys, "ds").agg(
        F.count("*").alias("count"),
        F.when(F.min("y") == F.max("y"), F.min("y"))
        .otherwise(F.avg("y"))
        .alias("mean"),
        F.var_pop("y").alias("variance"),
        F.min("y").alias("low"),
        F.max("y").alias("high"),
    )
    cells_df = (
        cells_df if count is None else repartition_by_row_count(cells_df, keys, count)
    )
    shard_id = F.floor(
        (F.row_number().over(series_window.orderBy("ds")) - 1) / shard_points
    )
    shards_df = (
        cells_df.withColumn("shard", shard_id)
        .groupBy(*keys, "shard")
        .agg(
            F.collect_list(
                F.struct(_days_since_epoch("ds"), "count", "mean", "variance")
            ).alias("cells"),
            F.sum("count").alias("n_points"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            low.alias("low"),
            high.alias("high"),
        )
    )
    low = low.over(series_window)
    high = high.over(series_window)
    max_abs = F.greatest(F.abs(low), F.abs(high))
    return shards_df.select(
        *keys,
        "shard",
        "cells",
        (F.col("shard") == F.max("shard").over(series_window)).alias("is_last"),
        F.sum("n_points").over(series_window).alias("n_points"),
        F.min("first_ds").over(series_window).alias("first_ds"),
        F.max("last_ds").over(series_window).alias("last_ds"),
        (low / 2 + high / 2).alias("centre"),
        F.when(max_abs > 0, max_abs).otherwise(1.0).alias("scale"),
    ).withColumn("status", fit_status(F.col("first_ds"), F.col("last_ds")))


def _days_since_epoch(time_col: str) -> Column:
    return days_between(timestamp_ntz_literal(EPOCH), time_col)


def _knot_sql(index: str) -> str:
    return f"array({', '.join(f'{knot}D' for knot in KNOTS.tolist())})[{index}]"


def _slope_sql(segment: str) -> str:
    """Build SQL for the trend's slope between knot ``segment`` and the next knot."""
    rise = f"coefficients[{segment} + 1] - coefficients[{segment}]"
    return f"({rise}) / ({_knot_sql(f'{segment} + 1')} - {_knot_sql(segment)})"


def _trend_term() -> Column:
    """Interpolate linearly between the knots around ``progress``, extrapolating at either end."""
    segment = f"int(least(greatest(progress / {KNOTS[1]}D, 0), {len(CHANGEPOINTS)}))"
    return F.expr(
        f"coefficients[{segment}] + (progress - {_knot_sql(segment)}) * {_slope_sql(segment)}"
    )


def _seasonal_terms() -> dict[str, Column]:
    """Return each seasonal component at ``day``, or 0 if the model has no weights for it.

    The sums are unrolled because higher-order functions do not support code generation.
    """
    terms, offset = {}, TREND_WIDTH
    for season in SEASONS:
        fourier_terms = [
            f"{trig_fn}({2 * math.pi * harmonic / season.period_days}D * day)"
            for harmonic in range(1, season.harmonics + 1)
            for trig_fn in ("cos", "sin")
        ]
        sum_sql = " + ".join(
            f"coefficients[{i}] * {term}"
            for i, term in enumerate(fourier_terms, offset)
        )
        if season.slots:
            slot = f"floor(day * {season.slots / season.period_days}D + {SLOT_MARGIN}D)"
            sum_sql += f" + coefficients[{offset + len(fourier_terms)} + int(pmod({slot}, {season.slots}))]"
        terms[season.name] = F.expr(f"IF(size(coefficients) > {offset}, {sum_sql}, 0D)")
        offset += len(fourier_terms) + season.slots
    return terms
