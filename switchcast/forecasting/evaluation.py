"""Model evaluation: decomposition, backtesting, model selection and outlier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.forecasting.model import Model, is_fitted, predict_day
from switchcast.forecasting.seasonal import TERMS, SeasonalModel
from switchcast.forecasting.trend import MeanModel, TrendModel
from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import is_on_days
from switchcast.operators.actuals import bucket_actuals
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.operators.series import SERIES
from switchcast.sources.scratch import materialize_with_metrics

# Series with fewer training points are not scored or given a prediction interval.
MIN_TRAINING_POINTS = 200


def _repartition_by_series(
    points: DataFrame, keys: Sequence[str], num_folds: int = 1
) -> DataFrame:
    """Materialize the points and repartition by series, sizing tasks for ``num_folds`` fits."""
    points, metrics = materialize_with_metrics(points, count=F.count("*"))
    return repartition_by_row_count(points, keys, metrics["count"] * num_folds)


def _join_models(
    points: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join points to their fitted models with a sort-merge join.

    Spark estimates an aggregate to be as large as its input, so without the hint it would broadcast
    the points.
    """
    return points.join(models_df.hint("merge"), list(keys))


def decompose(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each point's ``y`` into additive trend, seasonal and residual components."""
    points = _repartition_by_series(points, keys)
    model = SeasonalModel()
    fitted_df = model.fit(points, keys).filter(is_fitted())
    residual = F.col("y") - F.expr(" + ".join(TERMS))
    components_df = model.components(_join_models(points, fitted_df, keys))
    return components_df.select(*keys, "ds", "y", *TERMS, residual.alias("residual"))


def compute_holdout_errors(
    points: DataFrame,
    keys: Sequence[str],
    is_test: Column,
    models: Mapping[str, Model],
    min_points: int = MIN_TRAINING_POINTS,
) -> DataFrame:
    """Return ``n_train``, ``n_test`` and each model's mean absolute test error per series.

    Models are trained on the points where ``is_test`` is false. Negative predictions are clipped
    to 0.
    """
    train_df = points.filter(~is_test)
    scored_df = points.filter(is_test)
    for name, model in models.items():
        fitted_df = model.fit(train_df, keys, min_points).filter(is_fitted())
        abs_error = F.abs(F.col("y") - F.greatest("yhat", F.lit(0.0)))
        passthrough_cols = scored_df.drop("n_train").columns
        scored_df = model.evaluate(_join_models(scored_df, fitted_df, keys)).select(
            *passthrough_cols, F.col("n_points").alias("n_train"), abs_error.alias(name)
        )
    return scored_df.groupBy(*keys, "n_train").agg(
        F.count("*").alias("n_test"), *[F.avg(name).alias(name) for name in models]
    )


def backtest(
    points: DataFrame, keys: Sequence[str], test_days: Sequence[date]
) -> DataFrame:
    """Backtest the seasonal model against the mean baseline, training on all earlier days.

    The test day is added as a key column, so all folds are fitted in parallel.
    """
    day = F.to_date("ds")
    folds_df = (
        _repartition_by_series(points, keys, len(set(test_days)))
        .withColumn("test_day", F.explode(F.lit(sorted(set(test_days)))))
        .filter(day <= F.col("test_day"))
    )
    models = {"mae": SeasonalModel(), "baseline_mae": MeanModel()}
    return compute_holdout_errors(
        folds_df, [*keys, "test_day"], day == F.col("test_day"), models
    )


def select_models(
    points: DataFrame, keys: Sequence[str], first_test_day: date
) -> DataFrame:
    """Select the model with the lowest test error per series. Ties go to the simpler model."""
    candidates = {
        "mean": MeanModel(),
        "trend": TrendModel(),
        "seasonal": SeasonalModel(),
    }
    models = {f"{name}_mae": model for name, model in candidates.items()}
    is_test = F.to_date("ds") >= first_test_day
    errors_df = compute_holdout_errors(
        _repartition_by_series(points, keys), keys, is_test, models
    )
    best_cases = [
        F.when(F.col(f"{name}_mae") == F.least(*models), name) for name in candidates
    ]
    return errors_df.withColumn("best_model", F.coalesce(*best_cases))


def detect_interval_outliers(
    volumes: DataFrame, transactions: DataFrame, clock: RunClock, coverage: float = 0.8
) -> DataFrame:
    """Flag today's closed buckets that are outside the prediction interval from ``volumes``."""
    model = SeasonalModel()
    fitted_df = model.fit(volumes, SERIES, MIN_TRAINING_POINTS)
    predictions_df = predict_day(
        model, fitted_df, clock, last=clock.cutoff - clock.bucket
    )

    today_df = transactions.filter(is_response() & is_on_days("tanggal", [clock.today]))
    actuals_df = bucket_actuals(today_df, clock.bucket_minutes).select(
        *SERIES, F.col("trx_date").alias("ds"), F.col("total_trx").alias("actual_trx")
    )
    is_within_interval = F.col("actual_trx").between(
        F.col("yhat_lower"), F.col("yhat_upper")
    )
    return (
        model.with_interval(predictions_df, coverage)
        .select(*SERIES, "ds", "yhat", "yhat_lower", "yhat_upper")
        .join(actuals_df, [*SERIES, "ds"], "left")
        .fillna({"actual_trx": 0})
        .select(*SERIES, "ds", "actual_trx", "yhat", "yhat_lower", "yhat_upper")
        .withColumn("is_outlier", ~is_within_interval)
    )
