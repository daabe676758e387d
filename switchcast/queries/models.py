"""Queries that fit, decompose and evaluate forecast models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.clock import RunClock, date_range
from switchcast.forecasting import evaluation
from switchcast.forecasting.model import is_fitted
from switchcast.forecasting.trend import TrendModel
from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import timestamp_ntz_literal
from switchcast.operators import actuals
from switchcast.operators.series import SERIES, build_metric_series, build_volume_series
from switchcast.plans import model_store
from switchcast.queries.defaults import AS_OF, LOG_START, TEST_DAYS
from switchcast.sources.workspace import Workspace


def _load_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_volume_series(Workspace(spark, data_dir).read("summary_daily"))


def forecast_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and persist a seasonal model per series and metric, and return the model table."""
    workspace = Workspace(spark, data_dir, output_dir)
    model_table = model_store.get_model_table(workspace)
    model_store.fit_models(workspace.read("summary_daily"), model_table)
    return model_table.read()


def forecast_predict(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the ``as_of`` day from the stored models, fitting them first if none exist."""
    workspace = Workspace(spark, data_dir, output_dir)
    model_table = model_store.get_model_table(workspace)
    if not model_table.writes():
        model_store.fit_models(workspace.read("summary_daily"), model_table)
    return model_store.predict_from_models(model_table, RunClock(as_of))


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per series and metric to show growth or decline."""
    responses_df = (
        Workspace(spark, data_dir).read("summary_daily").filter(is_response())
    )
    trends_df = TrendModel().fit(
        build_metric_series(responses_df, SERIES, by_time=True), [*SERIES, "metric"]
    )
    return trends_df.filter(is_fitted()).drop("status", "last_ds")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' volume into trend, seasonal and residual components."""
    return evaluation.decompose(_load_volume_series(spark, data_dir), SERIES)


def forecast_backtest(
    spark: SparkSession, data_dir: str, test_days: Sequence[date] = TEST_DAYS
) -> DataFrame:
    """Backtest the seasonal model against a mean baseline on held-out days."""
    return evaluation.backtest(_load_volume_series(spark, data_dir), SERIES, test_days)


def forecast_model_selection(
    spark: SparkSession, data_dir: str, first_test_day: date = TEST_DAYS[0]
) -> DataFrame:
    """Select the mean, linear trend or seasonal model for each series by holdout error."""
    return evaluation.select_models(
        _load_volume_series(spark, data_dir), SERIES, first_test_day
    )


def forecast_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag today's half-hour buckets whose volume falls outside the prediction interval."""
    clock = RunClock(as_of)
    today_df = Workspace(spark, data_dir).read("atm_transaction", [clock.today])
    return evaluation.detect_interval_outliers(
        _load_volume_series(spark, data_dir), today_df, clock
    )


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    first_day: date = LOG_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the stored forecasts from ``first_day`` up to the cutoff with their actuals."""
    workspace = Workspace(spark, data_dir, output_dir)
    clock = RunClock(as_of)
    days = date_range(first_day, clock.today)
    stored_df = workspace.read("forecast_store", days)
    forecasts_df = stored_df.filter(
        F.col("trx_date") < timestamp_ntz_literal(clock.cutoff)
    )
    actuals_df = actuals.window_actuals(
        forecasts_df, workspace.read("atm_transaction", days)
    )
    return actuals.join_forecasts_to_actuals(forecasts_df, actuals_df)


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    first_day: date = LOG_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the accuracy of the stored forecasts per series and metric."""
    return actuals.compute_accuracy_metrics(
        forecast_vs_actual(spark, data_dir, as_of, first_day, output_dir)
    )
