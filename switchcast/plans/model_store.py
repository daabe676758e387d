"""Persist fitted seasonal models so forecasts can be refreshed without rereading the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from switchcast.clock import RunClock
from switchcast.forecasting.model import predict_day
from switchcast.forecasting.seasonal import SeasonalModel
from switchcast.functions.outcomes import is_response
from switchcast.operators.series import SERIES, build_metric_series
from switchcast.schemas import DOUBLE, LONG, TEXT, TIME, columns
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.table import Source, Table
from switchcast.sources.workspace import Workspace

MODEL_KEYS = (*SERIES, "metric")
MODELS = columns(
    fitur=TEXT,
    is_success=TEXT,
    metric=TEXT,
    status=TEXT,
    n_points=LONG,
    first_ds=TIME,
    last_ds=TIME,
    coefficients=ArrayType(DOUBLE),
    rmse=DOUBLE,
)


def get_model_table(workspace: Workspace) -> ParquetTable:
    return workspace.table("forecast_models", MODELS, time_column=None)


def fit_models(summary: DataFrame, model_table: Table) -> int:
    """Fit one model per feature, outcome and metric of the responses, and overwrite the table."""
    training_points = build_metric_series(summary.filter(is_response()), SERIES)
    return model_table.replace(SeasonalModel().fit(training_points, MODEL_KEYS))


def predict_from_models(model_table: Source, clock: RunClock) -> DataFrame:
    """Predict ``yhat`` on the run's time grid for every stored model, keeping negative values."""
    return predict_day(SeasonalModel(), model_table.read(), clock).select(
        *MODEL_KEYS, "ds", "yhat"
    )
