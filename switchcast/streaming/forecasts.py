"""Streaming forecasts, refitted as data arrives, using the latest arrival as the current time.

Models are trained on closed buckets only. A micro-batch triggers a refit only if it advances the
cutoff or changes a closed bucket.

If the target has a ``batch_id`` column, rows are tagged with the batch that refreshed them. This
distinguishes current forecasts from stale ones left by an earlier refresh.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from switchcast import schemas
from switchcast.clock import RunClock
from switchcast.forecasting.by_config import FORECAST_KEYS, forecast_configs
from switchcast.forecasting.model import Model, predict_day
from switchcast.forecasting.trend import (
    DAILY_SUMS_SCHEMA,
    TrendModel,
    compute_daily_sums,
    fit_trends_from_sums,
)
from switchcast.functions.numbers import positive_or_null
from switchcast.functions.outcomes import arrived_in_time, is_response, classify_outcome
from switchcast.functions.text import truncate_text
from switchcast.functions.timegrid import timestamp_ntz_literal, time_bucket
from switchcast.operators.history import StoredSummaries
from switchcast.operators.rollup import transaction_aggregates
from switchcast.operators.series import SERIES
from switchcast.plans.run_log import RunLog
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.table import Source, Table
from switchcast.streaming.feed import for_each_batch
from switchcast.streaming.running_totals import RunningTotals

CONFIG_FORECASTS = schemas.extend_schema(schemas.FORECAST, batch_id=schemas.LONG)
TREND_FORECASTS = schemas.columns(
    trx_date=schemas.TIME,
    fitur=schemas.TEXT,
    is_success=schemas.TEXT,
    total_trx=schemas.DOUBLE,
    batch_id=schemas.LONG,
)


def keep_config_forecasts(
    stream: DataFrame,
    configs: Source,
    summary_daily: Source,
    model: Model,
    target: Table,
    state_dir: str,
) -> DataStreamWriter:
    """Maintain forecasts for the active configs that have no template.

    Days missing from the long-term summary are filled from the stream. Each refresh re-reads both
    sources and logs its failures under ``state_dir``.
    """

    def compute_forecasts(totals: RunningTotals, clock: RunClock) -> DataFrame:
        summaries = StoredSummaries({"summary_daily": summary_daily})
        summaries["stream"] = totals.table.read().withColumns(
            {"fitur": truncate_text("fitur"), "responcode": F.lit(None).cast("string")}
        )
        forecasts = forecast_configs(configs.read(), summaries, clock, model)
        run_log = RunLog(stream.sparkSession, state_dir, clock.cutoff)
        run_log.record_failures("forecast", forecasts.failures)
        return forecasts.rows

    return _build_forecast_writer(stream, compute_forecasts, target, state_dir)


def keep_trend_forecasts(
    stream: DataFrame, target: Table, state_dir: str
) -> DataStreamWriter:
    """Maintain a linear trend forecast of volume for each feature and outcome in the stream.

    Regression sums are stored per series and day, so a refresh reads only the days that changed.
    """
    model = TrendModel()
    sums_table = ParquetTable(
        stream.sparkSession, f"{state_dir}/sums", DAILY_SUMS_SCHEMA, "first_ds"
    )

    def compute_forecasts(totals: RunningTotals, clock: RunClock) -> DataFrame:
        open_day = date.fromisoformat(sums_table.marks().get("open_day", str(date.min)))
        affected_days = {
            *totals.progress().changed_days,
            *totals.table.written_days(open_day),
        }
        days = [day for day in affected_days if day <= clock.today]
        closed_df = totals.table.read(days).filter(
            F.col("trx_date") < timestamp_ntz_literal(clock.cutoff)
        )
        marks = {"open_day": str(clock.today)}
        sums_table.replace_days(
            compute_daily_sums(closed_df.dropna(subset="fitur")), days, marks
        )
        predictions_df = predict_day(
            model, fit_trends_from_sums(sums_table.read()), clock
        )
        volume = positive_or_null(F.col("yhat"), model.zero).alias("total_trx")
        return predictions_df.select(
            F.col("ds").alias("trx_date"), *SERIES, volume
        ).dropna()

    return _build_forecast_writer(stream, compute_forecasts, target, state_dir)


def read_latest_refresh(target: Table, state_dir: str) -> DataFrame:
    """Return the rows of ``target`` written by the latest refresh."""
    df = target.read()
    batch_id = _build_series_totals(df, state_dir).progress().closing_batch
    return df.filter(F.col("batch_id") == batch_id).drop("batch_id")


def _build_series_totals(df: DataFrame, state_dir: str) -> RunningTotals:
    table = ParquetTable(df.sparkSession, f"{state_dir}/totals", schemas.SERIES_TOTALS)
    return RunningTotals(table, state_dir)


def _build_forecast_writer(
    stream: DataFrame,
    forecast_fn: Callable[[RunningTotals, RunClock], DataFrame],
    target: Table,
    state_dir: str,
) -> DataStreamWriter:
    totals = _build_series_totals(stream, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            batch_df.filter(is_response() & arrived_in_time())
            .groupBy(
                time_bucket("tanggal").alias("trx_date"),
                "fitur",
                "isocode",
                classify_outcome(),
            )
            .agg(*transaction_aggregates())
        )
        progress = totals.add(
            batch_totals_df, batch_id, totals.latest_arrivals(batch_df)
        )
        if progress.closing_batch == batch_id:
            forecasts_df = forecast_fn(totals, RunClock(progress.arrivals[-1]))
            target.upsert(
                forecasts_df.withColumn("batch_id", F.lit(batch_id)), FORECAST_KEYS
            )

    return for_each_batch(stream, process_batch, state_dir)
