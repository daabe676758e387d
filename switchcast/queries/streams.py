"""Entry points for the streaming jobs. Each runs until all available input is processed.

By default the source is the stored transaction log, replayed in arrival order. If ``inbox`` is set,
the source is the Parquet files added to it since the last run with the same ``output_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from switchcast import schemas
from switchcast.forecasting.seasonal import SeasonalModel
from switchcast.queries.defaults import LOG_START
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.workspace import Workspace
from switchcast.streaming import alerts, forecasts, rollups
from switchcast.streaming.feed import run_available_now, replay


def _run_stream_job(
    workspace: Workspace, inbox: str | None, job_fn: Callable, target: ParquetTable
) -> str:
    """Run a ``keep_*`` streaming job over all available input and return its state directory."""
    state_dir = f"{target.path}_state"
    job = partial(job_fn, target=target, state_dir=state_dir)
    if inbox:
        run_available_now(workspace.spark, inbox, job)
    else:
        replay(workspace.read("atm_transaction"), job, f"{state_dir}/feed")
    return state_dir


def streaming_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain half-hour totals, accepting rows that arrive up to one day late."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_rollup", schemas.SUMMARY)
    _run_stream_job(workspace, inbox, rollups.keep_rollup, target)
    return target.read()


def streaming_dedup_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain half-hour totals, deduplicating redelivered messages."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_deduplicated", rollups.OUTCOME_TOTALS)
    _run_stream_job(workspace, inbox, rollups.keep_deduplicated_rollup, target)
    return target.read()


def streaming_intraday_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the intraday snapshot, advancing its cutoff and resetting it each day."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_snapshot", schemas.SUMMARY)
    _run_stream_job(workspace, inbox, rollups.keep_snapshot, target)
    return target.read()


def streaming_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Refit the configured models as data arrives and return the latest refresh's forecasts."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_forecasts", forecasts.CONFIG_FORECASTS)
    job_fn = partial(
        forecasts.keep_config_forecasts,
        configs=workspace.source("forecast_config"),
        summary_daily=workspace.target("summary_daily"),
        model=SeasonalModel(),
    )
    return forecasts.read_latest_refresh(
        target, _run_stream_job(workspace, inbox, job_fn, target)
    )


def streaming_trend_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a linear trend forecast per series and return the latest refresh's forecasts."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_trends", forecasts.TREND_FORECASTS)
    state_dir = _run_stream_job(
        workspace, inbox, forecasts.keep_trend_forecasts, target
    )
    return forecasts.read_latest_refresh(target, state_dir)


def streaming_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LOG_START,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain alerts for half-hour buckets whose count is far above or below the stored forecast."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_alerts", alerts.ALERTS)
    forecast_table = workspace.target("forecast_store")
    job_fn = partial(
        alerts.keep_forecast_alerts, forecasts=forecast_table, first_day=first_day
    )
    _run_stream_job(workspace, inbox, job_fn, target)
    return target.read()


def streaming_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a table of system failure bursts per feature, updated as data arrives."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = workspace.table("stream_bursts", alerts.BURSTS, "burst_end")
    _run_stream_job(workspace, inbox, alerts.keep_failure_bursts, target)
    return target.read()
