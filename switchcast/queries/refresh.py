"""Entry points for the half-hourly refresh job and its individual steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from switchcast.clock import RunClock
from switchcast.forecasting.by_config import FORECAST_KEYS
from switchcast.forecasting.naive import same_time_last_week
from switchcast.forecasting.trend import TrendModel
from switchcast.operators import rollup, verdicts
from switchcast.operators.merge import union_with_label
from switchcast.plans.drill import compute_control_totals, run_with_injected_failures
from switchcast.plans.refresh import CycleTables, RefreshCycle
from switchcast.plans.run_log import RunLog
from switchcast.queries.defaults import AS_OF, FIRST_RUN_OF_DAY
from switchcast.sources.scratch import materialize
from switchcast.sources.workspace import Workspace


def _build_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime, output_dir: str | None
) -> RefreshCycle:
    workspace = Workspace(spark, data_dir, output_dir)
    clock = RunClock(as_of)
    run_log = RunLog(spark, workspace.output_dir, clock.cutoff)
    return RefreshCycle(CycleTables.in_workspace(workspace), clock, run_log)


def _with_trend_only(cycle: RefreshCycle) -> RefreshCycle:
    return replace(cycle, model=TrendModel(), run_templates=False)


def refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the snapshot, backfill yesterday, forecast today and return the forecast table."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    cycle.run()
    return cycle.tables.forecast_store.read()


def anomaly_alert_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    default_ratio: float = 2.0,
    quiet_limit: float = 10.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the refresh job, write today's alerts and return a verdict per half-hour bucket."""
    workspace = Workspace(spark, data_dir, output_dir)
    cycle = _build_cycle(spark, data_dir, as_of, workspace.output_dir)
    cycle.run()
    tables, days = cycle.tables, [cycle.clock.today]
    verdicts_df = verdicts.evaluate_alerts(
        tables.forecast_config.read(),
        tables.summary_realtime.read(days),
        tables.forecast_store.read(days),
        workspace.read("job_settings"),
        cycle.clock,
        default_ratio,
        quiet_limit,
    )
    verdicts_df = materialize(verdicts_df)
    alerts_table = workspace.table("anomaly_alerts", verdicts.VERDICTS)
    alerts_table.replace_days(verdicts_df.filter(verdicts.is_alert()), days)
    return verdicts_df


def refresh_cycle_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the refresh job with linear trends and no templates, and return the forecast table."""
    cycle = _with_trend_only(_build_cycle(spark, data_dir, as_of, output_dir))
    cycle.run()
    return cycle.tables.forecast_store.read()


def refresh_cycle_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Interrupt and restart the trend-only job twice, and return its targets' control totals."""
    cycle = _with_trend_only(_build_cycle(spark, data_dir, as_of, output_dir))
    run_with_injected_failures(cycle)
    return compute_control_totals(cycle.tables)


def intraday_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's half-hour totals up to the cutoff, sorted by time and untruncated (read-only)."""
    clock = RunClock(as_of)
    today_df = Workspace(spark, data_dir).read("atm_transaction", [clock.today])
    return rollup.intraday_rollup(today_df, clock).orderBy("trx_date")


def previous_day_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return yesterday's half-hour totals, sorted by time and untruncated (read-only)."""
    clock = RunClock(as_of)
    yesterday_df = Workspace(spark, data_dir).read("atm_transaction", [clock.yesterday])
    return rollup.previous_day_rollup(yesterday_df, clock).orderBy("trx_date")


def intraday_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the snapshot with today's half-hour totals and return it."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    cycle.refresh_snapshot()
    return cycle.tables.summary_realtime.read()


def previous_day_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill yesterday into the fallback table if no summary covers it, and return that table."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    cycle.backfill(cycle.check_coverage())
    return cycle.tables.summary_h1.read()


def forecast_by_config(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast every active config from the existing summaries and return the forecast table."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    cycle.refresh_forecasts(cycle.check_coverage())
    return cycle.tables.forecast_store.read()


def forecast_failure_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """List the configs (including templates) and metrics that would get no forecast, and why."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    forecasts = cycle.forecasts(cycle.check_coverage())
    return forecasts.failures.unionByName(
        forecasts.unwritten(), allowMissingColumns=True
    )


def midnight_rollover(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FIRST_RUN_OF_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the day's first snapshot refresh and backfill, and return the union of both tables."""
    cycle = _build_cycle(spark, data_dir, as_of, output_dir)
    cycle.refresh_snapshot()
    cycle.backfill(cycle.check_coverage())
    realtime_df = cycle.tables.summary_realtime.read()
    h1_df = cycle.tables.summary_h1.read()
    return union_with_label(
        {"summary_realtime": realtime_df, "summary_h1": h1_df}, "table_name"
    )


def refresh_schedule_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    start_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Reconstruct the snapshot state after each scheduled run on the ``as_of`` day."""
    clock = RunClock(as_of)
    today_df = Workspace(spark, data_dir).read("atm_transaction", [clock.today])
    return rollup.replay_schedule(today_df, clock, start_delay)


def keyed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert same-time-last-week forecasts for the full history and return the forecast table."""
    workspace = Workspace(spark, data_dir, output_dir)
    forecast_table = workspace.target("forecast_store")
    forecast_table.upsert(
        same_time_last_week(workspace.read("summary_daily")), FORECAST_KEYS
    )
    return forecast_table.read()
