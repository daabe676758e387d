"""Queries on forecast configs, their training data and job settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.operators import configs, settings, templates
from switchcast.operators.history import (
    Coverage,
    get_history_before_cutoff,
    get_coverage_for_day,
)
from switchcast.plans.run_log import RunLog
from switchcast.queries.defaults import AS_OF
from switchcast.sources.workspace import Workspace


def _get_coverage(workspace: Workspace, clock: RunClock) -> Coverage:
    day = clock.yesterday
    daily_df = workspace.read("summary_daily", [day])
    h1_df = workspace.read("summary_h1", [day])
    return get_coverage_for_day(daily_df, h1_df, day)


def training_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the training points for each active config that has no SQL template."""
    workspace = Workspace(spark, data_dir)
    history = get_history_before_cutoff(workspace.summaries(), RunClock(as_of).cutoff)
    return configs.build_training_points(workspace.read("forecast_config"), history)


def enrich_configs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enrich each active config with all values available to template placeholders."""
    workspace = Workspace(spark, data_dir)
    active_configs = workspace.read("forecast_config").filter(configs.is_active())
    return templates.enrich_configs(
        active_configs, _get_coverage(workspace, RunClock(as_of))
    )


def templated_history_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the history selected by each config's SQL template, recording any failures."""
    workspace = Workspace(spark, data_dir, output_dir)
    clock = RunClock(as_of)
    history = templates.load_templated_history(
        workspace.read("forecast_config"),
        workspace.summaries(),
        _get_coverage(workspace, clock),
    )
    RunLog(spark, workspace.output_dir, clock.cutoff).record_failures(
        "templates", history.failures
    )
    return history.points


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every config and report the reason for any that cannot run."""
    workspace = Workspace(spark, data_dir)
    return configs.validate_configs(
        workspace.read("forecast_config"), workspace.read("summary_daily")
    )


def explode_metric_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each active config's metric list into one row per metric."""
    return configs.explode_metrics(Workspace(spark, data_dir).read("forecast_config"))


def config_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active configs that overwrite each other's forecasts."""
    return configs.find_key_collisions(
        Workspace(spark, data_dir).read("forecast_config")
    )


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic, configs and stored forecasts to find gaps in monitoring coverage."""
    read = Workspace(spark, data_dir).read
    return configs.monitoring_coverage(
        read("atm_transaction"), read("forecast_config"), read("forecast_store")
    )


def settings_lookup(
    spark: SparkSession, data_dir: str, name: str = "alert_ratio"
) -> DataFrame:
    """Look up one setting for every config, using the config's feature as the settings group."""
    read = Workspace(spark, data_dir).read
    keys = read("forecast_config").select(
        "config_id", F.col("fitur").alias("key_group")
    )
    return settings.look_up(keys, read("job_settings"), name)


def settings_map(
    spark: SparkSession, data_dir: str, as_maps: bool = False
) -> DataFrame:
    """Return each group's latest settings as one row per entry, or as a map if ``as_maps``."""
    settings_df = Workspace(spark, data_dir).read("job_settings")
    return (
        settings.build_settings_maps(settings_df)
        if as_maps
        else settings.build_settings_entries(settings_df)
    )
