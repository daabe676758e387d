"""Baselines and traffic patterns per series and feature, computed from the long-term summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchcast.operators import baselines, load_shapes
from switchcast.operators.level_shifts import segment_by_level_shifts
from switchcast.operators.series import fill_gaps, build_volume_series
from switchcast.sources.workspace import Workspace


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("summary_daily")


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' volume by weekday and half-hour bucket."""
    return baselines.weekly_profile(
        build_volume_series(_summary(spark, data_dir), by_time=True)
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each series to a regular grid, distinguishing empty buckets from missing days."""
    return fill_gaps(_summary(spark, data_dir))


def baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect half-hour buckets whose volume is an outlier against the time-of-day baseline."""
    return baselines.baseline_outliers(
        build_volume_series(_summary(spark, data_dir), by_time=True)
    )


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' time-of-day baseline, sigma-clipped to exclude outages and spikes."""
    return baselines.clipped_baseline(
        build_volume_series(_summary(spark, data_dir), by_time=True)
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each feature's daily volume at its level shifts."""
    return segment_by_level_shifts(_summary(spark, data_dir))


def load_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster the higher-volume features by their intraday load shape."""
    return load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(_summary(spark, data_dir)), clusters
    )
