"""Grouped key-value settings with last-write-wins semantics (the highest ``seq`` wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SETTING_KEYS = ("key_group", "key_name")


def get_latest_settings(settings: DataFrame) -> DataFrame:
    """Return the latest value for each group and setting name, even if that value is null."""
    valid_settings = settings.dropna(subset=list(_SETTING_KEYS))
    return valid_settings.groupBy(*_SETTING_KEYS).agg(
        F.max_by("key_value", "seq").alias("key_value")
    )


def look_up(keys: DataFrame, settings: DataFrame, name: str) -> DataFrame:
    """Inner join ``keys`` to the latest value of the setting ``name`` on ``key_group``."""
    latest_settings = get_latest_settings(settings.filter(F.col("key_name") == name))
    return keys.join(latest_settings, "key_group").select(
        *keys.columns, "key_name", "key_value"
    )


def build_settings_maps(settings: DataFrame) -> DataFrame:
    """Return one row per group, with its settings as a map from name to value."""
    entries = F.sort_array(F.collect_list(F.struct("key_name", "key_value")))
    grouped = get_latest_settings(settings).groupBy("key_group")
    return grouped.agg(F.map_from_entries(entries).alias("settings"))


def build_settings_entries(settings: DataFrame) -> DataFrame:
    """Return one row per entry of :func:`build_settings_maps`, with the size of its map.

    The maps are never built, so this scales to groups of any size.
    """
    latest_settings = get_latest_settings(settings)
    group_sizes = latest_settings.groupBy("key_group").agg(
        F.count("*").cast("int").alias("map_size")
    )
    return latest_settings.join(group_sizes, "key_group")
