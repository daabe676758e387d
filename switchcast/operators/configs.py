"""Forecast config validation, training data and key collision checks.

Configs are maintained manually, so any field may be invalid. Their number grows with the number
of features, so they are joined like any other table and never assumed to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.functions.outcomes import is_response, classify_outcome
from switchcast.functions.text import truncate_text, parse_string_list
from switchcast.operators.history import TAGS
from switchcast.operators.series import METRICS, SERIES, build_metric_series

# Salt the join key to avoid skew when many configs share the same tags.
_NUM_SALTS = 64


def is_active() -> Column:
    return F.col("is_active").eqNullSafe("Y")


def is_templated() -> Column:
    return F.col("query_text").isNotNull()


def has_missing_tag() -> Column:
    return (
        F.col("fitur").isNull()
        | F.col("isocode").isNull()
        | F.col("is_success").isNull()
    )


def has_invalid_metrics() -> Column:
    """Check whether the ``metrics`` column from :func:`with_metrics` is malformed or empty."""
    return F.coalesce(F.array_size("metrics"), F.lit(0)) == 0


def has_unknown_metric(known_metrics: Sequence[str] = METRICS) -> Column:
    return F.exists("metrics", lambda name: ~name.isin(*known_metrics))


def has_invalid_time_column() -> Column:
    """Check whether the config names a time column that the summary tables do not have."""
    return ~F.col("column_ds").eqNullSafe("trx_date")


def with_metrics(configs: DataFrame) -> DataFrame:
    """Add ``metrics``: the sorted, deduplicated metric names, or null if the list is malformed."""
    metric_names = parse_string_list(F.col("column_to_predict"))
    return configs.withColumn("metrics", F.sort_array(F.array_distinct(metric_names)))


def explode_metrics(configs: DataFrame) -> DataFrame:
    """Explode each active config's metric list, preserving its order and duplicates."""
    items = F.posexplode(parse_string_list(F.col("column_to_predict")))
    active_df = configs.filter(is_active())
    return active_df.select("config_id", items.alias("item_index", "metric"), *TAGS)


def build_training_points(configs: DataFrame, history: DataFrame) -> DataFrame:
    """Build the series of each active, non-templated config from the summary rows in ``history``.

    Every config gets its own copy of its series. Points are replicated once per salt in use and
    only then per config, so tags shared by many configs do not fan out within a single task.
    """
    is_eligible = (
        is_active()
        & ~is_templated()
        & ~has_invalid_time_column()
        & ~has_unknown_metric()
    )
    config_metrics_df = (
        with_metrics(configs)
        .filter(is_eligible)
        .select("config_id", *TAGS, F.explode("metrics").alias("metric"))
        .withColumn("salt", F.pmod(F.xxhash64("config_id"), _NUM_SALTS))
    )
    join_keys = [*TAGS, "metric"]
    return (
        build_metric_series(history, TAGS)
        .join(config_metrics_df.select(*join_keys, "salt").distinct(), join_keys)
        .join(config_metrics_df, [*join_keys, "salt"])
        .select("config_id", "metric", "ds", "y")
    )


def validate_configs(configs: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each config's status: the first reason it cannot run on ``summary``, or ``ok``."""
    history_df = summary.groupBy(*TAGS).agg(
        F.count_distinct("trx_date").alias("history_points")
    )
    status = (
        F.when(~is_active(), "inactive")
        .when(has_missing_tag(), "missing_tag")
        .when(has_invalid_metrics(), "bad_metric_list")
        .when(is_templated(), "templated")
        .when(has_invalid_time_column(), "bad_time_column")
        .when(has_unknown_metric(), "unknown_metric")
        .when(F.col("history_points") < 2, "no_history")
        .otherwise("ok")
    )
    return (
        with_metrics(configs)
        .join(history_df, list(TAGS), "left")
        .fillna({"history_points": 0})
        .select("config_id", status.alias("status"), "history_points")
    )


def find_key_collisions(configs: DataFrame) -> DataFrame:
    """Find active configs that write to the same forecast keys, and which takes precedence."""
    tagged_df = configs.filter(is_active() & ~has_missing_tag()).select(
        "config_id", *TAGS
    )
    groups_df = tagged_df.groupBy(*SERIES).agg(
        F.count("*").alias("group_size"),
        F.max("config_id").alias("winner_config_id"),
        F.max_by("isocode", "config_id").alias("winner_isocode"),
    )
    return tagged_df.join(
        groups_df.filter(F.col("group_size") > 1), list(SERIES)
    ).select(
        "config_id",
        *TAGS,
        "group_size",
        "winner_config_id",
        (F.col("isocode") != F.col("winner_isocode")).alias("isocode_differs"),
    )


def monitoring_coverage(
    transactions: DataFrame, configs: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Count responses, active configs and stored forecasts per feature and outcome.

    A single aggregation over the union of the three tables avoids two full outer joins.
    """
    responses_df = transactions.filter(is_response()).select(
        truncate_text("fitur").alias("fitur"),
        classify_outcome(),
        F.lit(1).alias("transaction"),
    )
    active_df = configs.filter(is_response() & is_active()).select(
        *SERIES, F.lit(1).alias("config")
    )
    stored_df = forecasts.filter(is_response()).select(
        *SERIES, "trx_date", F.lit(1).alias("forecast")
    )
    return (
        responses_df.unionByName(active_df, allowMissingColumns=True)
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*SERIES)
        .agg(
            F.count("transaction").alias("total_trx"),
            F.count("config").alias("active_configs"),
            F.count("forecast").alias("forecast_rows"),
            F.max("trx_date").alias("last_forecast"),
        )
        .dropna(subset=list(SERIES))
    )
