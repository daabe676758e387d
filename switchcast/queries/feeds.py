"""Queries that flatten and clean the auxiliary feeds: switch messages and terminal reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.operators import cleaning, messages
from switchcast.plans import feeds
from switchcast.plans.run_log import RunLog
from switchcast.queries.defaults import AS_OF
from switchcast.sources.workspace import Workspace


def flatten_json(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten messages to one row per leaf, with dotted paths; quarantine malformed messages."""
    return flatten_json_sep(spark, data_dir, ".", as_of, output_dir)


def flatten_json_sep(
    spark: SparkSession,
    data_dir: str,
    separator: str = "_",
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten messages with a custom path separator; the default is safe for column names."""
    workspace = Workspace(spark, data_dir, output_dir)
    run_log = RunLog(spark, workspace.output_dir, as_of)
    parsed = feeds.parse_messages(workspace.read("switch_message"), run_log, separator)
    return messages.explode_leaves(parsed)


def flatten_json_map(
    spark: SparkSession,
    data_dir: str,
    separator: str = ".",
    as_maps: bool = False,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one row per message, with its leaves as parallel arrays or as a map if ``as_maps``."""
    workspace = Workspace(spark, data_dir, output_dir)
    run_log = RunLog(spark, workspace.output_dir, as_of)
    parsed = feeds.parse_messages(workspace.read("switch_message"), run_log, separator)
    if as_maps:
        return messages.to_leaf_maps(parsed)
    return messages.to_leaf_maps(parsed).select(
        "message_id",
        F.map_keys("leaves").alias("paths"),
        F.map_values("leaves")["leaf_type"].alias("leaf_types"),
        F.map_values("leaves")["value"].alias("leaf_values"),
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON path and type in the messages."""
    return messages.profile_json_paths(
        Workspace(spark, data_dir).read("switch_message")
    )


def json_message_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate response messages into half-hour totals."""
    workspace = Workspace(spark, data_dir, output_dir)
    run_log = RunLog(spark, workspace.output_dir, as_of)
    return feeds.aggregate_messages(workspace.read("switch_message"), run_log)


def decode_packed_fields(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the packed tray counters in each terminal report; quarantine undecodable values."""
    workspace = Workspace(spark, data_dir, output_dir)
    run_log = RunLog(spark, workspace.output_dir, as_of)
    return feeds.unpack_reports(workspace.read("terminal_status"), run_log)


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each terminal report column by data type, using the same rules as table writes."""
    return cleaning.normalize_values(Workspace(spark, data_dir).read("terminal_status"))
