"""Merge the summary tables into a single history.

``summary_daily`` is the long-term record, ``summary_h1`` the fallback for a day missing from it,
and ``summary_realtime`` the intraday snapshot. Their days may overlap and their values conflict.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.functions.outcomes import RESPONSE_TYPE, is_response
from switchcast.functions.timegrid import (
    decode_distinct_days,
    distinct_days,
    timestamp_ntz_literal,
    is_on_days,
)
from switchcast.operators.merge import union_with_label
from switchcast.sources.table import Source

# Summary tables by name, highest precedence first.
Summaries = Mapping[str, DataFrame]

# The columns that identify a series in the history, a config and a stored forecast.
TAGS = ("fitur", "isocode", "is_success")


class StoredSummaries(dict):
    """Summaries that retain their ``sources``, so reads can be pruned to specific days."""

    def __init__(self, sources: Mapping[str, Source]) -> None:
        super().__init__({name: source.read() for name, source in sources.items()})
        self.sources = sources


class Coverage(NamedTuple):
    """The number of summary rows (not transactions) in each history table for one day."""

    total_in_summary_daily: int
    total_in_summary_h1: int

    @property
    def needs_backfill(self) -> bool:
        return not any(self)


def _union_coverage_rows(
    daily: DataFrame, h1: DataFrame, message_type: int
) -> DataFrame:
    tables = [
        df.filter(is_response(message_type)).select("trx_date") for df in (daily, h1)
    ]
    return union_with_label(dict(zip(Coverage._fields, tables)), "counts_as")


def _coverage_counts() -> list[Column]:
    return [
        F.count_if(F.col("counts_as") == name).alias(name) for name in Coverage._fields
    ]


def get_coverage_for_day(
    daily: DataFrame, h1: DataFrame, day: date, message_type: int = RESPONSE_TYPE
) -> Coverage:
    """Count one day's rows in both tables, in a single job."""
    day_df = _union_coverage_rows(daily, h1, message_type).filter(
        is_on_days("trx_date", [day])
    )
    return Coverage(*day_df.agg(*_coverage_counts()).first())


def compute_daily_coverage(
    daily: DataFrame, h1: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily coverage from ``first_day`` through ``last_day``, including empty days."""
    calendar_df = daily.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("trx_day"))
    union_df = _union_coverage_rows(daily, h1, RESPONSE_TYPE).withColumn(
        "trx_day", F.to_date("trx_date")
    )
    return (
        union_df.filter(F.col("trx_day").between(first_day, last_day))
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("trx_day")
        .agg(*_coverage_counts(), (F.count("counts_as") == 0).alias("needs_backfill"))
    )


def get_summarised_days(
    summary: DataFrame, message_type: int = RESPONSE_TYPE
) -> list[date]:
    """Return the sorted, distinct days on which ``summary`` has rows of the message type."""
    days_df = summary.filter(is_response(message_type)).select(
        F.to_date("trx_date").alias("day")
    )
    return sorted(row.day for row in days_df.dropna().distinct().collect())


def merge_summaries(summaries: Summaries) -> DataFrame:
    """Merge the summaries, taking each day and message type from the first table that has it.

    The primary table always takes precedence and is by far the largest, so its rows skip the join.
    Only the fallback tables are semi-joined with a small lookup of which table to use for each day.
    To build that lookup, a stored primary table is read only for the days in the fallback tables.
    """
    primary_name, *fallback_names = summaries

    def with_day_and_precedence(name: str, df: DataFrame) -> DataFrame:
        return df.dropna(subset=["trx_date", "isocode"]).withColumns(
            {
                "trx_day": F.to_date("trx_date"),
                "precedence": F.lit(list(summaries).index(name)),
            }
        )

    merged_df = union_with_label(
        {primary_name: with_day_and_precedence(primary_name, summaries[primary_name])},
        "source_table",
    )
    if fallback_names:
        fallback_df = union_with_label(
            {
                name: with_day_and_precedence(name, summaries[name])
                for name in fallback_names
            },
            "source_table",
        )
        primary_df = summaries[primary_name]
        if isinstance(summaries, StoredSummaries):
            fallback_days = decode_distinct_days(
                fallback_df.agg(distinct_days("trx_date")).first()[0]
            )
            primary_df = summaries.sources[primary_name].read(fallback_days)
        precedence_df = (
            fallback_df.unionByName(
                with_day_and_precedence(primary_name, primary_df),
                allowMissingColumns=True,
            )
            .groupBy("trx_day", "isocode")
            .agg(F.min("precedence").alias("precedence"))
        )
        merged_df = merged_df.unionByName(
            fallback_df.join(precedence_df, precedence_df.columns, "left_semi")
        )
    return merged_df.drop("trx_day", "precedence")


def compute_merged_totals(summaries: Summaries) -> DataFrame:
    """Sum the merged history across response codes."""
    return (
        merge_summaries(summaries)
        .groupBy("trx_date", *TAGS, "source_table")
        .agg(
            F.sum("total_trx").alias("total_trx"),
            F.sum("total_amount").alias("total_amount"),
        )
        .select("trx_date", *TAGS, "total_trx", "total_amount", "source_table")
    )


def find_count_mismatches(summaries: Summaries) -> DataFrame:
    """Find features whose daily count differs between the selected table and a superseded one.

    Returns one row per day, message type, feature and superseded table. A count is 0 where a table
    has the day but not the feature.
    """
    day_keys = ["trx_day", "isocode"]
    table_names = list(summaries)
    counts_df = (
        union_with_label(summaries, "table")
        .dropna(subset=["trx_date", "isocode"])
        .groupBy(F.to_date("trx_date").alias("trx_day"), "isocode", "fitur")
        .pivot("table", table_names)
        .agg(F.sum(F.coalesce("total_trx", F.lit(0))))
    )
    tables_with_data = F.array_compact(
        F.array([F.when(F.count(name) > 0, name) for name in table_names])
    )
    overlaps_df = (
        counts_df.groupBy(day_keys)
        .agg(tables_with_data.alias("tables"))
        .select(
            *day_keys,
            F.col("tables")[0].alias("used_table"),
            F.explode(F.slice("tables", 2, len(table_names))).alias("other_table"),
        )
    )

    def get_count(table_col: str) -> Column:
        return F.coalesce(
            *[F.when(F.col(table_col) == name, F.col(name)) for name in table_names],
            F.lit(0),
        )

    return (
        counts_df.join(overlaps_df, day_keys)
        .withColumns(
            {"used_trx": get_count("used_table"), "other_trx": get_count("other_table")}
        )
        .filter(F.col("used_trx") != F.col("other_trx"))
        .drop(*table_names)
    )


def get_history_before_cutoff(summaries: Summaries, cutoff: datetime) -> DataFrame:
    """Return the merged rows before ``cutoff``.

    The incomplete bucket is excluded because a model would read it as a drop in volume.
    """
    return merge_summaries(summaries).filter(
        F.col("trx_date") < timestamp_ntz_literal(cutoff)
    )
