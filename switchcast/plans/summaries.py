"""Jobs that maintain the long-term summary: load new days, merge late-arriving rows, rebuild.

The summary's ledger tracks the totals already processed from the log, per key and half hour of
arrival. It is committed atomically with the summary rows, so a failure cannot leave the two out of
sync. A job aggregates the log at the same grain and applies the delta. Every transaction is thus
counted exactly once, regardless of arrival order or how the log's files are rewritten.

If the log is partitioned by day, a job reads only the partitions that it needs and that have
changed since they were last processed.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast import schemas
from switchcast.clock import BUCKET_MINUTES
from switchcast.functions.outcomes import is_response, classify_outcome
from switchcast.functions.timegrid import (
    decode_distinct_days,
    bucket_number,
    distinct_days,
    timestamp_ntz_literal,
    is_on_days,
    time_bucket,
)
from switchcast.operators.cleaning import conform_to_schema
from switchcast.operators.history import get_summarised_days
from switchcast.operators.merge import null_safe_join_condition, upsert
from switchcast.operators.rollup import (
    SUMMARY_KEYS,
    summary_aggregates,
    truncate_labels,
    roll_up,
)
from switchcast.plans.loading import LoadReport
from switchcast.plans.run_log import RunLog
from switchcast.sources.parquet import CommitMetadata, ParquetTable
from switchcast.sources.scratch import materialize, materialize_with_metrics
from switchcast.sources.table import Source

logger = logging.getLogger(__name__)

# ``amounts`` counts the non-null amounts, which distinguishes a zero sum from a null sum.
_LEDGER_SCHEMA = schemas.extend_schema(
    schemas.SUMMARY, arrival=schemas.LONG, amounts=schemas.LONG
)
# Commit metadata key for the fingerprint each log partition had when it was fully processed.
_COUNTED_DAYS_KEY = "counted_days"


class DailyWriteResult(NamedTuple):
    days: list[date]
    rows: int


class _Backlog:
    """The transactions in the log that are not yet included in the summary."""

    def __init__(
        self, source: Source, summary: ParquetTable, last_day: date = date.max
    ) -> None:
        self._log, self._summary = source, summary
        self._stamps = source.day_stamps()
        self._counted = summary.marks().get(_COUNTED_DAYS_KEY, {})
        # Day partitions to read; None means a full scan of a log that is not partitioned by day.
        self.days = self._stamps and [
            day
            for day, fingerprint in self._stamps.items()
            if day <= last_day and fingerprint != self._counted.get(str(day))
        ]

    def entries(
        self, days: list[date] | None, is_due: Column
    ) -> tuple[DataFrame, list[date], CommitMetadata | None]:
        """Compute the ledger delta for the unprocessed responses that match ``is_due``.

        Return the new ledger rows, the days they affect and the updated commit metadata, if any.
        """
        due_amount = F.when(is_due, F.col("amount"))
        source_df = (
            self._log.read(days)
            .filter(is_response())
            .select(
                time_bucket("tanggal").alias("trx_date"),
                *SUMMARY_KEYS[1:],
                bucket_number("received_at", BUCKET_MINUTES).alias("arrival"),
                is_due.cast("long").alias("total_trx"),
                due_amount.alias("total_amount"),
                due_amount.isNotNull().cast("long").alias("amounts"),
                (~is_due).alias("waits"),
            )
        )
        measures = ("total_trx", "total_amount", "amounts")
        ledger_df = self._summary.read_ledger(_LEDGER_SCHEMA, days)
        ledger_df = ledger_df.withColumns({name: -F.col(name) for name in measures})
        is_new = F.col("total_trx") > 0
        delta_df, metrics = materialize_with_metrics(
            source_df.unionByName(ledger_df, allowMissingColumns=True)
            .groupBy(*SUMMARY_KEYS, "arrival")
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                F.max("waits").alias("waits"),
            )
            .filter(is_new | F.col("waits"))
            .withColumns(
                {
                    "total_amount": F.when(F.col("amounts") > 0, F.col("total_amount")),
                    "is_success": classify_outcome(),
                    "new_on": F.when(is_new, F.col("trx_date")),
                    "waits_on": F.when(F.col("waits"), F.col("trx_date")),
                }
            ),
            new=distinct_days("new_on"),
            waiting=distinct_days("waits_on"),
        )
        completed_days = (
            set(days) - set(decode_distinct_days(metrics["waiting"]))
            if self._stamps
            else ()
        )
        fingerprints = {str(day): self._stamps[day] for day in completed_days}
        return (
            conform_to_schema(delta_df.filter(is_new), _LEDGER_SCHEMA),
            [day for day in decode_distinct_days(metrics["new"]) if day],
            {_COUNTED_DAYS_KEY: self._counted | fingerprints} if fingerprints else None,
        )


def load_missing_days(
    source: Source, summary: ParquetTable, today: date
) -> DailyWriteResult:
    """Atomically append the totals for every day before ``today`` that the summary is missing."""
    backlog = _Backlog(source, summary)
    summarised_days = get_summarised_days(summary.read(backlog.days))
    missing_days = backlog.days and [
        d for d in backlog.days if d < today and d not in summarised_days
    ]
    is_due = (F.col("tanggal") < timestamp_ntz_literal(today)) & ~is_on_days(
        "tanggal", summarised_days
    )
    entries, days, metadata = backlog.entries(missing_days, is_due)
    totals_df = truncate_labels(
        entries.groupBy(*SUMMARY_KEYS).agg(*summary_aggregates(), classify_outcome())
    )
    appended_count = summary.replace_days(
        totals_df, (), metadata, entries if days else None
    )
    logger.info("appended %d summary rows for %d days", appended_count, len(days))
    return DailyWriteResult(days, appended_count)


def merge_late_rows(source: Source, summary: ParquetTable) -> DailyWriteResult:
    """Merge late-arriving responses into summarised days, rewriting only the affected partitions."""
    backlog = _Backlog(source, summary)
    entries, days, metadata = backlog.entries(
        get_summarised_days(summary.read(backlog.days)), F.lit(True)
    )
    existing_df = summary.read(days)
    merged_df = (
        existing_df.filter(is_response())
        .union(conform_to_schema(truncate_labels(entries), schemas.SUMMARY))
        .groupBy(*SUMMARY_KEYS)
        .agg(*summary_aggregates(), classify_outcome())
    )
    non_response_df = existing_df.filter(~is_response() | F.col("isocode").isNull())
    output_df = merged_df.unionByName(non_response_df)
    written_count = summary.replace_days(
        output_df, days, metadata, entries if days else None
    )
    logger.info("merged late rows into %d days", len(days))
    return DailyWriteResult(days, written_count)


def update_summary_incrementally(
    source: Source, summary: ParquetTable, run_at: datetime
) -> DataFrame:
    """Add all unprocessed responses whose event and arrival times are both before ``run_at``.

    Return one row per inserted or updated key, with ``added_trx`` and its new stored totals.
    """
    backlog = _Backlog(source, summary, (run_at - datetime.resolution).date())
    is_due = F.greatest("tanggal", "received_at") < timestamp_ntz_literal(run_at)
    entries, days, metadata = backlog.entries(backlog.days, is_due)
    keys = [*SUMMARY_KEYS, "is_success"]
    delta_df = truncate_labels(entries).groupBy(keys).agg(*summary_aggregates())

    existing_df = summary.read(days)
    matched_df = existing_df.alias("stored").join(
        delta_df.alias("new"), null_safe_join_condition(keys), "left_semi"
    )
    merged_df = (
        matched_df.unionByName(delta_df).groupBy(keys).agg(*summary_aggregates())
    )
    summary.replace_days(
        upsert(existing_df, merged_df, keys), days, metadata, entries if days else None
    )
    logger.info("run of %s added to %d days", run_at, len(days))

    added_counts = delta_df.select(*keys, F.col("total_trx").alias("added_trx"))
    return materialize(
        summary.read(days)
        .unionByName(added_counts, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("added_trx", "total_trx", "total_amount")
            )
        )
        .dropna(subset="added_trx")
        .drop("isocode")
    )


def rebuild_summary(
    transactions: DataFrame, summary: ParquetTable, run_log: RunLog
) -> LoadReport:
    """Overwrite every day partition that has rows in ``transactions``, with all message types.

    Other partitions are left unchanged. Rows without an event time are quarantined.
    """
    missing_time_df = transactions.filter(F.col("tanggal").isNull())
    rejected_count = run_log.set_aside(
        "rebuild", missing_time_df.withColumn("reason", F.lit("tanggal missing"))
    )
    report = LoadReport(summary.replace_days(roll_up(transactions)), rejected_count)
    logger.info("rebuilt the summary: %s", report)
    return report
