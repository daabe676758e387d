"""Queries that load, repair and validate the summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast import schemas
from switchcast.clock import RunClock
from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import timestamp_ntz_literal
from switchcast.operators import history, quality
from switchcast.operators.cleaning import TargetSchemaValidator, conform_to_schema
from switchcast.plans import loading
from switchcast.plans.archive import ingest_delivery
from switchcast.plans.run_log import RunLog
from switchcast.plans.summaries import (
    update_summary_incrementally,
    load_missing_days,
    merge_late_rows,
    rebuild_summary,
)
from switchcast.queries.defaults import (
    AS_OF,
    HISTORY_START,
    NIGHTLY_RUNS,
    SECOND_DELIVERY,
)
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import create_small_df
from switchcast.sources.workspace import SUMMARY_TABLES, Workspace


def daily_summary_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append completed days missing from the long-term summary and return the appended rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = workspace.parquet_target("summary_daily")
    load_result = load_missing_days(
        workspace.source("atm_transaction"), summary, as_of.date()
    )
    return summary.read(load_result.days).filter(is_response())


def late_rows_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving transactions into already summarised days and return those days' rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = workspace.parquet_target("summary_daily")
    merge_result = merge_late_rows(workspace.source("atm_transaction"), summary)
    return summary.read(merge_result.days).filter(is_response())


def nightly_summary_upkeep(
    spark: SparkSession,
    data_dir: str,
    run_at: Sequence[datetime] = NIGHTLY_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load completed days and late rows, and return the keys each run updated."""
    workspace = Workspace(spark, data_dir, output_dir)
    reports = []
    for run_time in run_at:
        summary = workspace.parquet_target("summary_daily")
        added_df = update_summary_incrementally(
            workspace.source("atm_transaction"), summary, run_time
        )
        reports.append(
            added_df.select(timestamp_ntz_literal(run_time).alias("run_at"), "*")
        )
    return reduce(DataFrame.union, reports)


def log_archive_by_day(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    delivery: str | None = None,
    split_at: datetime = SECOND_DELIVERY,
) -> DataFrame:
    """Ingest the transaction log into a day-partitioned archive and return the archive.

    The log is ingested as a single named ``delivery`` if given, otherwise split at ``split_at``.
    """
    workspace = Workspace(spark, data_dir)
    archive_path = archive_dir or f"{workspace.output_dir}/log_archive"
    archive = ParquetTable(spark, archive_path, schemas.TRANSACTION, "tanggal")
    log_df = workspace.read("atm_transaction")
    is_before_split = F.col("received_at") < timestamp_ntz_literal(split_at)
    split_deliveries = {
        f"received before {split_at}": log_df.filter(is_before_split),
        f"received from {split_at}": log_df.filter(~is_before_split.eqNullSafe(True)),
    }
    for name, delivery_df in (
        {delivery: log_df} if delivery else split_deliveries
    ).items():
        ingest_delivery(name, delivery_df, archive)
    return archive.read().select(F.to_date("tanggal").alias("trx_day"), "*")


def summary_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild half-hour totals from the full log into a day-partitioned table and return them."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = workspace.table("summary_rebuilt", schemas.SUMMARY)
    run_log = RunLog(spark, workspace.output_dir, as_of)
    rebuild_summary(workspace.read("atm_transaction"), summary, run_log)
    return summary.read().select(F.to_date("trx_date").alias("trx_day"), "*")


def append_with_rejects(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append valid import rows to the summary, quarantine the rest and return the appended rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = workspace.target("summary_daily")
    import_df = workspace.read("summary_import")
    run_log = RunLog(spark, workspace.output_dir, as_of)
    if isinstance(summary, ParquetTable):
        load_result = loading.append_with_rejects(
            import_df, summary, run_log, "import", loading.SUMMARY_REQUIRED_COLUMNS
        )
        return (
            summary.read_last_write() if load_result.written else summary.read(days=[])
        )
    written_df = loading.import_in_order(import_df, summary, run_log).filter(
        F.col("status") == "written"
    )
    validator = TargetSchemaValidator(
        import_df.schema, schemas.SUMMARY, loading.SUMMARY_REQUIRED_COLUMNS
    )
    return conform_to_schema(
        validator.accepted(import_df.join(written_df, "line_id", "left_semi")),
        schemas.SUMMARY,
    )


def import_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every import value that fails validation against the summary schema."""
    import_df = Workspace(spark, data_dir).read("summary_import")
    validator = TargetSchemaValidator(
        import_df.schema, schemas.SUMMARY, loading.SUMMARY_REQUIRED_COLUMNS
    )
    return validator.faults(import_df, "line_id")


def coverage_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Count summary rows per day through yesterday and flag missing days."""
    workspace = Workspace(spark, data_dir)
    daily_df = workspace.read("summary_daily")
    h1_df = workspace.read("summary_h1")
    return history.compute_daily_coverage(
        daily_df, h1_df, first_day, RunClock(as_of).yesterday
    )


def stitched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three summary tables into one history without double-counting any day."""
    return history.compute_merged_totals(Workspace(spark, data_dir).summaries())


def summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each summary table by day for duplicates, gaps, invalid timestamps and wrong labels."""
    return quality.audit_summaries(Workspace(spark, data_dir).summaries())


def summary_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count mismatches between the table used in the merged history and those it overrides."""
    return history.find_count_mismatches(Workspace(spark, data_dir).summaries())


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored column names and data types of the jobs' target tables."""
    workspace = Workspace(spark, data_dir)
    column_rows = [
        (name, field.name, field.dataType.simpleString())
        for name in (*SUMMARY_TABLES, "forecast_store")
        for field in workspace.source(name).columns()
    ]
    string_type = schemas.TEXT
    schema = schemas.columns(
        table_name=string_type, column_name=string_type, data_type=string_type
    )
    return create_small_df(spark, schema, column_rows)
