from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from switchcast import schemas
from switchcast.plans.archive import ingest_delivery
from switchcast.plans.run_log import RunLog
from switchcast.plans.summaries import (
    update_summary_incrementally,
    load_missing_days,
    merge_late_rows,
    rebuild_summary,
)
from switchcast.queries.models import forecast_fit
from switchcast.queries.summaries import daily_summary_load, table_columns
from switchcast.sources.parquet import ParquetSource, ParquetTable
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    total,
    trx,
    write_parquet,
    write_tables,
)

TODAY = date(2024, 1, 30)
UNCHANGED_ROWS = [
    total("2024-01-24 10:00", outcome=None),
    total("2024-01-24 10:00", outcome=None),
    total("2024-01-25 10:00", isocode=420),
    total("2024-01-25 10:00", isocode=None),
    total("2024-01-29 10:00", isocode=510),
    total(None),
]
SUMMARISED_ROW = total("2024-01-25 10:00", 5, 50)


@pytest.fixture
def summary(spark, tmp_path) -> ParquetTable:
    origin = write_parquet(
        tmp_path / "origin.parquet", schemas.SUMMARY, [*UNCHANGED_ROWS, SUMMARISED_ROW]
    )
    return ParquetTable(
        spark, str(tmp_path / "summary"), schemas.SUMMARY, origin=origin
    )


@pytest.fixture
def log_of(spark, tmp_path):
    def write_log(*rows) -> ParquetSource:
        path = write_parquet(tmp_path / f"{uuid4()}.parquet", schemas.TRANSACTION, rows)
        return ParquetSource(spark, path, schemas.TRANSACTION, "tanggal")

    return write_log


def test_load_missing_days_is_idempotent(summary, log_of):
    log = log_of(trx("2024-01-29 10:05"), trx("2024-01-25 10:05"), trx("00:00"))
    assert load_missing_days(log, summary, TODAY) == ([date(2024, 1, 29)], 1)
    assert load_missing_days(log, summary, TODAY) == ([], 0)
    assert_same_rows(
        summary.read(), [*UNCHANGED_ROWS, SUMMARISED_ROW, total("2024-01-29 10:00")]
    )


def test_late_rows_are_merged_once_as_the_log_grows(summary, log_of):
    first_row = trx("2024-01-25 10:05", received="2024-01-27 00:00:00.5")
    second_row = trx("2024-01-25 10:06", received="2024-01-28")
    for log_rows, count in [
        ([first_row], 6),
        ([first_row], 6),
        ([first_row, second_row, second_row], 8),
    ]:
        merge_late_rows(log_of(*log_rows), summary)
        assert_same_rows(
            summary.read(),
            [*UNCHANGED_ROWS, total("2024-01-25 10:00", count, count * 10)],
        )


def test_merge_skips_rows_already_loaded(summary, log_of):
    loaded_row = trx("2024-01-29 10:05")
    late_for_old_day = trx("2024-01-25 10:05", received="2024-01-27")
    late_for_loaded_day = trx("2024-01-29 10:06", received="09:00")

    load_missing_days(log_of(loaded_row, late_for_old_day), summary, TODAY)
    for _ in range(2):
        merge_late_rows(log_of(loaded_row, late_for_old_day), summary)
    merge_late_rows(log_of(loaded_row, late_for_old_day, late_for_loaded_day), summary)

    merged_rows = [total("2024-01-25 10:00", 6, 60), total("2024-01-29 10:00", 2, 20)]
    assert_same_rows(summary.read(), UNCHANGED_ROWS + merged_rows)


def test_rebuild_overwrites_only_affected_date_partitions(spark, tmp_path, log_of):
    table = ParquetTable(spark, str(tmp_path / "rebuilt"), schemas.SUMMARY)
    run_log = RunLog(spark, str(tmp_path), parse_ts("12:00"))
    rebuild_summary(
        log_of(trx("2024-01-29 10:05"), trx("10:05")).read(), table, run_log
    )

    second_log_df = log_of(trx("11:05", isocode=None), trx(None)).read()
    assert rebuild_summary(second_log_df, table, run_log) == (1, 1)
    assert_same_rows(
        table.read(), [total("2024-01-29 10:00"), total("11:00", isocode=None)]
    )
    assert_same_rows(run_log.rejects.read().select("reason"), [("tanggal missing",)])


def test_rows_received_at_or_before_last_merged_row_are_counted_once(summary, log_of):
    log_rows = [trx("2024-01-25 10:05", received="2024-01-28")]
    merge_late_rows(log_of(*log_rows), summary)
    log_rows += [log_rows[0], trx("2024-01-25 10:06", received="2024-01-27")]
    log_rows.append(trx("2024-01-25 11:00", amount=None, received="2024-01-28"))
    for _ in range(2):
        merge_late_rows(log_of(*log_rows), summary)
    merged_rows = [total("2024-01-25 10:00", 8, 80), total("2024-01-25 11:00", 1, None)]
    assert_same_rows(summary.read(), UNCHANGED_ROWS + merged_rows)


class ArchiveSpy(ParquetTable):
    """Table that records which date partitions its most recent read scanned."""

    def read(self, days=None):
        df = super().read(days)
        self.opened = sorted({Path(file).parent.name[-2:] for file in df.inputFiles()})
        return df


def test_daily_jobs_read_only_required_partitions(spark, summary, tmp_path):
    archive = ArchiveSpy(
        spark, str(tmp_path / "archive"), schemas.TRANSACTION, "tanggal"
    )

    def ingest(name: str, *timestamps):
        return ingest_delivery(
            name, make_df(spark, archive.schema, map(trx, timestamps)), archive
        )

    counts_by_day = ingest(
        "first", "2024-01-25 10:05", "2024-01-29 10:05", "10:00", "11:00", None
    )
    assert counts_by_day == {
        date(2024, 1, 25): 1,
        date(2024, 1, 29): 1,
        TODAY: 2,
        None: 1,
    }
    load_missing_days(archive, summary, TODAY)
    assert archive.opened == ["29"]
    merge_late_rows(archive, summary)
    assert archive.opened == ["25"]

    assert ingest("first", "2024-01-25 10:05") == {}
    ingest("second", "2024-01-29 10:06")
    merge_late_rows(archive, summary)
    assert archive.opened == ["29"]
    update_summary_incrementally(archive, summary, parse_ts("2024-01-31"))
    assert archive.opened == ["30"]
    merged_rows = [total("2024-01-25 10:00", 6, 60), total("2024-01-29 10:00", 2, 20)]
    assert_same_rows(
        summary.read(), [*UNCHANGED_ROWS, *merged_rows, total("10:00"), total("11:00")]
    )


def test_incremental_update_defers_future_arrivals_and_catches_up_after_missed_run(
    spark, summary, tmp_path
):
    archive = ParquetTable(
        spark, str(tmp_path / "archive"), schemas.TRANSACTION, "tanggal"
    )
    rows = [
        trx("2024-01-25 10:05", received=f"2024-01-{day}") for day in (27, 28, 29, 30)
    ]
    archive.append(make_df(spark, archive.schema, rows))
    for day, expected in [(28, [(1, 6)]), (28, []), (30, [(2, 8)]), (29, [])]:
        added_df = update_summary_incrementally(
            archive, summary, parse_ts(f"2024-01-{day}")
        )
        assert_same_rows(added_df.select("added_trx", "total_trx"), expected)
    assert_same_rows(
        summary.read(), [*UNCHANGED_ROWS, total("2024-01-25 10:00", 8, 80)]
    )


def test_fit_trains_on_days_appended_by_daily_load(spark, tmp_path):
    log_rows = [trx("2024-01-29 10:05")]
    data_dir = write_tables(
        tmp_path / "data", atm_transaction=log_rows, summary_daily=[SUMMARISED_ROW]
    )
    daily_summary_load(spark, data_dir, output_dir=str(tmp_path / "out"))
    models_df = forecast_fit(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert_same_rows(
        models_df.select("n_points", "last_ds"), [(2, parse_ts("2024-01-29 10:00"))] * 2
    )


def test_table_columns_reports_stored_schema_not_declared_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    stored_schema = schemas.columns(note=schemas.TEXT, total_trx=schemas.INT)
    write_parquet(tmp_path / "summary_h1.parquet", stored_schema)
    columns_df = (
        table_columns(spark, data_dir)
        .filter("table_name = 'summary_h1'")
        .drop("table_name")
    )
    assert_same_rows(columns_df, [("note", "string"), ("total_trx", "int")])
