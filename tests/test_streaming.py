"""Tests that streaming jobs match batch results across restarts and edge-case micro-batches."""

from datetime import date
from functools import partial
from uuid import uuid4

import pytest

from switchcast import schemas
from switchcast.queries import streams
from switchcast.queries.sql import load_sql
from switchcast.sources.parquet import ParquetSource, ParquetTable
from switchcast.streaming import alerts, forecasts, rollups
from switchcast.streaming.feed import run_available_now, for_each_batch, replay
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    forecast,
    make_df,
    total,
    trx,
    write_parquet,
    write_tables,
)

FIRST_DAY = date(2024, 1, 27)

JOBS = {
    "streaming_rollup": (rollups.keep_rollup, schemas.SUMMARY),
    "streaming_dedup_rollup": (
        rollups.keep_deduplicated_rollup,
        rollups.OUTCOME_TOTALS,
    ),
    "streaming_intraday_snapshot": (rollups.keep_snapshot, schemas.SUMMARY),
    "streaming_forecast_refresh": (
        forecasts.keep_config_forecasts,
        forecasts.CONFIG_FORECASTS,
    ),
    "streaming_trend_refresh": (
        forecasts.keep_trend_forecasts,
        forecasts.TREND_FORECASTS,
    ),
    "streaming_forecast_alerts": (alerts.keep_forecast_alerts, alerts.ALERTS),
    "streaming_failure_bursts": (alerts.keep_failure_bursts, alerts.BURSTS),
}


def time_column(schema) -> str:
    return "burst_end" if schema is alerts.BURSTS else "trx_date"


class FlakyTable(ParquetTable):
    """Table that fails just after its first commit and just before its second."""

    stops = ("after", "before")

    def _publish(self, swap):
        failure_point, self.stops = self.stops[:1], self.stops[1:]
        if failure_point != ("before",):
            super()._publish(swap)
        if failure_point:
            raise OSError("made-up outage")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that sets up a streaming job and returns a batch runner.

    Each call to the runner restarts the job with a new batch and returns the target table's rows.
    """

    def make_batch_runner(name: str, **job_kwargs):
        job_fn, schema = JOBS[name]
        target = ParquetTable(
            spark, str(tmp_path / "target"), schema, time_column(schema)
        )
        job = partial(
            job_fn, target=target, state_dir=str(tmp_path / "state"), **job_kwargs
        )
        input_dir = tmp_path / "inbox"

        def run_batch(*rows):
            write_parquet(input_dir / f"{uuid4()}.parquet", schemas.TRANSACTION, rows)
            run_available_now(spark, str(input_dir), job)
            return target.read()

        return run_batch

    return make_batch_runner


def test_future_event_time_does_not_make_other_rows_late(feed):
    run_batch = feed("streaming_rollup")
    run_batch(trx("2031-01-01", received="10:00"), trx("10:00"))
    run_batch(trx("10:20"))
    one_day_late, too_late = (
        trx(f"2024-01-29 {t}", received="10:29") for t in ("10:29", "10:28:59")
    )
    assert_same_rows(
        run_batch(one_day_late, too_late, trx("2031-01-01", received="10:29")),
        [total("2024-01-29 10:00"), total("10:00", 2, 20), total("2031-01-01", 2, 20)],
    )


def test_file_delivered_days_late_is_counted(feed):
    run_batch = feed("streaming_rollup")
    run_batch(trx("2024-01-20 10:00"), trx("10:00"))
    delayed_row = trx("2024-01-20 10:01", received="2024-01-20 10:02")
    assert_same_rows(
        run_batch(delayed_row), [total("2024-01-20 10:00", 2, 20), total("10:00")]
    )


def test_earlier_duplicate_in_delayed_file_replaces_counted_record(feed):
    run_batch = feed("streaming_dedup_rollup")
    make_duplicate = partial(trx, "2024-01-20 10:00", trx_id=7)
    run_batch(make_duplicate("91", received="2024-01-20 10:05"), trx("10:00"))
    totals_df = run_batch(make_duplicate(amount=None, received="2024-01-20 10:01"))
    expected = [
        (parse_ts("2024-01-20 10:00"), "sukses", 1, None),
        (parse_ts("10:00"), "sukses", 1, 10),
    ]
    assert_same_rows(totals_df.drop("fitur"), expected)


def test_rerun_after_log_append_matches_fresh_run(spark, tmp_path):
    initial_rows = [trx("2024-01-29 10:00"), trx("10:00")]
    for log_rows in (
        initial_rows,
        [*initial_rows, initial_rows[1], trx("09:00"), trx("2024-01-31 08:00")],
    ):
        data_dir = write_tables(tmp_path / "data", atm_transaction=log_rows)
        result_df = streams.streaming_rollup(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(result_df, data_dir, load_sql("streaming_rollup"))


def test_batches_are_sized_by_bytes(spark, tmp_path):
    batch_sizes = []

    def make_job(state_subdir: str):
        def record_batch_size(batch_df, _):
            batch_sizes.append(batch_df.count())

        return lambda stream: for_each_batch(
            stream, record_batch_size, str(tmp_path / state_subdir)
        )

    rows = [trx(f"10:{minute:02}") for minute in range(60)]
    replay(
        make_df(spark, schemas.TRANSACTION, rows),
        make_job("a"),
        f"{tmp_path}/feed",
        batch_bytes=500,
    )
    assert len(batch_sizes) == 6 and sum(batch_sizes) == 60 and max(batch_sizes) <= 11

    batch_sizes.clear()
    for file_index in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{file_index}.parquet", schemas.TRANSACTION, rows
        )
    run_available_now(spark, str(tmp_path / "inbox"), make_job("b"), batch_bytes=500)
    assert batch_sizes == [60, 60, 60]


def test_refits_only_when_closed_buckets_or_cutoff_change(feed):
    run_batch = feed("streaming_trend_refresh")
    batches = [
        ([trx("09:00"), trx("09:30"), trx("10:01")], 0),
        ([trx("10:20")], 0),
        ([trx("08:30", received="10:25")], 2),
        ([trx("10:30", isocode=200)], 3),
    ]
    for rows, last_refit_batch_id in batches:
        assert (
            run_batch(*rows).agg({"batch_id": "max"}).first()[0] == last_refit_batch_id
        )


def test_finds_latest_non_empty_snapshot_within_single_batch(feed):
    late_row = trx("2024-01-29 09:00", received="00:05")
    rows = [trx("2024-01-29 09:10"), trx("2024-01-29 10:10"), late_row, trx("00:06")]
    assert_same_rows(
        feed("streaming_intraday_snapshot")(*rows), [total("2024-01-29 09:00")]
    )


def test_deduplication_keeps_earliest_received_record(feed):
    run_batch = feed("streaming_dedup_rollup")
    make_duplicate = partial(trx, "10:00", trx_id=7)
    run_batch(
        make_duplicate("91", received="10:02"),
        make_duplicate("00", 5, received="10:01"),
    )
    totals_df = run_batch(
        make_duplicate("51", received="2024-01-31 10:00"),
        trx("10:01", amount=1, trx_id=7),
    )
    assert_same_rows(totals_df, [(parse_ts("10:00"), "cash", "sukses", 2, 6)])


def test_snapshot_advances_with_cutoff_and_is_retained_while_new_day_is_empty(feed):
    run_batch = feed("streaming_intraday_snapshot")
    first_snapshot_df = run_batch(trx("09:59"), trx("10:00"), trx("10:01"))
    assert_same_rows(first_snapshot_df, [total("09:30"), total("10:00")])
    closed_buckets = [total("09:30"), total("10:00", 2, 20)]
    assert_same_rows(run_batch(trx("10:30", isocode=200)), closed_buckets)
    assert_same_rows(run_batch(trx("2024-01-31 00:05")), closed_buckets)
    assert_same_rows(run_batch(trx("2024-01-31 00:35")), [total("2024-01-31")])


def test_empty_bucket_raises_alert_and_late_rows_retract_it(spark, feed, tmp_path):
    path = write_parquet(
        tmp_path / "f.parquet", schemas.FORECAST, [forecast("23:30", 16.0)]
    )
    forecast_source = ParquetSource(spark, path, schemas.FORECAST)
    run_batch = feed(
        "streaming_forecast_alerts", forecasts=forecast_source, first_day=FIRST_DAY
    )

    assert run_batch(trx("23:59:59", fitur="other")).isEmpty()
    expected_alert = parse_ts("23:30"), "cash", "sukses", 16.0, 0, "low"
    assert_same_rows(
        run_batch(trx("2024-01-31 01:00", fitur="other")), [expected_alert]
    )
    assert run_batch(*[trx("23:40", received="2024-01-31 02:00")] * 4).isEmpty()


def test_late_failure_merges_two_bursts_across_midnight(feed):
    run_batch = feed("streaming_failure_bursts")
    before_midnight = [
        trx("2024-01-29 23:54", "91", terminal=n) for n in (1, 1, 2, None, None)
    ]
    after_midnight = [trx("00:04", "Q1", terminal=n) for n in (2, 3)]
    burst_start = parse_ts("2024-01-29 23:54")

    assert_same_rows(
        run_batch(*before_midnight, *after_midnight),
        [("cash", burst_start, burst_start, 5, 2)],
    )
    late_failure = trx("2024-01-29 23:59", "68", received="01:00")
    assert_same_rows(
        run_batch(late_failure), [("cash", burst_start, parse_ts("00:04"), 8, 3)]
    )
