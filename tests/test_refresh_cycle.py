from dataclasses import replace
from pathlib import Path

import pytest
from switchcast.queries import refresh
from switchcast.queries.models import forecast_vs_actual
from tests.support import (
    assert_same_rows,
    parse_ts,
    config,
    connect_duckdb,
    forecast,
    collect_rows,
    total,
    trx,
    write_tables,
)

STALE_ROW = total("2024-01-22 08:00", 99)


def make_constant_history(trx_count=5, amount=50, **tags) -> list[tuple]:
    return [total(f"2024-01-2{day} 10:00", trx_count, amount, **tags) for day in (1, 2)]


@pytest.mark.parametrize(
    "query", [refresh.intraday_rollup, refresh.previous_day_rollup]
)
def test_rollups_are_sorted_by_time(spark, sample_dir, query):
    times = [row.trx_date for row in query(spark, sample_dir).collect()]
    assert times == sorted(times) and len(set(times)) > 20


def test_seasonal_refresh_writes_only_configured_keys_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    def index_by_key(rows):
        return {(row[0], row[1], row[3]): row for row in rows}

    conn = connect_duckdb(sample_dir)
    before = index_by_key(conn.execute("FROM forecast_store").fetchall())
    active_configs_sql = (
        "SELECT fitur, isocode, is_success FROM forecast_config WHERE is_active = 'Y'"
    )
    configured_keys = set(conn.execute(active_configs_sql).fetchall())

    first_run_rows = collect_rows(
        refresh.refresh_cycle(spark, sample_dir, output_dir=str(tmp_path))
    )
    after = index_by_key(first_run_rows)
    written_rows = [row for key, row in after.items() if before.get(key) != row]

    assert len(after) == len(first_run_rows) and before.keys() <= after.keys()
    assert len(written_rows) > 500
    for time, *series_key, count, amount in written_rows:
        assert (
            parse_ts("00:00") <= time <= parse_ts("15:00")
            and tuple(series_key) in configured_keys
        )
        assert min(value for value in (count, amount) if value is not None) > 0

    second_run_df = refresh.refresh_cycle(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(second_run_df, first_run_rows, tolerance=0)


def test_failure_report_lists_fitted_configs_with_no_output(spark, tmp_path):
    declining_history = [
        total(f"2024-01-{day} 10:00", 10 * (25 - day), fitur="old")
        for day in range(15, 25)
    ]
    configs = [config(1), config(2), config(3, isocode=420), config(4, fitur="old")]
    history = [
        *make_constant_history(),
        *make_constant_history(isocode=420),
        *declining_history,
    ]
    data_dir = write_tables(tmp_path, summary_daily=history, forecast_config=configs)
    report_df = refresh.forecast_failure_report(spark, data_dir).select(
        "config_id", "reason"
    )
    assert_same_rows(
        report_df, [(1, "outranked"), (2, "outranked"), (4, "no_positive_time")]
    )


def test_alerts_use_per_feature_ratio_and_are_overwritten_on_rerun(spark, tmp_path):
    forecast_counts = {"cash": 20, "wide": 20, "small": 2}
    transactions = [trx("00:05", fitur=name) for name in ("cash", "wide")] * 41 + [
        trx("00:35")
    ] * 10
    ratios = [
        (1, "wide", "1.1"),
        (2, "wide", "2.5"),
        (3, "cash", "9e9"),
        (4, "small", "1"),
    ]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        atm_transaction=transactions,
        forecast_store=[
            forecast(time, float(n), fitur=name)
            for name, n in forecast_counts.items()
            for time in ("00:00", "00:30")
        ],
        forecast_config=[
            config(n, "[]", name)
            for n, name in enumerate([*forecast_counts, "new", "new"])
        ],
        job_settings=[(seq, name, "alert_ratio", value) for seq, name, value in ratios],
    )
    result_df = refresh.anomaly_alert_cycle(
        spark, str(data_dir), parse_ts("01:10"), output_dir=output_dir
    )
    expected = [
        ("cash", 41, 2.0, "high"),
        ("cash", 10, 2.0, "normal"),
        ("wide", 41, 2.5, "normal"),
        ("wide", 0, 2.5, "low"),
        *[("small", 0, 2.0, "quiet"), ("new", 0, 2.0, "no_forecast")] * 2,
    ]
    columns = ["fitur", "actual_trx", "alert_ratio", "verdict"]
    assert_same_rows(result_df.select(columns), expected)

    refresh.anomaly_alert_cycle(
        spark, str(data_dir), parse_ts("01:10"), default_ratio=3, output_dir=output_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/anomaly_alerts").select(columns),
        [expected[3]],
    )
