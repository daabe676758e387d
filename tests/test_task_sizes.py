"""Tests that task size stays bounded as tables grow and that rows are not shuffled needlessly."""

from datetime import timedelta

import pytest

from switchcast.operators import merge, partitions
from switchcast.queries.catalog import QUERIES
from switchcast.queries.sql import load_sql
from tests.support import (
    assert_same_rows,
    parse_ts,
    config,
    connect_duckdb,
    total,
    trx,
    write_tables,
)
from tests.task_metrics import collect_task_metrics

FEATURES, TIMES = 48, 300
ROWS = FEATURES * TIMES

FORECAST_QUERIES = [
    "forecast_outliers",
    "forecast_predict",
    "forecast_by_config",
    "streaming_forecast_refresh",
    "forecast_failure_report",
    "forecast_fit",
    "forecast_model_selection",
    "anomaly_alert_cycle",
    "refresh_cycle",
    "forecast_backtest",
]
REPLAY_QUERIES = [
    "streaming_intraday_snapshot",
    "streaming_rollup",
    "streaming_trend_refresh",
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a query with small tasks and returns its rows and task metrics."""
    monkeypatch.setattr(partitions, "TASK_ROWS", ROWS // 32)

    def run_with_metrics(name: str, data_dir: str) -> tuple[list, list[dict]]:
        rows = []
        tasks = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: rows.extend(QUERIES[name](spark, data_dir).collect()),
        )
        return rows, tasks

    return run_with_metrics


def max_shuffle_records_read(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    timestamps = [
        parse_ts("2024-01-01") + timedelta(hours=2 * step) for step in range(TIMES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        summary_daily=[
            total(t, 9 + t.hour, fitur=str(n))
            for n in range(FEATURES)
            for t in timestamps
        ],
        forecast_config=[config(n, fitur=str(n)) for n in range(FEATURES)],
        atm_transaction=[trx("10:00", fitur="1")],
    )


@pytest.mark.parametrize("name", FORECAST_QUERIES)
def test_forecast_queries_have_bounded_task_size(run, history_dir, name):
    _, tasks = run(name, history_dir)
    assert TIMES <= max_shuffle_records_read(tasks) < ROWS / 2


def test_forecasts_are_unchanged_when_configs_exceed_broadcast_threshold(
    spark, run, history_dir, monkeypatch
):
    expected, _ = run("forecast_by_config", history_dir)
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    assert len(expected) == 31 * FEATURES
    assert_same_rows(QUERIES["forecast_by_config"](spark, history_dir), expected)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    timestamps = [
        parse_ts("2024-01-28") + timedelta(minutes=10 * step) for step in range(TIMES)
    ]
    log_rows = [trx(ts, fitur=str(n)) for ts in timestamps for n in range(FEATURES)]
    return write_tables(tmp_path_factory.mktemp("log"), atm_transaction=log_rows)


def total_shuffle_records_written(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_totals_are_exploded_by_bucket_width_only_after_last_shuffle(run, log_dir):
    rows, tasks = run("multi_width_rollup", log_dir)
    # The extra shuffle record comes from counting the log's rows.
    assert total_shuffle_records_written(tasks) == 2 * ROWS + 1
    assert_same_rows(
        rows, connect_duckdb(log_dir).execute(load_sql("multi_width_rollup")).fetchall()
    )


@pytest.mark.parametrize("name", REPLAY_QUERIES)
def test_replay_splits_log_into_batches_without_sorting(spark, run, log_dir, name):
    _, tasks = run(name, log_dir)
    copy_tasks = [
        task for task in tasks if task["Input Metrics"]["Records Read"] == ROWS
    ]
    copy_tasks = [
        task for task in copy_tasks if task["Output Metrics"]["Records Written"] == ROWS
    ]
    assert [task["Peak Execution Memory"] for task in copy_tasks] == [0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_distinct_id_count_has_bounded_task_size(run, log_dir):
    name = "transaction_quality_profile"
    rows, tasks = run(name, log_dir)
    assert max_shuffle_records_read(tasks) < ROWS / 2
    assert_same_rows(rows, connect_duckdb(log_dir).execute(load_sql(name)).fetchall())


def test_records_are_shuffled_once_to_deduplicate_and_once_to_write(
    run, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    log_rows = [
        trx(parse_ts("10:00") + timedelta(seconds=second)) for second in range(3000)
    ]
    log_rows += [(*row[:-1], row[-1] + timedelta(minutes=1)) for row in log_rows[::20]]
    data_dir = write_tables(tmp_path / "data", atm_transaction=log_rows)
    rows, tasks = run("streaming_dedup_rollup", data_dir)
    assert total_shuffle_records_written(tasks) < 2.2 * len(log_rows)
    assert_same_rows(
        rows,
        connect_duckdb(data_dir).execute(load_sql("streaming_dedup_rollup")).fetchall(),
    )
