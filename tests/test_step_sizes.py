"""Tests that task size stays bounded in pre- and post-fit steps as the series count grows."""

import pytest

from switchcast import schemas
from switchcast.clock import RunClock
from switchcast.forecasting.trend import compute_daily_sums, fit_trends_from_sums
from switchcast.operators import partitions
from switchcast.operators.verdicts import evaluate_alerts
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import materialize
from switchcast.streaming.running_totals import RunningTotals
from tests.support import (
    assert_same_rows,
    parse_ts,
    config,
    forecast,
    make_df,
    collect_rows,
    total,
)
from tests.task_metrics import collect_task_metrics

TASK_ROWS = 400
CLOCK = RunClock(parse_ts("14:47"))
GRID = [CLOCK.midnight + step * CLOCK.bucket for step in range(31)]
FEATURES = [str(number) for number in range(100)]


@pytest.fixture
def in_small_tasks(spark, tmp_path, monkeypatch):
    """Return a function that runs a job and returns its result.

    The function asserts that no task reads far more than TASK_ROWS shuffle records.
    """
    monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)

    def run_job(job):
        results = []
        tasks = collect_task_metrics(
            spark, tmp_path / "log", lambda: results.append(job())
        )
        records_read = [
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ]
        assert max(records_read) < 3 * TASK_ROWS
        return results[0]

    return run_job


def make_constant_history(spark, timestamps) -> dict:
    rows = [total(ts, 5, fitur=fitur) for fitur in FEATURES for ts in timestamps]
    return {"summary_daily": make_df(spark, schemas.SUMMARY, rows)}


def make_configs_df(spark, features, **fields):
    rows = [
        config(config_id, fitur=fitur, **fields)
        for config_id, fitur in enumerate(features)
    ]
    return make_df(spark, schemas.FORECAST_CONFIG, rows)


def test_alert_evaluation_has_bounded_task_size(spark, in_small_tasks):
    input_dfs = (
        make_configs_df(spark, FEATURES),
        make_constant_history(spark, GRID[:1])["summary_daily"],
        make_df(
            spark,
            schemas.FORECAST,
            [forecast(GRID[0], 20.0, fitur=name) for name in FEATURES],
        ),
        make_df(spark, schemas.JOB_SETTINGS),
    )
    rows = in_small_tasks(
        lambda: collect_rows(evaluate_alerts(*input_dfs, CLOCK, 2.0, 10.0))
    )
    expected_buckets = [
        (GRID[0], 5, 20.0, 2.0, "low"),
        *((t, 0, None, 2.0, "no_forecast") for t in GRID[1:29]),
    ]
    assert_same_rows(
        rows,
        [
            (t, name, "sukses", *rest)
            for name in FEATURES
            for t, *rest in expected_buckets
        ],
    )


def test_running_totals_aggregation_and_write_have_bounded_task_size(
    spark, in_small_tasks, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "totals"), schemas.SUMMARY)
    totals = RunningTotals(table, "state")
    batch_df = make_constant_history(spark, GRID)["summary_daily"]
    in_small_tasks(lambda: [totals.add(batch_df, batch_id) for batch_id in (0, 1)])
    assert_same_rows(
        table.read(), [total(t, 10, 20, fitur) for fitur in FEATURES for t in GRID]
    )


def test_trend_fit_for_many_series_has_bounded_task_size(spark, in_small_tasks):
    features = [str(number) for number in range(1500)]
    rows = [
        total(GRID[step], 5 + step, fitur=fitur)
        for fitur in features
        for step in (0, 1)
    ]

    def fit_trends():
        sums_df = materialize(compute_daily_sums(make_df(spark, schemas.SUMMARY, rows)))
        return collect_rows(
            fit_trends_from_sums(sums_df).select("fitur", "slope_per_day", "intercept")
        )

    assert_same_rows(
        in_small_tasks(fit_trends), [(fitur, 48.0, 5.0) for fitur in features]
    )
