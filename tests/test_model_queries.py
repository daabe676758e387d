"""Tests that check the model queries against brute-force references and on held-out data."""

import numpy as np
import pandas as pd
import pytest

from switchcast.queries import models
from switchcast.queries.defaults import TEST_DAYS
from tests.support import assert_same_rows, parse_ts, connect_duckdb, collect_rows

SERIES = ["fitur", "is_success"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def points(data_dir: str, metric: str = "total_trx") -> dict[tuple, pd.DataFrame]:
    result = connect_duckdb(data_dir).execute(f"""
        SELECT fitur, is_success, trx_date AS ds, sum({metric})::DOUBLE AS y,
               epoch(trx_date - TIMESTAMP '2024-01-01') / 86400 AS day
        FROM summary_daily WHERE isocode = 210 GROUP BY ALL ORDER BY ds
    """)
    return dict(list(result.df().dropna().groupby(SERIES)))


def line_and_harmonics_rmse(series: pd.DataFrame) -> float:
    fourier_terms = [
        f(2 * np.pi * n * series.day) for n in range(1, 5) for f in (np.sin, np.cos)
    ]
    design = np.column_stack([np.ones(len(series)), series.day, *fourier_terms])
    return np.sqrt(
        np.mean((series.y - design @ np.linalg.lstsq(design, series.y)[0]) ** 2)
    )


def test_fit_covers_every_series_and_is_no_worse_than_ols(spark, data_dir):
    expected = {
        (*key, metric): series
        for metric in ("total_trx", "total_amount")
        for key, series in points(data_dir, metric).items()
    }
    fitted = models.forecast_fit(spark, data_dir).collect()
    assert sorted(row[:3] for row in fitted) == sorted(expected)
    for row in fitted:
        series = expected[row[:3]]
        assert (row.n_points, row.first_ds, row.last_ds) == (
            len(series),
            *series.ds.iloc[[0, -1]],
        )
        assert row.status == ("ok" if len(series) > 1 else "too_short")
        assert len(series) == 1 or np.isfinite(row.coefficients).all()
        assert (
            len(series) < 200
            or row.rmse <= 1.05 * line_and_harmonics_rmse(series) + 1e-9
        )


def test_persisted_models_predict_without_training_data(
    spark, awkward_dir, empty_dir, tmp_path
):
    first_run_rows = collect_rows(
        models.forecast_predict(spark, awkward_dir, output_dir=str(tmp_path))
    )
    second_run_df = models.forecast_predict(spark, empty_dir, output_dir=str(tmp_path))
    fittable_series = [
        series
        for metric in ("total_trx", "total_amount")
        for series in points(awkward_dir, metric).values()
        if len(series) > 1
    ]
    assert len(first_run_rows) == 31 * len(fittable_series)
    assert_same_rows(second_run_df, first_run_rows, tolerance=0)


def test_components_are_additive_periodic_and_consistent_with_fit(spark, data_dir):
    components_pdf = models.forecast_components(spark, data_dir).toPandas()
    fits_df = models.forecast_fit(spark, data_dir).where(
        "metric = 'total_trx' AND status = 'ok'"
    )
    rmse = {row[:2]: row.rmse for row in fits_df.collect()}
    expected = points(data_dir)

    terms = components_pdf[["trend", "daily", "weekly", "yearly", "residual"]]
    np.testing.assert_allclose(terms.sum(axis=1), components_pdf.y, atol=1e-8)
    assert set(components_pdf.groupby(SERIES).groups) == set(rmse)
    for key, series in components_pdf.sort_values("ds").groupby(SERIES):
        assert list(series.y) == list(expected[key].y)
        assert np.sqrt(np.mean(series.residual**2)) == pytest.approx(
            rmse[key], abs=1e-4
        )
        dt = series.ds.dt
        assert series.groupby(dt.time).daily.agg(np.ptp).max() < 1e-7
        assert series.groupby([dt.weekday, dt.time]).weekly.agg(np.ptp).max() < 1e-7


def test_backtest_outperforms_mean_baseline_on_holdout_days(spark, sample_dir):
    expected, high_volume_keys = [], set()
    for key, series in points(sample_dir).items():
        for day in TEST_DAYS:
            train = series.y[series.ds.dt.date < day]
            test = series.y[series.ds.dt.date == day]
            if len(train) >= 200 and len(test):
                baseline_mae = (test - train.mean()).abs().mean()
                expected.append((*key, day, len(train), len(test), baseline_mae))
                high_volume_keys |= {(*key, day)} if train.mean() > 10 else set()

    result = models.forecast_backtest(spark, sample_dir).collect()
    assert_same_rows([(*row[:5], row.baseline_mae) for row in result], expected)
    high_volume_rows = [row for row in result if row[:3] in high_volume_keys]
    assert len(high_volume_rows) >= 10
    assert sum(row.mae for row in high_volume_rows) < 0.75 * sum(
        row.baseline_mae for row in high_volume_rows
    )


def test_model_selection_picks_lowest_mae(spark, sample_dir):
    expected = []
    for key, series in points(sample_dir).items():
        is_test = series.ds.dt.date >= TEST_DAYS[0]
        train, test = series[~is_test], series[is_test]
        if len(train) >= 200 and len(test):
            trend_yhat = np.polyval(np.polyfit(train.day, train.y, 1), test.day).clip(0)
            maes = [
                (test.y - yhat).abs().mean() for yhat in (train.y.mean(), trend_yhat)
            ]
            expected.append((*key, len(train), len(test), *maes))

    result = models.forecast_model_selection(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in result], expected)
    for row in result:
        assert row.best_model == ("mean", "trend", "seasonal")[np.argmin(row[4:7])]


def test_most_nonzero_actuals_fall_within_prediction_interval(spark, sample_dir):
    result_pdf = models.forecast_outliers(spark, sample_dir).toPandas()
    counts = connect_duckdb(sample_dir).execute("""
        SELECT left(fitur, 50), time_bucket(INTERVAL 30 MINUTE, tanggal), count(*)
        FROM atm_transaction WHERE isocode = 210 AND responcode = '00' GROUP BY ALL
    """)
    success_counts = {row[:2]: row[2] for row in counts.fetchall()}

    assert len(result_pdf) == 29 * sum(
        len(series) >= 200 for series in points(sample_dir).values()
    )
    assert (result_pdf.ds.min(), result_pdf.ds.max()) == (
        parse_ts("00:00"),
        parse_ts("14:00"),
    )
    for row in result_pdf[result_pdf.is_success == "sukses"].itertuples():
        assert row.actual_trx == success_counts.get((row.fitur, row.ds), 0)
    assert result_pdf.yhat.between(result_pdf.yhat_lower, result_pdf.yhat_upper).all()
    assert (
        result_pdf.is_outlier
        != result_pdf.actual_trx.between(result_pdf.yhat_lower, result_pdf.yhat_upper)
    ).all()
    assert 0.55 <= 1 - result_pdf.is_outlier[result_pdf.actual_trx > 0].mean() <= 0.97
