"""Tests for the seasonal model on synthetic series with known ground truth."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.forecasting import kernels
from switchcast.forecasting.evaluation import decompose
from switchcast.forecasting.model import predict_day
from switchcast.forecasting.seasonal import SeasonalModel
from switchcast.forecasting.trend import TrendModel
from tests.support import assert_same_rows, parse_ts, make_df

CLOCK = RunClock(parse_ts("14:47:10"))
GRID = np.arange(31) / 48
MONTH = np.arange(-28 * 48, 0) / 48
TWO_PI = 2 * np.pi

# Each signal is a function of the offset in days from midnight of the forecast day.
SIGNALS = {
    "line and wave": lambda d: 156 + 2 * d + 30 * np.sin(TWO_PI * d),
    "weekly": lambda d: 100 + 30 * np.sin(TWO_PI * d) + 10 * np.cos(TWO_PI * d / 7),
    "slope change": lambda d: 128 + d + 4 * np.maximum(0, d + 14),
    "yearly": lambda d: 100 + 40 * np.sin(TWO_PI * d / 365.25) + 5 * np.cos(TWO_PI * d),
}


def make_points_df(spark, series: dict):
    rows = [
        (name, CLOCK.midnight + timedelta(seconds=round(day * 86_400)), float(value))
        for name, (days, values) in series.items()
        for day, value in zip(days, values)
    ]
    return make_df(spark, "name string, ds timestamp_ntz, y double", rows)


def predict_by_series(model, fitted) -> dict[str, np.ndarray]:
    forecast_pdf = (
        predict_day(model, fitted, CLOCK).select("name", "ds", "yhat").toPandas()
    )
    return {
        name: group.sort_values("ds").yhat.to_numpy()
        for name, group in forecast_pdf.groupby("name")
    }


@pytest.fixture(scope="module")
def series() -> dict:
    rng = np.random.default_rng(7)
    days_with_gaps = rng.permutation(MONTH)[: int(0.7 * len(MONTH))]
    multi_year_days = np.arange(-800 * 48, 0, 7) / 48
    sparse_days = days_with_gaps[:12]
    counts = rng.integers(1, 5, 12)
    return {
        "line and wave": (MONTH, SIGNALS["line and wave"](MONTH)),
        "gaps": (days_with_gaps, SIGNALS["line and wave"](days_with_gaps)),
        "weekly": (MONTH, rng.normal(SIGNALS["weekly"](MONTH))),
        "slope change": (MONTH, rng.normal(SIGNALS["slope change"](MONTH))),
        "yearly": (multi_year_days, rng.normal(SIGNALS["yearly"](multi_year_days))),
        "sparse": (sparse_days, counts),
        "sparse, scaled": (sparse_days, counts * 12_345.67),
        "constant": (days_with_gaps, [0.1] * len(days_with_gaps)),
        "zero": ([-3, -2], [0, 0]),
        "once a day": (np.arange(-20, 0) + 0.5, 50 + np.arange(-20, 0) + 0.5),
        "two points": ([-2 / 48, -1 / 48], [8, 9]),
        "one time": ([-1, -1], [3, 4]),
        "mostly NaN": ([-3, -2, -1], [np.nan, np.inf, 1]),
    }


@pytest.fixture(scope="module")
def fitted(spark, series):
    return SeasonalModel().fit(make_points_df(spark, series), ["name"]).checkpoint()


@pytest.fixture(scope="module")
def predicted(fitted):
    return predict_by_series(SeasonalModel(), fitted)


@pytest.mark.parametrize("name", [*SIGNALS, "gaps"])
def test_forecast_extrapolates_known_signals(predicted, name):
    true_signal = SIGNALS.get(name, SIGNALS["line and wave"])
    np.testing.assert_allclose(predicted[name], true_signal(GRID), rtol=0.01)


def test_constant_series_are_forecast_exactly(fitted, predicted):
    assert set(predicted["constant"]) == {0.1} and set(predicted["zero"]) == {0}
    assert fitted.where(F.col("name") == "constant").first().rmse == 0


def test_unidentifiable_seasonality_stays_flat(predicted):
    np.testing.assert_allclose(predicted["once a day"], 50 + GRID, rtol=0.01)
    np.testing.assert_allclose(predicted["two points"], 10 + 48 * GRID, rtol=0.01)


def test_fit_requires_two_distinct_timestamps(fitted, predicted):
    failed_df = fitted.where(F.col("status") != "ok").select(
        "name", "status", "coefficients", "rmse"
    )
    expected = [(name, "too_short", None, None) for name in ("one time", "mostly NaN")]
    assert_same_rows(failed_df, expected)
    assert all(np.isfinite(values).all() for values in predicted.values())


def test_scaling_a_series_scales_its_forecast(predicted):
    np.testing.assert_allclose(
        predicted["sparse, scaled"], predicted["sparse"] * 12_345.67, 1e-6
    )


def test_fit_is_independent_of_row_order(spark, series, fitted):
    shuffled_df = (
        make_points_df(spark, series).repartition(5).sortWithinPartitions(F.rand(1))
    )
    assert_same_rows(SeasonalModel().fit(shuffled_df, ["name"]), fitted, tolerance=0)


def test_sharded_fit_matches_default_fit(spark, series, predicted):
    model = SeasonalModel(shard_points=100)
    for name, values in predict_by_series(
        model, model.fit(make_points_df(spark, series), ["name"])
    ).items():
        np.testing.assert_allclose(values, predicted[name], rtol=1e-7)


def test_seasonality_is_enabled_exactly_at_minimum_history_length(spark):
    spans = {"short": 2 - 1 / 48, "two days": 2, "almost": 14 - 1 / 48, "two weeks": 14}
    days = {
        name: -np.arange(round(span * 48) + 1) / 48 - 0.3
        for name, span in spans.items()
    }
    points_df = make_points_df(
        spark, {name: (d, SIGNALS["weekly"](d)) for name, d in days.items()}
    )
    enabled_flags = [
        F.bool_or(F.col(term) != 0).alias(term)
        for term in ("daily", "weekly", "yearly")
    ]
    assert_same_rows(
        decompose(points_df, ["name"]).groupBy("name").agg(*enabled_flags),
        [(name, span >= 2, span >= 14, False) for name, span in spans.items()],
    )


def test_series_with_few_active_hours_fits_as_well_as_least_squares(spark):
    rng = np.random.default_rng(3)
    series = {}
    for slots in (3, 6, 9, 12):
        days = (
            np.arange(-28 if slots > 8 else -80, 0)[:, None] + np.arange(slots) / 48
        ).ravel()
        series[f"{slots} slots"] = days, rng.normal(
            100 + 40 * (np.round(days * 48) % 2)
        )

    for row in SeasonalModel().fit(make_points_df(spark, series), ["name"]).collect():
        days, y = series[row.name]
        fourier_terms = [
            f(TWO_PI * n * days) for n in range(1, 5) for f in (np.sin, np.cos)
        ]
        design = np.column_stack([np.ones_like(days), days, *fourier_terms])
        ols_rmse = np.sqrt(
            np.mean((y - design @ np.linalg.lstsq(design, y, rcond=1e-12)[0]) ** 2)
        )
        assert row.rmse <= 1.05 * ols_rmse, row.name


def test_forecast_is_stable_when_one_point_is_added(spark):
    days = (np.arange(-25, 0)[:, None] + np.arange(18, 26) / 48).ravel()
    values = np.tile([60, 140, 100, 150, 90, 130, 70, 110], 25) + 8 * np.sin(
        TWO_PI * days / 7
    )
    values = np.random.default_rng(4).normal(values)
    points_df = make_points_df(
        spark, {str(n): (days[:n], values[:n]) for n in (199, 200)}
    )
    forecasts = predict_by_series(
        SeasonalModel(), SeasonalModel().fit(points_df, ["name"])
    )
    np.testing.assert_allclose(forecasts["199"], forecasts["200"], rtol=0.01)
    assert 0 < forecasts["200"].min() and forecasts["200"].max() < 2 * values.max()
    weekly_peak_df = (
        decompose(points_df, ["name"]).groupBy("name").agg(F.round(F.max("weekly")))
    )
    assert_same_rows(weekly_peak_df, [("199", 8.0), ("200", 8.0)])


def test_sparse_series_forecasts_stay_near_observed_range(spark):
    rng = np.random.default_rng(5)
    series = {
        str(size): (rng.permutation(MONTH)[:size], rng.choice([1, 1, 1, 2, 3], size))
        for size in range(8, 80)
    }
    fitted = SeasonalModel().fit(make_points_df(spark, series), ["name"])
    assert all(
        np.abs(values).max() < 5
        for values in predict_by_series(SeasonalModel(), fitted).values()
    )


def test_fit_counts_every_point_with_a_duplicate_timestamp(spark):
    points_df = make_points_df(spark, {"repeats": ([-1, -1, -1, -0.5], [1, 2, 6, 4])})
    model = SeasonalModel().fit(points_df, ["name"]).first()
    assert (model.n_points, model.rmse) == (4, pytest.approx(np.sqrt(14 / 4), rel=1e-3))


def test_prediction_interval_has_nominal_coverage_and_widens_with_horizon(fitted):
    model = SeasonalModel()
    forecast_df = predict_day(
        model, fitted.where(F.col("name") == "slope change"), CLOCK
    )
    interval_pdf = model.with_interval(forecast_df).orderBy("ds").toPandas()
    samples = np.random.default_rng(1).normal(
        SIGNALS["slope change"](GRID), size=(300, 31)
    )
    covered = (samples >= interval_pdf.yhat_lower.to_numpy()) & (
        samples <= interval_pdf.yhat_upper.to_numpy()
    )
    assert 0.75 < covered.mean() < 0.85
    assert (np.diff(interval_pdf.yhat_upper - interval_pdf.yhat_lower) > 0).all()


def test_solver_trend_matches_coordinate_descent():
    days = MONTH[::4]
    y = np.random.default_rng(2).normal(SIGNALS["slope change"](days), 8) / 200 - 0.7
    design = kernels.design_matrix(days, days[0], days[-1] - days[0])
    augmented = np.column_stack([design, y])
    (weights,), (noise,) = kernels.fit_weights((augmented.T @ augmented)[None])

    changepoint_indices = range(2, kernels.TREND_WIDTH)
    gram = design.T @ design
    moment = design.T @ y
    ref_weights = np.zeros(len(weights))
    ref_weights[kernels.TREND_WIDTH :] = weights[kernels.TREND_WIDTH :]
    for _ in range(4000):
        for i in range(kernels.TREND_WIDTH):
            residual_corr = (
                moment[i] - gram[i] @ ref_weights + gram[i, i] * ref_weights[i]
            )
            l1_penalty = (
                noise**2 / kernels.CHANGEPOINT_PRIOR_SCALE
                if i in changepoint_indices
                else 0
            )
            ref_weights[i] = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - l1_penalty, 0)
                / gram[i, i]
            )
    assert np.abs(design @ (weights - ref_weights)).max() < 0.1 * noise


def test_constant_series_has_exactly_zero_trend_slope(spark, series):
    points_df = make_points_df(spark, {"constant": series["constant"]}).repartition(7)
    trend = TrendModel().fit(points_df, ["name"]).first()
    assert (trend.slope_per_day, trend.intercept) == (0, 0.1)
