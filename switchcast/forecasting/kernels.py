"""NumPy kernels for the seasonal fit: reduce each shard of points, then solve each series.

A shard is reduced to the Gram matrix of its design matrix augmented with the target values. The sum
of a series' Gram matrices gives the same least-squares errors as the original points.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Its weights are, in order:
level, slope, one slope change per changepoint, then the weights of each seasonality that the series
has enough history for: a cosine and a sine weight per harmonic, plus one offset per half hour for
the daily seasonality.

The offsets absorb patterns that are too sharp for the harmonics. Without them, a feature that is
active only a few hours a day is best fitted by huge Fourier terms that cancel only in those hours.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Season(NamedTuple):
    name: str
    period_days: float
    harmonics: int
    min_history_days: int
    slots: int = 0


SEASONS = (
    Season("daily", 1, 4, 2, slots=48),
    Season("weekly", 7, 3, 14),
    Season("yearly", 365.25, 10, 730),
)
# Epsilon added before flooring a time to its slot, so rounding error cannot move it a slot back.
SLOT_MARGIN = 1e-7

# Changepoint positions, as fractions of the history. The last 20% has none, so that the
# extrapolated slope is estimated from enough points.
CHANGEPOINTS = np.linspace(0, 0.8, 26)[1:]
KNOTS = np.concatenate([[0], CHANGEPOINTS, [1]])
TREND_WIDTH = len(KNOTS)

# Prior scales for max-abs scaled values: normal for the level and slope, and Laplace for the slope
# changes. The level prior is effectively flat, so that no seasonal term absorbs the level when the
# data cannot distinguish the two.
LEVEL_PRIOR_SCALE = 1000.0
SLOPE_PRIOR_SCALE = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
# Seasonal prior scales are estimated per series. They are initialized to these values and shrunk
# towards them by one pseudo-observation of that size.
HARMONIC_PRIOR_SCALE = 0.1
OFFSET_PRIOR_SCALE = 0.02

_MIN_NOISE_VARIANCE = 1e-7
_MIN_CHANGE = 1e-10
_EVIDENCE_STEPS, _LAPLACE_STEPS = 7, 5
_SHARDS_PER_SOLVE = 64

# Columns consumed and dropped by :func:`fit_series`. All others are passed through.
SHARD_COLUMNS = ("cells", "first_day", "span_days", "is_last")


def _trend_basis(scaled_time: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones_like(scaled_time), np.maximum(scaled_time[:, None] - KNOTS[:-1], 0)]
    )


_TREND_BASIS_AT_KNOTS = _trend_basis(KNOTS)


def design_matrix(days: np.ndarray, first_day: float, span_days: float) -> np.ndarray:
    """Build the design matrix, with one row per timestamp and one column per weight."""
    columns = [_trend_basis((days - first_day) / span_days)]
    for season in SEASONS:
        if span_days >= season.min_history_days:
            # The powers of a point on the unit circle are its harmonics, as (cosine, sine) pairs.
            phasor = np.exp(2j * np.pi * days / season.period_days)
            powers = np.cumprod(
                np.repeat(phasor[:, None], season.harmonics, axis=1), axis=1
            )
            columns.append(powers.view(np.float64))
            if season.slots:
                slot = np.floor(
                    days * (season.slots / season.period_days) + SLOT_MARGIN
                )
                columns.append(np.eye(season.slots)[slot.astype(int) % season.slots])
    return np.hstack(columns)


def fit_weights(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP weights and their RMSE for each Gram matrix in a stack.

    The noise variance and the prior scale of each seasonal group are estimated by evidence
    maximization, using the effective number of parameters (MacKay, "Bayesian Interpolation", 1992).
    This shrinks the seasonal terms of short or noisy series without special-casing any series size.

    A Laplace prior can be treated as a normal prior whose variance scales with the weight's
    magnitude (Figueiredo, "Adaptive Sparseness for Supervised Learning", 2003). The slope changes
    are therefore solved by iteratively reweighted ridge regression, after eliminating the other
    (base) weights from the equations.
    """
    n_weights = grams.shape[1] - 1
    n_points = grams[:, 0, 0]
    base_idx = np.r_[0:2, TREND_WIDTH:n_weights]
    change_idx = np.r_[2:TREND_WIDTH, n_weights]
    base_gram = grams[:, base_idx[:, None], base_idx]
    cross_gram = grams[:, base_idx[:, None], change_idx]
    change_gram = grams[:, change_idx[:, None], change_idx]

    prior_var = np.empty((len(grams), len(base_idx)))
    prior_var[:, :2] = LEVEL_PRIOR_SCALE**2, SLOPE_PRIOR_SCALE**2
    groups = list(_seasonal_groups(len(base_idx)))
    for group, scale in groups:
        prior_var[:, group] = scale**2
    change_var = np.full(
        (len(grams), len(CHANGEPOINTS)), 2 * CHANGEPOINT_PRIOR_SCALE**2
    )
    noise_var = grams[:, -1, -1] / n_points
    # The last entry is the target's coefficient, -1, so the squared error is one quadratic form.
    weights = np.full(grams.shape[:2], -1.0)

    for _ in range(_EVIDENCE_STEPS):
        noise_var = np.maximum(noise_var, _MIN_NOISE_VARIANCE)[:, None]
        system = _add_to_diagonal(base_gram, noise_var / prior_var)
        inverse = np.linalg.inv(system)
        base_solution = inverse @ cross_gram
        base_solution += inverse @ (cross_gram - system @ base_solution)
        schur_complement = change_gram - cross_gram.transpose(0, 2, 1) @ base_solution
        for _ in range(_LAPLACE_STEPS):
            change_ridge = noise_var / change_var
            system = _add_to_diagonal(schur_complement[:, :-1, :-1], change_ridge)
            changes = np.linalg.solve(system, schur_complement[:, :-1, -1:])[:, :, 0]
            change_var = CHANGEPOINT_PRIOR_SCALE * np.maximum(
                np.abs(changes), _MIN_CHANGE
            )
        weights[:, 2:TREND_WIDTH] = changes
        weights[:, base_idx] = base_weights = -(
            base_solution @ weights[:, change_idx, None]
        )[:, :, 0]
        sse = np.maximum((weights[:, None] @ grams @ weights[:, :, None]).ravel(), 0)

        base_dof = np.clip(1 - inverse.diagonal(0, 1, 2) * noise_var / prior_var, 0, 1)
        change_dof = np.clip(
            1 - np.linalg.inv(system).diagonal(0, 1, 2) * change_ridge, 0, 1
        )
        noise_var = sse / np.maximum(
            n_points - base_dof.sum(axis=1) - change_dof.sum(axis=1), 1
        )
        for group, scale in groups:
            sum_squares = np.square(base_weights[:, group]).sum(axis=1) + scale**2
            prior_var[:, group] = (sum_squares / (base_dof[:, group].sum(axis=1) + 1))[
                :, None
            ]
    return weights[:, :-1], np.sqrt(sse / n_points)


def _seasonal_groups(n_weights: int) -> Iterator[tuple[slice, float]]:
    """Yield each seasonal group's slice (after the level and slope) and default prior scale."""
    start = 2
    for season in SEASONS:
        for size, scale in (
            (2 * season.harmonics, HARMONIC_PRIOR_SCALE),
            (season.slots, OFFSET_PRIOR_SCALE),
        ):
            if size and start < n_weights:
                yield slice(start, start + size), scale
                start += size


def _add_to_diagonal(matrices: np.ndarray, values: np.ndarray) -> np.ndarray:
    matrices = matrices.copy()
    diagonal = np.arange(values.shape[1])
    matrices[:, diagonal, diagonal] += values
    return matrices


def compute_shard_gram_matrices(shards: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each shard's Gram matrix. A cell holds one timestamp's count, mean and variance."""
    cells = shards["cells"]
    days, counts, means, variances = (
        field.to_numpy() for field in cells.flatten().flatten()
    )
    ends = np.cumsum(cells.value_lengths().to_numpy())
    series_stats = (
        shards[name].to_numpy()
        for name in ("first_day", "span_days", "centre", "scale")
    )
    for start, end, first_day, span_days, centre, scale in zip(
        np.r_[0, ends], ends, *series_stats
    ):
        indices = start + np.argsort(days[start:end])
        matrix = np.column_stack(
            [
                design_matrix(days[indices], first_day, span_days),
                (means[indices] - centre) / scale,
            ]
        )
        matrix *= np.sqrt(counts[indices, None])
        gram = matrix.T @ matrix
        gram[-1, -1] += counts[indices] @ (variances[indices] / scale / scale)
        yield gram


def solve_series(grams: list[np.ndarray]) -> pa.Array:
    """Solve each series' Gram matrix for its ``weights`` and ``error``.

    The trend is returned as its value at each knot, which makes it cheap to evaluate.
    """
    sizes = [len(gram) for gram in grams]
    weights = [None] * len(grams)
    errors = np.empty(len(grams))
    for size in set(sizes):
        indices = np.flatnonzero(np.equal(sizes, size))
        solutions, errors[indices] = fit_weights(
            np.stack([grams[index] for index in indices])
        )
        for index, row in zip(indices, solutions):
            weights[index] = np.concatenate(
                [_TREND_BASIS_AT_KNOTS @ row[:TREND_WIDTH], row[TREND_WIDTH:]]
            )
    fields = [pa.array(weights, pa.list_(pa.float64())), pa.array(errors)]
    return pa.StructArray.from_arrays(fields, ["weights", "error"])


def fit_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row with a ``fit`` column per series.

    A series' shards must be contiguous and end with the one marked ``is_last``. A Gram matrix takes
    about 65 kB regardless of the number of points, so matrices are solved in small batches as they
    complete and are never emitted.
    """
    running_gram = 0
    for batch in batches:
        for start in range(0, batch.num_rows, _SHARDS_PER_SOLVE):
            shards = batch.slice(start, _SHARDS_PER_SOLVE)
            completed_grams = []
            for gram, is_last in zip(
                compute_shard_gram_matrices(shards), shards["is_last"].to_pylist()
            ):
                running_gram = running_gram + gram
                if is_last:
                    completed_grams.append(running_gram)
                    running_gram = 0
            if completed_grams:
                series = shards.drop_columns(SHARD_COLUMNS).filter(shards["is_last"])
                yield series.append_column("fit", solve_series(completed_grams))
