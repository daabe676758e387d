from datetime import timedelta
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from switchcast import schemas
from switchcast.operators.baselines import clipped_baseline
from switchcast.operators.chunks import assign_balanced_chunks
from switchcast.operators.load_shapes import cluster_shapes, compute_load_shapes
from switchcast.operators.series import build_volume_series
from switchcast.operators.settings import build_settings_maps
from switchcast.operators.terminals import detect_excess_failures
from switchcast.queries import patterns
from switchcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    parse_ts,
    connect_duckdb,
    make_df,
    collect_rows,
    total,
    trx,
    write_tables,
)


def daily(volumes, **tags) -> list[tuple]:
    return [
        total(parse_ts("2023-01-01") + timedelta(day), n, **tags)
        for day, n in enumerate(volumes)
    ]


@pytest.fixture(scope="module")
def ties_dir(tmp_path_factory) -> str:
    """Write every two-level series of 10 or 11 days; many have splits with tied costs."""
    sequences = [*product([1, 2], repeat=11), *product([10**12, 10**12 + 1], repeat=10)]
    sequences += [
        (1, 1, 1, 1, 1, 1, 1, 3, 3, 2),
        (0, 0, 0, 0, 0, 0, 0, 1, 1, 2),
        (1, 1, 1, 1, 1) * 3,
    ]
    rows = [
        row for sequence in sequences for row in daily(sequence, fitur=str(sequence))
    ]
    return write_tables(tmp_path_factory.mktemp("ties"), summary_daily=rows)


def reference_segments(days: list[tuple]) -> list[list[tuple]]:
    def cost(segment):
        return sum(y * y for _, y in segment) - Fraction(
            sum(y for _, y in segment) ** 2, len(segment)
        )

    splits = [(cost(days[:k]) + cost(days[k:]), k) for k in range(5, len(days) - 4)]
    if not splits or min(splits)[0] >= Fraction(3, 5) * cost(days):
        return [days]
    return reference_segments(days[: min(splits)[1]]) + reference_segments(
        days[min(splits)[1] :]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "ties_dir"])
def test_level_shifts_match_exact_binary_segmentation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feature_series = connect_duckdb(data_dir).execute("""
        SELECT fitur, list((day, y) ORDER BY day)
        FROM (
            SELECT fitur, trx_date::DATE AS day, sum(total_trx) AS y
            FROM summary_daily WHERE isocode = 210 GROUP BY ALL
        )
        WHERE fitur IS NOT NULL AND day IS NOT NULL AND y IS NOT NULL GROUP BY ALL
    """)
    expected = [
        (
            fitur,
            segment[0][0],
            segment[-1][0],
            len(segment),
            sum(y for _, y in segment) / len(segment),
        )
        for fitur, days in feature_series.fetchall()
        for segment in reference_segments(days)
    ]
    assert_same_rows(patterns.level_shifts(spark, data_dir), expected)


def test_sigma_clipping_iterates_and_keeps_values_at_threshold(spark):
    at_threshold = [7] * 9 + [987_654_321_987]
    with_masked_outlier = [10] * 30 + [100, 10_000]
    summary_df = make_df(
        spark,
        schemas.SUMMARY,
        daily(at_threshold, fitur="limit") + daily(with_masked_outlier),
    )
    assert_same_rows(
        clipped_baseline(build_volume_series(summary_df)).drop("is_success", "slot"),
        [
            ("limit", 10, 10, 0, sum(at_threshold) / 10, max(at_threshold)),
            ("cash", 32, 30, 2, 10.0, 10),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_load_shapes_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    volumes = connect_duckdb(data_dir).execute("""
        SELECT fitur, hour(trx_date) * 2 + minute(trx_date) // 30 AS slot, sum(total_trx) AS volume
        FROM summary_daily WHERE isocode = 210 AND total_trx > 0 GROUP BY ALL
    """)
    pivot_pdf = (
        volumes.df()
        .dropna()
        .pivot(index="fitur", columns="slot", values="volume")
        .fillna(0)
    )
    pivot_pdf = pivot_pdf[pivot_pdf.sum(axis=1) >= 500]
    shapes_pdf = pivot_pdf.div(pivot_pdf.sum(axis=1), axis=0)
    clusters_df = patterns.load_shape_clusters(spark, data_dir)
    result_pdf = clusters_df.toPandas().set_index("fitur").sort_index()

    assert dict(result_pdf.total_trx) == dict(pivot_pdf.sum(axis=1))
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3}
    centroids = shapes_pdf.groupby(result_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(shapes_pdf.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shapes_pdf)), result_pdf.cluster_id]
    np.testing.assert_allclose(result_pdf.distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-6)


def test_clusters_do_not_depend_on_row_order(spark, sample_dir):
    shapes_df = compute_load_shapes(Workspace(spark, sample_dir).read("summary_daily"))
    assert_same_rows(
        cluster_shapes(shapes_df.repartition(5)), cluster_shapes(shapes_df)
    )


def test_each_distinct_shape_gets_own_cluster_when_fewer_than_k(spark):
    volumes = {
        "a": ("10:00", 500),
        "b": ("10:29", 900),
        "c": ("23:30", 700),
        "d": ("01:00", 499),
    }
    summary_df = make_df(
        spark, schemas.SUMMARY, [total(*v, fitur=name) for name, v in volumes.items()]
    )
    expected = [("a", 500, 1, 0.0), ("b", 900, 1, 0.0), ("c", 700, 0, 0.0)]
    assert_same_rows(cluster_shapes(compute_load_shapes(summary_df)), expected)


@pytest.mark.parametrize(
    ("values", "chunks", "sizes"),
    [
        (range(10), 3, [4, 3, 3]),
        (range(2), 3, [1, 1]),
        ([1] + [5] * 1000 + [9], 4, [251, 251, 250, 250]),
    ],
)
def test_remainder_rows_are_assigned_to_first_chunks(spark, values, chunks, sizes):
    df = make_df(spark, "n int", [(n,) for n in values]).repartition(3)
    chunk_ids = [chunk_id for chunk_id, size in enumerate(sizes) for _ in range(size)]
    assert_same_rows(assign_balanced_chunks(df, ["n"], chunks), zip(values, chunk_ids))


def test_chunk_count_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        assign_balanced_chunks(spark.range(1), ["id"], 0)


def test_settings_map_keeps_latest_value_per_key(spark):
    rows = [
        (2, "g", "k", None),
        (1, "g", "k", "old"),
        (3, "g", "K", "v"),
        (4, None, "k", "v"),
    ]
    maps_df = build_settings_maps(make_df(spark, schemas.JOB_SETTINGS, rows))
    assert [tuple(row) for row in maps_df.collect()] == [("g", {"k": None, "K": "v"})]


def test_terminals_are_not_flagged_for_bank_wide_outage(spark):
    outage = [trx("09:00", "91", terminal=1)] * 50
    outage += [trx("09:00", "91", terminal=n) for n in range(2, 7)]
    normal = [trx("10:00", terminal=n) for n in range(1, 200)]
    faulty = [trx("10:00", "91", terminal=200)] * 6
    flagged_df = detect_excess_failures(
        make_df(spark, schemas.TRANSACTION, outage + normal + faulty)
    )
    assert [row[:3] for row in collect_rows(flagged_df)] == [(200, 6, 6)]
