"""Tests that fitting keeps only a few series' matrices in memory, regardless of series per task."""

import tracemalloc

import pyarrow as pa

from switchcast.forecasting import kernels


def make_shard(name: int, days=(0.0, 9.3, 20.0), is_last=True) -> dict:
    cells = [
        {"day": day, "count": 1, "mean": name + day, "variance": 0.0} for day in days
    ]
    stats = {
        "first_day": 0.0,
        "span_days": 20.0,
        "centre": name + 10.0,
        "scale": name + 20.0,
    }
    return {"name": name, "cells": cells, "is_last": is_last, **stats}


def fit(*batches: list[dict]) -> pa.Table:
    return pa.Table.from_batches(
        kernels.fit_series(map(pa.RecordBatch.from_pylist, batches))
    )


def measure_peak_bytes(num_series: int) -> int:
    shards = [make_shard(name) for name in range(num_series)]
    tracemalloc.start()
    try:
        assert fit(shards)["name"].to_pylist() == list(range(num_series))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_series_count():
    assert measure_peak_bytes(640) < 1.2 * measure_peak_bytes(128)


def test_series_can_span_multiple_batches():
    shards = [
        make_shard(1),
        make_shard(2, [0.0], False),
        make_shard(2, [9.3], False),
        make_shard(2, [20.0]),
        make_shard(3),
    ]
    split_result = fit(shards[:2], shards[2:3], shards[3:])
    assert split_result["name"].to_pylist() == [1, 2, 3]
    assert split_result.equals(fit(shards[:1], shards[1:]))
