"""Repartitioning helpers that derive the number of partitions from the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target rows per task. Grouping and sorting this many narrow rows takes a few hundred megabytes.
TASK_ROWS = 400_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Hash-partition about ``count`` rows by ``keys``, averaging at most :data:`TASK_ROWS` per task.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows in one hash
    table. Aggregations and windows whose keys include ``keys`` need no further shuffle.
    """
    if count <= TASK_ROWS:
        return rows.repartition(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores * math.ceil(count / TASK_ROWS / num_cores), *keys)


def range_partition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Like :func:`repartition_by_row_count`, but by range of ``keys``, so each task writes few files.

    Spark makes an extra pass to sample the range boundaries, so ``rows`` should be materialized.
    """
    return rows.repartitionByRange(max(1, math.ceil(count / TASK_ROWS)), *keys)
