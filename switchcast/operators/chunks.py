"""Split an ordered table into contiguous chunks of nearly equal size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.sources.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def assign_balanced_chunks(
    df: DataFrame, order_by: Sequence[str], num_chunks: int
) -> DataFrame:
    """Add a zero-based ``chunk`` column. If rows do not divide evenly, early chunks get one extra.

    Works like ``ntile`` without moving all rows to a single partition. Rows are range-partitioned
    and sorted, and a row's global position is its index in its partition plus the sizes of the
    preceding partitions. A tie-breaker lets rows with equal sort keys span several partitions.
    """
    if num_chunks < 1:
        raise ValueError(f"the number of chunks must be at least 1, got {num_chunks}")

    indexed_df = materialize(
        df.withColumn("tie_breaker", F.monotonically_increasing_id())
        .orderBy(*order_by, "tie_breaker")
        .select(*df.columns, F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    ]
    *offsets, total_rows = accumulate(ordered_sizes, initial=0)

    partition_offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )
    position = partition_offsets[partition_id] + F.col("place") % (1 << _ROW_BITS)
    chunk_size, remainder = divmod(total_rows, num_chunks)
    chunk = F.when(
        position < remainder * (chunk_size + 1),
        F.call_function("div", position, F.lit(chunk_size + 1)),
    ).otherwise(F.call_function("div", position - remainder, F.lit(max(chunk_size, 1))))
    return indexed_df.select(*df.columns, chunk.cast("int").alias("chunk"))
