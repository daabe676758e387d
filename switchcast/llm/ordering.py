"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchcast.sources.scratch import materialize, create_small_df

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def add_row_numbers(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based ``number`` column ordered by ``sort_cols``. Ties are broken arbitrarily.

    The sorted range partitions are checkpointed before they are counted, so task retries cannot
    change the numbering. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("range_id", F.shiftright("number", _ROW_BITS))
    partition_sizes = sorted(indexed_df.groupBy("range_id").count().collect())
    partition_starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        StructType.fromDDL("range_id long, range_shift long"),
        [
            (index, start - (index << _ROW_BITS))
            for (index, _), start in zip(partition_sizes, partition_starts)
        ],
    )
    return (
        indexed_df.join(F.broadcast(offsets_df), "range_id")
        .withColumn("number", F.col("number") + F.col("range_shift"))
        .drop("range_id", "range_shift")
    )
