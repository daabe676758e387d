"""Upsert, union and join helpers for combining new rows with stored ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchcast.operators.partitions import range_partition_by_row_count

# Maximum number of rows to broadcast: about 10-20 MB of narrow rows.
BROADCAST_ROWS = 100_000


def can_broadcast(count: int) -> bool:
    return count <= BROADCAST_ROWS


def apply_join_hint(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join using the known ``count`` instead of Spark's estimate."""
    return F.broadcast(rows) if can_broadcast(count) else rows.hint("merge")


def null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    """Build a null-safe join condition for DataFrames aliased ``stored`` and ``new``."""
    return [F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]


def upsert(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Upsert ``new`` into ``stored`` on ``keys``. Null keys match each other.

    A new row replaces the entire stored row, so its nulls overwrite stored values. If ``count``,
    the combined row count of both sides, is given, the rows are range-partitioned by ``keys`` and
    the number of partitions is derived from it.
    """
    if count is None:
        unmatched_df = stored.alias("stored").join(
            new.alias("new"), null_safe_join_condition(keys), "left_anti"
        )
        return unmatched_df.unionByName(new)
    source_col = "side of row"
    has_update_col = "key is renewed"
    is_new = F.col(source_col) == "new"
    return (
        range_partition_by_row_count(
            union_with_label({"stored": stored, "new": new}, source_col), keys, count
        )
        .withColumn(has_update_col, F.bool_or(is_new).over(Window.partitionBy(*keys)))
        .filter(is_new | ~F.col(has_update_col))
        .drop(source_col, has_update_col)
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` column with each row's source table name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)
