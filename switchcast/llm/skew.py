"""Skew-resistant joins that use broadcasting or hot-key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.sources.scratch import materialize_with_metrics

# Maximum number of rows to broadcast, assuming a few fixed-width columns per row.
BROADCAST_ROWS = 100_000
# Maximum number of keys to salt. Any key beyond this limit has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
CROWDED_FROM_ROWS = 128


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    rows, metrics = materialize_with_metrics(rows, rows_seen=F.count(F.lit(1)))
    return rows, metrics["rows_seen"]


def broadcast_if_small(table: DataFrame, size: int) -> DataFrame:
    return F.broadcast(table) if size <= BROADCAST_ROWS else table


class HotKeys:
    """The most frequent values of a hashed key. A hot key with n rows gets about sqrt(n) salts."""

    def __init__(self, rows: DataFrame, key_hash: Column) -> None:
        key_counts = rows.groupBy(key_hash.alias("crowd_hash")).count()
        hot_keys = key_counts.filter(F.col("count") >= CROWDED_FROM_ROWS)
        top_keys = hot_keys.orderBy(F.desc("count"), "crowd_hash").limit(MAX_HOT_KEYS)
        self._ways, self._size = checkpoint_and_count(
            top_keys.select("crowd_hash", F.ceil(F.sqrt("count")).alias("crowd_ways"))
        )

    def __bool__(self) -> bool:
        return self._size > 0

    def scatter(self, rows: DataFrame, key_hash: Column, row_hash: Column) -> DataFrame:
        """Add the hot-key flag ``crowded`` and a ``salt``, which is 0 for keys that are not hot."""
        return self._with_ways(rows, key_hash).select(
            *rows.columns,
            (F.col("crowd_ways") > 1).alias("crowded"),
            F.pmod(row_hash, "crowd_ways").alias("salt"),
        )

    def replicate(self, table: DataFrame, key_hash: Column) -> DataFrame:
        """Replicate each row once for every ``salt`` that :meth:`scatter` can assign to its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("crowd_ways") - 1))
        return self._with_ways(table, key_hash).select(
            *table.columns, salts.alias("salt")
        )

    def _with_ways(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        if not self:
            return rows.withColumn("crowd_ways", F.lit(1).cast("long"))
        joined = rows.join(
            F.broadcast(self._ways), key_hash == F.col("crowd_hash"), "left"
        )
        return joined.withColumn("crowd_ways", F.coalesce("crowd_ways", F.lit(1)))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, salting the hot keys of ``rows``.

    Detecting hot keys scans ``rows``; pass ``hot_keys`` if they are available from a cheaper source.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = HotKeys(rows, key_hash) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(table, list(keys), how)
    salted_rows = hot_keys.scatter(rows, key_hash, F.xxhash64(*rows.columns)).drop(
        "crowded"
    )
    return salted_rows.join(
        hot_keys.replicate(table, key_hash), [*keys, "salt"], how
    ).drop("salt")


class LookupTable:
    """A checkpointed table with a known row count, a few fixed-width columns and one row per key."""

    def __init__(self, rows: DataFrame, size: int | None = None) -> None:
        self.rows, self.size = (
            checkpoint_and_count(rows) if size is None else (rows, size)
        )

    def renamed(self, **names: str) -> LookupTable:
        columns = [names.get(column, column) for column in self.rows.columns]
        return LookupTable(self.rows.toDF(*columns), self.size)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Use a broadcast join if the table is small, and a salted join otherwise."""
        if self.size <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(rows, self.rows, keys, how)


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` that is used only once."""
    return LookupTable(table).join_to(rows, keys, how)
