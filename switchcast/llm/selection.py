"""Select the canonical row of each group and apply keep/drop decisions to documents.

Decisions are narrow rows without text. They identify a document by ``doc_id`` and ``row_hash``, a
hash of the decision's inputs, so rows with a null or duplicate id can still be distinguished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.skew import broadcast_if_small, look_up
from switchcast.sources.scratch import materialize, materialize_with_metrics


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return the ``row_hash`` for decisions that depend only on the text."""
    return F.xxhash64(text_or_empty())


def mark_canonical_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, which is true for exactly one row per group.

    The canonical row is the one with the smallest ``doc_id``. Null ids sort last, and ties are
    broken arbitrarily.
    """
    df = materialize(df.withColumn("row_number", F.monotonically_increasing_id()))
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_number"))
    groups = df.groupBy(*group_cols).agg(
        canonical["doc_id"].alias("keep_id"),
        canonical["row_number"].alias("keep_row"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return (
        look_up(df, groups, group_cols)
        .withColumn("kept", F.col("row_number") == F.col("keep_row"))
        .drop("row_number", "keep_row")
    )


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, row_hash: Column
) -> DataFrame:
    """Return the ``docs`` marked as ``kept`` in ``decisions``, with all of their columns.

    Rows with the same id and hash but mixed decisions are deduplicated to one row. When few rows
    are dropped, a broadcast join avoids shuffling the texts. Otherwise the shuffle key includes the
    id, which spreads duplicate texts evenly across partitions.
    """
    drop_keys, metrics = materialize_with_metrics(
        decisions.groupBy("doc_id", "row_hash")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
        .select(F.struct("doc_id", "row_hash").alias("key"), "one_stays"),
        losses=F.count(F.lit(1)),
        repeats=F.count_if("one_stays"),
    )
    keyed_docs = docs.select(
        F.struct("doc_id", row_hash.alias("row_hash")).alias("key"),
        F.struct("*").alias("row"),
    )
    kept_docs = keyed_docs.join(
        broadcast_if_small(drop_keys, metrics["losses"]), "key", "left_anti"
    )
    if metrics["repeats"]:
        duplicate_keys = broadcast_if_small(
            drop_keys.filter("one_stays"), metrics["repeats"]
        )
        deduplicated = keyed_docs.join(
            duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        kept_docs = kept_docs.union(deduplicated)
    return kept_docs.select("row.*")
