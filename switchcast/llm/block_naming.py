"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer ID
(the ``name`` column). Adjacent IDs are then paired and assigned new IDs in the same way, level by
level, until each text is reduced to one. IDs come from byte comparisons, so two texts get the same
final ID if and only if they are equal. Hashes are used only to partition values for sorting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchcast.llm.selection import (
    mark_canonical_rows,
    filter_kept_rows,
    text_hash,
    text_or_empty,
)
from switchcast.llm.skew import HotKeys, look_up
from switchcast.sources.scratch import materialize, materialize_with_metrics

BLOCK_BYTES = 1024
# Values are sorted within buckets. An ID encodes both the bucket and the value's rank within it.
_BUCKETS = 1 << 24
_NO_PARTNER = -1


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group ``docs`` with identical ``text`` after collapsing ASCII whitespace runs to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ID in the group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, the group key ``level`` and
    ``name``, and ``row_hash``. The digest is informational and is not used for matching.

    Null text is treated as empty. A row with a null ID is kept only if its group has no non-null
    ID. Identical rows are all counted, but only one is kept. Texts are never truncated and are
    shuffled once. Other columns are ignored, and empty input produces empty output.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    # Skip single spaces, which make up most whitespace and need no replacement.
    normalised = F.regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )
    texts = docs.select(
        F.struct("doc_id", text_hash().alias("row_hash")).alias("owner"),
        normalised.cast("binary").alias("bytes"),
    ).withColumn("values", _split_into_blocks(F.col("bytes"), block_bytes))
    hashes_df, metrics = materialize_with_metrics(
        texts.select(
            "owner",
            F.sha2("bytes", 256).alias("text_sha256"),
            F.transform("values", lambda block: F.xxhash64(block)).alias("hashes"),
        ),
        most_blocks=F.max(F.size("hashes")),
    )
    hot_keys = HotKeys(
        hashes_df.select(F.explode("hashes").alias("hash")), F.col("hash")
    )
    levels = [_assign_value_ids(_explode_values(texts, F.col("values")), hot_keys)]
    for _ in range(((metrics["most_blocks"] or 1) - 1).bit_length()):
        pairs_df = _explode_values(
            levels[-1].filter(F.size("names") > 1), _pair_adjacent_ids(F.col("names"))
        )
        levels.append(
            _assign_value_ids(pairs_df, HotKeys(pairs_df, F.xxhash64("value")))
        )

    group_keys_df = reduce(
        DataFrame.union, map(_select_fully_reduced, levels, range(len(levels)))
    )
    keyed_df = hashes_df.join(group_keys_df, "owner").select(
        "owner.*", "text_sha256", "level", "name"
    )
    return mark_canonical_rows(keyed_df, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "level",
        "name",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, block_bytes), text_hash())


def _split_into_blocks(data: Column, block_bytes: int) -> Column:
    """Split ``data`` into blocks; the last may be shorter. Empty input yields one empty block."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
    )
    return F.transform(starts, lambda start: F.substring(data, start, block_bytes))


def _pair_adjacent_ids(ids: Column) -> Column:
    def get_pair(index: Column) -> Column:
        return F.array(
            F.get(ids, index), F.coalesce(F.get(ids, index + 1), F.lit(_NO_PARTNER))
        )

    return F.transform(F.sequence(F.lit(0), F.size(ids) - 1, F.lit(2)), get_pair)


def _explode_values(texts: DataFrame, values: Column) -> DataFrame:
    """Return one row per value. An outer explode avoids a filter that would re-evaluate them."""
    return texts.select("owner", F.posexplode_outer(values).alias("position", "value"))


def _assign_value_ids(values_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each value with its ID and collect each owner's IDs, in order, into ``names``.

    A hot value is salted across many buckets, so it initially gets many IDs. One representative row
    per bucket retains the value, so that only those few rows are needed to find its smallest ID.
    """
    value_hash = F.xxhash64("value")
    salted_df = hot_keys.scatter(values_df, value_hash, F.xxhash64("owner", "position"))
    bucketed_df = salted_df.withColumn(
        "bucket", F.pmod(F.xxhash64("value", "salt"), F.lit(_BUCKETS))
    )
    window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.dense_rank().over(window).cast("long") * _BUCKETS + F.col("bucket")
    ids_df = bucketed_df.withColumn("name", value_id)
    if hot_keys:
        is_representative = F.col("crowded") & (
            F.rank().over(window) == F.row_number().over(window)
        )
        representative_value = F.when(is_representative, F.col("value")).alias("value")
        ids_df = materialize(
            ids_df.select("owner", "position", "name", representative_value)
        )
        canonical_ids_df = ids_df.filter(F.isnotnull("value")).select(
            "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
        )
        ids_df = look_up(ids_df.drop("value"), canonical_ids_df, ["name"], "left")
        ids_df = ids_df.withColumn("name", F.coalesce("agreed", "name"))
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "name")))["name"]
    return materialize(ids_df.groupBy("owner").agg(ordered_ids.alias("names")))


def _select_fully_reduced(texts: DataFrame, level: int) -> DataFrame:
    return texts.filter(F.size("names") == 1).select(
        "owner", F.lit(level).alias("level"), F.get("names", 0).alias("name")
    )
