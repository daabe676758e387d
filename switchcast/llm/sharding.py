"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Follows Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003). First
sample how many rows each source partition sends to each target under a uniform permutation. Each
source then permutes its rows and sends those counts, and each target permutes what it receives.

Only a narrow row key (the ``ticket`` column) is permuted and exchanged, so full rows are shuffled
just once, to join with their assigned slots. Both keys and rows are processed with Spark built-in
functions only. The matrix is sampled from row counts.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchcast.sources.scratch import materialize

# Caps the dimensions of the broadcast matrix, unless there are more shards than this.
MAX_PARTITIONS = 1024
# Maximum row keys per task for a shuffle hash join. Above this, fall back to a sort-merge join.
MAX_HASHED_ROWS = 1_000_000


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, contiguous position within its shard.

    Shard sizes differ by at most one row, with larger shards first, and every such assignment is
    equally likely. Each shard consists of target partitions that cover ranges of its slots, so no
    task has to hold a whole shard. ``df`` is evaluated more than once and must be deterministic.

    Every row gets a unique slot, regardless of its contents. If ``key_col`` is unique, the result
    depends only on the keys and the seed. With null or duplicate keys it is still uniform, but
    depends on the input partitioning and order. Existing ``shard`` and ``slot`` columns are replaced,
    other columns pass through unchanged, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_rows = df.drop("shard", "slot").select(
        F.col(key_col).alias("ticket"), F.struct("*").alias("row")
    )
    n_rows, n_distinct_keys = keyed_rows.agg(
        F.count(F.lit(1)), F.count_distinct("ticket")
    ).first()
    if n_distinct_keys < n_rows:
        keyed_rows = materialize(
            keyed_rows.withColumn("ticket", F.monotonically_increasing_id())
        )
    assignments = _assign_random_slots(
        keyed_rows.select("ticket"), n_rows, n_shards, seed
    )
    if n_rows <= MAX_HASHED_ROWS * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        assignments = assignments.hint("shuffle_hash")
    return keyed_rows.join(assignments, "ticket").select("row.*", "shard", "slot")


def _assign_random_slots(
    row_keys: DataFrame, n_rows: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each of ``n_rows`` distinct row keys."""
    spark = row_keys.sparkSession
    # The cube root keeps the matrix much smaller than the data while still giving many partitions.
    n_partitions = min(max(math.ceil(n_rows ** (1 / 3)), 1), MAX_PARTITIONS)
    targets = _plan_target_partitions(
        n_rows, n_shards, max(n_partitions // n_shards, 1)
    )
    n_partitions = max(min(n_partitions, MAX_PARTITIONS**2 // len(targets)), 1)

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(f"{salt} {seed}"), "ticket")

    row_keys = row_keys.withColumn(
        "partition", F.pmod(seeded_hash("partition"), F.lit(n_partitions))
    )
    partition_sizes = dict(row_keys.groupBy("partition").count().collect())
    matrix = sample_communication_matrix(
        [partition_sizes.get(partition, 0) for partition in range(n_partitions)],
        [target["size"] for target in targets],
        np.random.default_rng(seed % 2**64),
    )
    first_ranks = (np.cumsum(matrix, axis=1) - matrix).tolist()
    routing_table = _create_literal_table(
        spark, first_ranks, "array<long>", "partition", "first_ranks"
    )
    slot_offsets = _create_literal_table(
        spark, targets, "struct<shard:int,first_slot:long>", "target", "place"
    )

    def random_rank(partition_col: str, salt: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(partition_col).orderBy(seeded_hash(salt), "ticket")
            )
            - 1
        )

    routed_keys = (
        row_keys.withColumn("rank", random_rank("partition", "send"))
        .join(F.broadcast(routing_table), "partition")
        .select("ticket", _find_target_by_rank(len(targets)).alias("target"))
    )
    ranked_keys = routed_keys.withColumn("rank", random_rank("target", "receive"))
    return ranked_keys.join(F.broadcast(slot_offsets), "target").select(
        "ticket",
        "place.shard",
        (F.col("place.first_slot") + F.col("rank")).alias("slot"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. Files read in name order give slot order."""
    sorted_rows = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    source_sizes: list[int], target_sizes: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each source sends to each target under a uniform random permutation."""
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    capacities = list(target_sizes)
    for source, n_unsent in enumerate(source_sizes):
        remaining_capacity = sum(capacities)
        for target, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[source, target] = n_sent = sample_hypergeometric(
                capacity, remaining_capacity, n_unsent, rng
            )
            capacities[target] -= n_sent
            n_unsent -= n_sent
    return matrix


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample from a hypergeometric distribution, without NumPy's limit of a billion items.

    Uses inverse transform sampling, omitting outcomes whose probability is negligible in double
    precision relative to that of the mean.
    """
    low = max(0, n_draws - n_bad)
    high = min(n_good, n_draws)
    if low == high:
        return low
    mean = n_draws * n_good / (n_good + n_bad)
    half_width = 10 * math.sqrt(mean) + 40
    low = max(low, int(mean - half_width))
    high = min(high, int(mean + half_width))
    k = np.arange(low, high, dtype=np.float64)
    log_ratios = np.log(
        (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    )
    log_pmf = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return low + int(np.searchsorted(cdf, rng.random() * cdf[-1]))


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _plan_target_partitions(
    n_rows: int, n_shards: int, targets_per_shard: int
) -> list[dict[str, int]]:
    targets = []
    for shard, shard_size in enumerate(_split_evenly(n_rows, n_shards)):
        sizes = _split_evenly(shard_size, targets_per_shard)
        for size, first_slot in zip(sizes, accumulate(sizes, initial=0)):
            targets.append({"shard": shard, "first_slot": first_slot, "size": size})
    return targets


def _create_literal_table(
    spark: SparkSession, items: list, element_type: str, *col_names: str
) -> DataFrame:
    """Build a (position, value) DataFrame from ``items`` without running Python on the executors."""
    values = F.from_json(F.lit(json.dumps(items)), f"array<{element_type}>")
    return spark.range(0, 1, 1, 1).select(F.posexplode(values).alias(*col_names))


def _find_target_by_rank(n_targets: int) -> Column:
    """Binary search for the last target whose first rank is at most the row's rank."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get("first_ranks", index + step) <= F.col("rank")
        return F.when(can_advance, index + step).otherwise(index)

    steps = [F.lit(1 << bit) for bit in reversed(range(n_targets.bit_length()))]
    return F.aggregate(F.array(*steps), F.lit(0), advance)
