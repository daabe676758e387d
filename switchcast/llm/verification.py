"""Exact weighted Jaccard verification of candidate text pairs, in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.batches import unpack_arrays
from switchcast.llm.skew import look_up
from switchcast.sources.scratch import materialize

# Approximate limits for each of a tile's two blocks: bytes of shingle hashes, which bounds task
# memory, and number of texts, which bounds the comparisons per task.
TILE_BYTES, TILE_TEXTS = 2 << 20, 128


def verify_candidate_pairs(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare each probe node (``probes`` is true) with the nodes in its ``group`` sharing a ``key``.

    ``candidates`` has one row per group, node and key. Nodes with the same ``label`` are already
    connected and are not compared. Returns edges from a probe ``a`` to a node ``b``: a subset of
    the pairs that reach the threshold, sufficient to produce the same connected components.

    A group's probes and non-probes are each split into blocks (the ``side`` column). A tile pairs
    a probe block with any one block, so a huge group with few probes takes linear work,
    distributed over many tasks.
    """
    nodes = materialize(
        candidates.groupBy("group", "node", "size", "label", "probes").agg(
            F.collect_list("key").alias("keys")
        )
    )

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.col("size")).otherwise(0))
        num_texts = F.count_if(condition)
        return F.least(
            F.ceil(F.greatest(total_bytes / TILE_BYTES, num_texts / TILE_TEXTS)),
            num_texts,
        )

    is_probe = F.col("probes")
    block_counts = nodes.groupBy("group").agg(
        count_blocks(is_probe).alias("probe_sides"),
        count_blocks(~is_probe).alias("other_sides"),
    )
    node_hash = F.xxhash64("node")
    num_probe_blocks = F.col("probe_sides")
    block_id = F.when(is_probe, F.pmod(node_hash, "probe_sides")).otherwise(
        num_probe_blocks + F.pmod(node_hash, "other_sides")
    )
    num_partners = F.when(is_probe, num_probe_blocks + F.col("other_sides")).otherwise(
        num_probe_blocks
    )
    tiled = (
        look_up(nodes, block_counts.filter(F.col("probe_sides") > 0), ["group"])
        .join(
            vectors.select("node", "own_weight", "total_weight", "shingles", "weights"),
            "node",
        )
        .withColumn("side", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("side", "partner"), "high": F.greatest("side", "partner")}
        )
    )
    return tiled.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _verify_tile(tile, threshold), "a long, b long"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, own_weight, total_weight, block_ids = (
        tile[column].to_numpy()
        for column in ("node", "own_weight", "total_weight", "side")
    )
    labels = tile["label"].to_numpy().copy()
    in_high_block = block_ids == tile["high"][0].as_py()
    shingles, offsets = unpack_arrays(tile["shingles"], np.uint64)
    weights, _ = unpack_arrays(tile["weights"], np.float32)
    vocabulary, term_ids = np.unique(shingles, return_inverse=True)
    probe_weights = np.zeros(len(vocabulary), np.float32)

    key_lists = tile["keys"].combine_chunks()
    keys = key_lists.values.to_numpy()
    key_offsets = key_lists.offsets.to_numpy()
    key_order = np.argsort(keys)
    sorted_keys = keys[key_order]
    key_rows = key_lists.value_parent_indices().to_numpy()[key_order]

    sources, targets = [], []
    for probe in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        probe_keys = keys[key_offsets[probe] : key_offsets[probe + 1]]
        key_matches = _concat_ranges(
            sorted_keys.searchsorted(probe_keys),
            sorted_keys.searchsorted(probe_keys, "right"),
        )
        candidates = np.unique(key_rows[key_matches])
        # Upper bound: the intersection cannot exceed the weight either text shares with the corpus.
        max_overlap = np.minimum(
            total_weight[candidates] - own_weight[candidates],
            total_weight[probe] - own_weight[probe],
        )
        can_match = max_overlap >= threshold * (
            total_weight[candidates] + total_weight[probe] - max_overlap
        )
        candidates = candidates[
            can_match
            & in_high_block[candidates]
            & (labels[candidates] != labels[probe])
        ]
        if not len(candidates):
            continue

        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_indices = _concat_ranges(offsets[candidates], offsets[candidates + 1])
        probe_weights[term_ids[probe_slice]] = weights[probe_slice]
        overlaps = np.minimum(
            probe_weights[term_ids[candidate_indices]], weights[candidate_indices]
        )
        probe_weights[term_ids[probe_slice]] = 0
        lengths = offsets[candidates + 1] - offsets[candidates]
        intersection = np.add.reduceat(
            overlaps, np.cumsum(lengths) - lengths, dtype=np.float64
        )
        matches = candidates[
            intersection
            >= threshold
            * (total_weight[candidates] + total_weight[probe] - intersection)
        ]

        merged_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[probe]
        sources += [nodes[probe]] * len(first_indices)
        targets += nodes[matches[first_indices]].tolist()
    return pa.table(
        {"a": pa.array(sources, pa.int64()), "b": pa.array(targets, pa.int64())}
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
