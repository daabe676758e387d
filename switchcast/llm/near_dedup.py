"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first. Texts that match on an LSH band of consistent weighted samples
are candidates, and a candidate pair becomes an edge if its exact weighted Jaccard similarity meets
the threshold. Clusters are the connected components of the resulting graph.

Candidate pairs are never materialized. Each member of an LSH bucket is first compared with the
bucket's representative (``hub``), which resolves a group of duplicates in linear time. Members left
outside the hub's cluster are then compared with their remaining candidates, in tiles of bounded
size, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.llm.batches import slice_batches
from switchcast.llm.components import connected_components, remap_nodes
from switchcast.llm.selection import (
    mark_canonical_rows,
    filter_kept_rows,
    text_hash,
    text_or_empty,
)
from switchcast.llm.shingles import (
    TfIdfWeighting,
    read_vectors,
    compute_weighted_shingles,
)
from switchcast.llm.skew import LookupTable, look_up
from switchcast.llm.verification import verify_candidate_pairs
from switchcast.llm.weighted_sampling import WeightedSampler
from switchcast.sources.scratch import materialize, materialize_with_metrics

# Weights are stored as floats; this tolerance ensures a pair exactly at the threshold still matches.
_ROUNDING_TOLERANCE = 1e-6
# Fixed overhead added to each text's byte size, so that blocks of tiny texts also stay bounded.
_TEXT_OVERHEAD = 100


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    weighting: TfIdfWeighting = TfIdfWeighting(),
    bands: int = 30,
    rows: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size``, ``kept`` and
    ``row_hash``. With the defaults, the false negative rate at the threshold is 7 in a million.

    Text is split on whitespace and lowercased. A text shorter than the shingle size becomes a
    single shingle, and all null and blank texts form one cluster. Document frequencies count exact
    duplicates once. A row with a null id is kept only if its cluster has no non-null id. Duplicate
    rows are all counted, but only one is kept. Texts are not truncated, other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold *= 1 - _ROUNDING_TOLERANCE
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    size = (F.octet_length(text_or_empty()) + _TEXT_OVERHEAD).alias("size")
    hashed_df = docs.select("doc_id", text_hash().alias("row_hash"), digest, size)
    members_df, metrics = materialize_with_metrics(
        mark_canonical_rows(hashed_df, ["digest"]),
        n_texts=F.count_if("kept"),
        n_bytes=F.sum(F.when(F.col("kept"), F.col("size"))),
    )
    unique_texts_df = filter_kept_rows(
        docs.select("doc_id", "text"), members_df, text_hash()
    )
    unique_texts_df = unique_texts_df.select(digest, text_or_empty().alias("text"))
    with _eager_shuffle_cleanup(docs.sparkSession):
        vectors_df = compute_weighted_shingles(
            unique_texts_df,
            metrics["n_texts"],
            metrics["n_bytes"] or 0,
            weighting,
            threshold,
        )
        vectors_df = materialize(
            vectors_df.withColumn("node", F.monotonically_increasing_id())
        )

    edges_df = _find_similarity_edges(
        vectors_df,
        _compute_band_keys(vectors_df, WeightedSampler(bands, rows, seed)),
        threshold,
    )
    clusters_df = vectors_df.join(connected_components(edges_df), "node").select(
        "digest", "component"
    )
    clustered_df = look_up(
        members_df.select("doc_id", "row_hash", "digest"),
        clusters_df,
        ["digest"],
        "left",
    )
    cluster_key = F.coalesce(F.col("component").cast("string").cast("binary"), "digest")
    marked_df = mark_canonical_rows(
        clustered_df.select("doc_id", "row_hash", cluster_key.alias("key")), ["key"]
    )
    return marked_df.select(
        "doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
        "row_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one unmodified row per cluster, as selected by :func:`find_near_duplicates`."""
    return filter_kept_rows(docs, find_near_duplicates(docs, **options), text_hash())


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files right after a checkpoint, not at a later garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _compute_band_keys(vectors_df: DataFrame, sampler: WeightedSampler) -> DataFrame:
    """Return each node's LSH band ``keys`` and the fraction of its weight unique to that text."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            unique_elements = [
                np.frombuffer(d.as_py(), np.uint64, 1) for d in batch["digest"]
            ]
            unique_weights = batch["own_weight"].to_numpy().astype(np.float32)
            keys = []
            for (shingles, weights), element, weight in zip(
                read_vectors(pa.table(batch)), unique_elements, unique_weights
            ):
                # Shingles unique to this text are sampled as one element with their total weight.
                if weight:
                    shingles = np.append(shingles, element)
                    weights = np.append(weights, weight)
                keys.append(sampler.band_keys(shingles, weights))
            projected_batch = batch.select(["node", "own_share", "size"])
            yield projected_batch.append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            )

    with_stats_df = vectors_df.withColumns(
        {
            "own_share": F.col("own_weight") / F.col("total_weight"),
            "size": F.length("shingles"),
        }
    )
    return materialize(
        with_stats_df.mapInArrow(
            compute_signatures,
            "node long, own_share double, size int, keys array<long>",
        )
    )


def _find_similarity_edges(
    vectors_df: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    """Return verified edges with the same connected components as all verified candidate pairs."""
    entries_df = signatures_df.select(
        "node", "own_share", "size", F.explode("keys").alias("key")
    )
    # The hub is the text with the lowest fraction of unique weight, as it is most likely the original.
    hub = F.min(F.struct("own_share", "node"))["node"]
    buckets_df = entries_df.groupBy("key").agg(
        hub.alias("hub"), F.count(F.lit(1)).alias("members")
    )
    entries_df = materialize(
        look_up(
            entries_df.drop("own_share"),
            buckets_df.filter(F.col("members") > 1),
            ["key"],
        )
    )

    def verify_candidates(
        candidates_df: DataFrame, group_col: str, label: Column, is_probe: Column
    ) -> DataFrame:
        labeled_df = candidates_df.select(
            F.col(group_col).alias("group"),
            "node",
            "size",
            "key",
            label.alias("label"),
            is_probe.alias("probes"),
        )
        return materialize(verify_candidate_pairs(labeled_df, vectors_df, threshold))

    is_hub = F.col("node") == F.col("hub")
    hub_edges_df = verify_candidates(entries_df, "hub", F.col("node"), is_hub)

    node_mapping = LookupTable(
        hub_edges_df.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to"))
    )
    unresolved_df = entries_df.filter(~is_hub & (F.col("members") > 2)).withColumn(
        "known", F.col("node")
    )
    unresolved_df = remap_nodes(
        remap_nodes(unresolved_df, "known", node_mapping), "hub", node_mapping
    )
    remaining_edges_df = verify_candidates(
        unresolved_df, "hub", F.col("known"), F.col("known") != F.col("hub")
    )
    return hub_edges_df.union(remaining_edges_df)
