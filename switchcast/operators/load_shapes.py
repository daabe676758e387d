"""Cluster features by the shape of their intraday load."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from switchcast.functions.outcomes import is_response
from switchcast.functions.timegrid import SLOTS_PER_DAY, slot_of_day
from switchcast.sources.scratch import materialize, materialize_with_metrics

_SHAPES_PER_PARTITION = 100_000


def compute_load_shapes(summary: DataFrame, min_total: int = 500) -> DataFrame:
    """Compute ``total_trx`` and per-slot shares for features with at least ``min_total`` responses."""
    slots_df = (
        summary.filter(is_response() & (F.col("total_trx") > 0))
        .dropna(subset=["trx_date", "fitur"])
        .groupBy("fitur", slot_of_day("trx_date").alias("slot"))
        .agg(F.sum("total_trx").alias("volume"))
    )
    features_df = slots_df.groupBy("fitur").agg(
        F.sum("volume").alias("total_trx"),
        F.map_from_entries(F.collect_list(F.struct("slot", "volume"))).alias("volumes"),
    )
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)),
        lambda slot: F.coalesce(F.col("volumes")[slot], F.lit(0)) / F.col("total_trx"),
    )
    eligible_df = features_df.filter(F.col("total_trx") >= min_total)
    return eligible_df.select("fitur", "total_trx", shape.alias("shape"))


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, num_starts: int = 8
) -> DataFrame:
    """Replace ``shape`` with a k-means ``cluster_id`` and the ``distance`` to the centroid.

    The best of several seeded runs is kept. Initialisation depends on partitioning and row order,
    so the rows are first repartitioned and sorted deterministically.
    """
    shapes, metrics = materialize_with_metrics(shapes, count=F.count("*"))
    vectors_df = materialize(
        shapes.repartition(
            max(math.ceil(metrics["count"] / _SHAPES_PER_PARTITION), 1), "fitur"
        )
        .sortWithinPartitions("fitur")
        .withColumn("features", array_to_vector("shape"))
    )

    distinct_shapes = sorted(
        row.shape for row in shapes.select("shape").distinct().take(num_clusters + 1)
    )
    if len(distinct_shapes) <= num_clusters:
        shape_index = (
            F.array_position(
                F.lit(distinct_shapes).cast("array<array<double>>"), F.col("shape")
            )
            - 1
        )
        cluster_cols = {"cluster_id": shape_index.cast("int"), "distance": F.lit(0.0)}
        return shapes.withColumns(cluster_cols).drop("shape")

    clustered_df = _fit_best_kmeans(vectors_df, num_clusters, num_starts).transform(
        vectors_df
    )
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "shape", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        *shapes.drop("shape").columns, "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(
    vectors_df: DataFrame, num_clusters: int, num_starts: int
) -> KMeansModel:
    """Return the model with the fewest empty clusters, breaking ties by lowest training cost."""

    @inheritable_thread_target(vectors_df.sparkSession)
    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=1e-6, maxIter=500, predictionCol="cluster_id"
        )
        model = kmeans.fit(vectors_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, round(model.summary.trainingCost, 9), seed, model

    with ThreadPoolExecutor(num_starts) as pool:
        return min(pool.map(fit, range(num_starts)))[-1]
