"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and its posting list holds the rows that are non-zero in that dimension. A
term's upper bound is its maximum contribution to any score. Terms whose combined upper bounds cannot
exceed the current k-th score are non-essential: only rows in the remaining terms' posting lists can
enter the result.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of vector components per shard and per query block. Each shard is replicated once
# per block and vice versa, so equal sizes minimise shuffle volume for a given task memory.
PART_VALUES = 1 << 20
# Windows within a shard grow geometrically; earlier windows set the score threshold for later ones.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 8
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return each query's ``k`` highest inner products, breaking ties by smaller ``vec_id``.

    Both inputs have ``vec_id`` and ``vector`` (an integer array). Returns ``query_id``, ``rank``
    (one-based), ``vec_id`` and ``score``. With ``exclude_self``, a query never matches its own id.
    Each pair of query block and shard is processed in one task, so neither side is broadcast.

    Rows with a null id or vector are dropped. Missing and null components count as 0. Duplicate ids
    in ``vectors`` are separate candidates, while ``queries`` is deduplicated by id, keeping the
    greatest vector. Scores are clamped to the range of a long. Other columns are ignored, and a
    query without candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    min_partitions = (
        math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    )
    n_shards = _estimate_num_partitions(vectors, min_partitions)
    n_blocks = _estimate_num_partitions(queries, min_partitions)

    def partition_and_replicate(
        rows: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            rows.withColumn(
                partition_col,
                F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int"),
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .groupBy("shard", "block")
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        index = ShardIndex(shard)
        results = {"query_id": [], "vec_id": [], "score": []}
        for query_id, vector in zip(
            query_block["vec_id"].to_pylist(), query_block["vector"]
        ):
            weights = vector.values.fill_null(0).to_numpy()
            ids, scores = index.search(weights, k, query_id if exclude_self else None)
            results["query_id"] += [query_id] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in results.items()}
        )

    hits_df = (
        partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ShardIndex:
    """Inverted index over one shard, with rows numbered in ``vec_id`` order."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        self.postings_read = 0
        vectors = shard["vector"].combine_chunks()
        values = vectors.flatten().fill_null(0).to_numpy()
        rows = vectors.value_parent_indices().to_numpy()
        terms = np.arange(len(values)) - vectors.offsets.to_numpy()[rows]
        order = np.flatnonzero(values)
        order = order[np.argsort(terms[order], kind="stable")]
        term_offsets = np.searchsorted(
            terms[order], np.arange(terms.max(initial=-1) + 2)
        )
        self.rows = [rows[order[start:end]] for start, end in pairwise(term_offsets)]
        self.values = [
            values[order[start:end]] for start, end in pairwise(term_offsets)
        ]
        self.highest = np.array(
            [values.max(initial=0) for values in self.values], np.int64
        )
        self.lowest = np.array(
            [values.min(initial=0) for values in self.values], np.int64
        )
        self.edges = [0]
        while self.edges[-1] < len(self.ids):
            window_end = max(self.edges[-1] * _WINDOW_GROWTH, _FIRST_WINDOW)
            self.edges.append(min(window_end, len(self.ids)))
        self.cuts = [np.searchsorted(rows, self.edges).tolist() for rows in self.rows]

    def search(
        self, query: np.ndarray, k: int, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, in descending score order."""
        terms = np.flatnonzero(query[: len(self.rows)])
        weights = query[terms]
        extremes = np.stack([self.highest[terms], self.lowest[terms]])
        if np.abs(weights * extremes.astype(float)).sum() >= 2.0**62:
            weights = weights.astype(object)
        upper_bounds = (weights * extremes).max(axis=0)
        order = np.argsort(upper_bounds, kind="stable")
        terms = terms[order]
        weights = weights[order]
        cum_bounds = np.cumsum(upper_bounds[order])

        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0, np.int64)
        for window in range(len(self.edges) - 1):
            # Later rows have larger ids and lose ties, so they must strictly exceed the k-th score.
            threshold = int(top_scores[-1]) if len(top_scores) == k else -math.inf
            rows, scores = self._score_window(
                window, terms, weights, cum_bounds, threshold
            )
            keep_mask = self.ids[rows] != skip
            scores = np.clip(
                scores[keep_mask], _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            rows = np.r_[top_rows, rows[keep_mask]]
            scores = np.r_[top_scores, scores]
            top_indices = np.argsort(~scores, kind="stable")[:k]
            top_rows = rows[top_indices]
            top_scores = scores[top_indices]
        return self.ids[top_rows], top_scores

    def _score_window(
        self,
        window: int,
        terms: np.ndarray,
        weights: np.ndarray,
        cum_bounds: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in the window that score above ``threshold``, and their scores.

        ``cum_bounds`` is the cumulative sum of the terms' upper bounds.
        """

        def get_postings(position: int) -> tuple[np.ndarray, np.ndarray]:
            term = terms[position]
            span = slice(*self.cuts[term][window : window + 2])
            return self.rows[term][span], self.values[term][span].astype(
                weights.dtype, copy=False
            )

        start, end = self.edges[window : window + 2]
        n_non_essential = np.count_nonzero(cum_bounds <= threshold)
        scores = np.zeros(end, weights.dtype)
        for position in range(n_non_essential, len(terms)):
            rows, values = get_postings(position)
            np.add.at(scores, rows, values * weights[position])
            self.postings_read += len(rows)

        candidates = np.arange(start, end)
        scores = scores[start:]
        for position in reversed(range(n_non_essential)):
            is_competitive = scores + cum_bounds[position] > threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            rows, values = get_postings(position)
            if len(candidates) and len(rows):
                posting_idx = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
                scores += (
                    values[posting_idx]
                    * (rows[posting_idx] == candidates)
                    * weights[position]
                )
                self.postings_read += len(candidates)
        return candidates[scores > threshold], scores[scores > threshold]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.isnotnull("vector"))


def _estimate_num_partitions(rows: DataFrame, min_partitions: int) -> int:
    n_values = rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    return max(math.ceil(n_values / PART_VALUES), min_partitions)
