import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from switchcast.llm import maxscore, queries
from switchcast.llm.maxscore import ShardIndex, quantize, top_k
from tests.llm.support import assert_matches_sql, add_conflicting_columns
from tests.support import assert_same_rows, make_df


def build_index(matrix: np.ndarray) -> ShardIndex:
    return ShardIndex(
        pa.table({"vec_id": range(len(matrix)), "vector": matrix.tolist()})
    )


@pytest.mark.parametrize(
    ("low", "high", "density"),
    [(-1, 2, 1), (-300, 300, 1), (0, 50, 0.05), (-9, 0, 0.999)],
)
def test_shard_search_matches_brute_force(low, high, density):
    rng = np.random.default_rng(high)
    matrix = rng.integers(low, high, (3000, 12)) * (rng.random((3000, 12)) < density)
    index = build_index(matrix)
    for query_id, query in enumerate([*matrix[:15], *-matrix[:5], np.zeros(12, int)]):
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:10]
        ids, top_scores = index.search(query, 10, skip=query_id)
        assert (ids.tolist(), top_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_search_skips_most_postings_of_low_impact_terms():
    rng = np.random.default_rng(0)
    common = rng.integers(1, 4, (20_000, 6))
    rare = rng.integers(50, 100, (20_000, 2)) * (rng.random((20_000, 2)) < 0.05)
    index = build_index(np.hstack([common, rare]))
    index.search(np.ones(8, int), 10, skip=None)
    assert index.postings_read < 0.1 * common.size


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (0, [1, -0.25]),
        (5, []),
        (6, [1]),
        (6, [1]),
        (7, [1, 0, 8]),
        (8, [1e30, -1e30]),
    ]
    embeddings_df = make_df(
        spark,
        "vec_id long, embedding array<double>",
        [*invalid_rows, *valid_rows, (9, [-1, 1])],
    )
    vectors_df = add_conflicting_columns(
        embeddings_df.withColumn("vector", quantize(F.col("embedding"), 2))
    )
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id < 5").union(vectors_df.filter("vec_id = 0")),
        10,
    )
    expected_hits = [(8, 2**63 - 1), (6, 4), (6, 4), (7, 4), (5, 0), (9, -6)]
    assert_same_rows(
        result_df, [(0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)]
    )
    assert top_k(vectors_df.filter("vec_id < 0"), vectors_df, 3).isEmpty()


def test_breaks_ties_by_id_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "PART_VALUES", 40)
    matrix = np.random.default_rng(1).integers(-1, 2, (120, 3))
    vectors_df = make_df(
        spark, "vec_id long, vector array<long>", enumerate(matrix.tolist())
    )
    expected = []
    for query_id in range(0, len(matrix), 2):
        scores = (matrix @ matrix[query_id]).tolist()
        candidates = sorted(
            (-score, row) for row, score in enumerate(scores) if row != query_id
        )
        expected += [
            (query_id, rank, row, -neg_score)
            for rank, (neg_score, row) in enumerate(candidates[:10], 1)
        ]
    assert_same_rows(
        top_k(vectors_df, vectors_df.filter("vec_id % 2 = 0"), 10), expected
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, queries.NEAREST_VECTORS_SQL
    )
