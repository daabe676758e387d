import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from switchcast.llm import queries
from switchcast.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows


def test_communication_matrix_distribution_matches_uniform_permutation():
    rng = np.random.default_rng(0)
    source_sizes = [3, 0, 2, 1]
    target_sizes = [2, 3, 1]
    matrix_counts = Counter(
        tuple(sample_communication_matrix(source_sizes, target_sizes, rng).ravel())
        for _ in range(4000)
    )
    margin_factor = math.prod(
        map(math.factorial, source_sizes + target_sizes)
    ) / math.factorial(6)
    probabilities = {
        cells: margin_factor / math.prod(map(math.factorial, cells))
        for cells in matrix_counts
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert all(
        abs(matrix_counts[cells] / 4000 - prob) < 0.02
        for cells, prob in probabilities.items()
    )


def test_hypergeometric_sampling_supports_populations_in_the_trillions():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(10**12, 3 * 10**12, 160_000, rng) for _ in range(1000)
    ]
    assert np.mean(samples) == pytest.approx(40_000, abs=20)
    assert np.var(samples) == pytest.approx(30_000, rel=0.15)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, tmp_path):
    docs_df = spark.range(6001).withColumnRenamed("id", "doc_id")
    assigned_df = assign_shards(docs_df, 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_ids = []
    for shard, size in enumerate([2001, 2000, 2000]):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        ids = shard_table["doc_id"].to_numpy()
        assert shard_table["slot"].to_pylist() == list(range(size))
        assert abs(np.corrcoef(ids, np.arange(size))[0, 1]) < 0.08
        assert (
            abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.08
            and abs(ids.mean() - 3000) < 130
        )
        written_ids += ids.tolist()
    assert sorted(written_ids) == list(range(6001))
    assert_same_rows(assign_shards(docs_df.repartition(5), 3), assigned_df)
    assert assign_shards(docs_df, 3, seed=1).intersect(assigned_df).count() < 10


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (2, "x" * 2_000_000)]
    docs_df = make_documents_df(spark, rows).withColumnRenamed("score", "shard")
    assigned_df = assign_shards(docs_df, 8)
    assert_same_rows(assigned_df.select("doc_id", "text"), rows)
    assert_same_rows(
        assigned_df.select("shard", "slot", "key"), [(n, 0, "extra") for n in range(5)]
    )
    assert assign_shards(make_documents_df(spark, []), 8).isEmpty()


@pytest.mark.parametrize("key", [None, 7])
def test_rows_with_duplicate_keys_are_shuffled_uniformly(spark, key):
    rows = [(key if n % 3 == 0 else 100 + n, str(n)) for n in range(3000)]
    assigned_rows = (
        assign_shards(make_documents_df(spark, rows), 2)
        .orderBy("shard", "slot")
        .collect()
    )
    order = np.array([int(row.text) for row in assigned_rows])
    has_duplicate_key = order % 3 == 0
    assert sorted(order) == list(range(3000))
    assert np.mean(has_duplicate_key[1:] & has_duplicate_key[:-1]) == pytest.approx(
        1 / 9, abs=0.02
    )


def test_query_reports_text_sizes_and_checksums(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    result_df = queries.shuffled_shards(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32"), expected)


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    result_df = queries.shuffled_shards(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)
    assert_same_rows(
        result_df.groupBy("law", "shard").count(), [("rows", n, 125) for n in range(8)]
    )
