import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from switchcast.llm.batches import pack_arrays, slice_batches, unpack_arrays
from switchcast.llm.components import connected_components
from switchcast.llm.ordering import add_row_numbers
from switchcast.llm.skew import HotKeys, salted_join
from tests.support import assert_same_rows, make_df, collect_rows


def test_salting_splits_hot_key_without_losing_rows(spark):
    skewed_df = spark.range(3000).withColumn("key", F.expr("IF(id % 3 > 0, id, 0)"))
    key_hash = F.xxhash64("key")
    salted_df = HotKeys(skewed_df, key_hash).scatter(
        skewed_df, key_hash, F.xxhash64("id")
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 60

    lookup_df = make_df(
        spark, "key long, value string", [(0, "crowded"), (1, "single"), (-1, "unused")]
    )
    counts_df = (
        salted_join(skewed_df, lookup_df, ["key"], "left").groupBy("value").count()
    )
    assert_same_rows(counts_df, [("crowded", 1000), ("single", 1), (None, 1999)])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = add_row_numbers(spark.range(500), -F.col("id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(numbered_df, [(n, 499 - n) for n in range(500)])


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((100, leaf) for leaf in range(101, 140)),
        (200, 201),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(path_nodes),
        set(range(100, 140)),
        {200, 201},
    ]


def test_batch_slicing_preserves_rows_and_array_packing_round_trips():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 50, "", "cc"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], "text", max_bytes=8))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch

    packed = pa.chunked_array(
        [pack_arrays(np.arange(6, dtype=np.uint64), [0, 2, 2, 6])]
    )
    values, offsets = unpack_arrays(packed[1:], np.uint64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
