"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.llm.skew import LookupTable, checkpoint_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the ``a`` and ``b`` columns of ``edges``.

    A component is identified by one of its nodes. Each iteration either merges a node into a
    neighbour or leaves it in place, shrinking the graph by a constant factor. The first iteration
    merges ``b`` into ``a``, so a star centred on ``a`` contracts in one step. Neighbours are only
    ever aggregated, so there is no limit on node degree.
    """
    bidirectional_edges = F.inline(
        F.array(
            F.struct(
                F.col("a").alias("node"),
                F.col("b").alias("other"),
                F.lit(1).alias("cost"),
            ),
            F.struct(
                F.col("b").alias("node"),
                F.col("a").alias("other"),
                F.lit(-1).alias("cost"),
            ),
        )
    )
    mappings, num_edges = [], 1
    while num_edges:
        iteration = F.lit(len(mappings))
        self_cost = F.xxhash64(iteration, "node") if mappings else F.lit(0)
        neighbour_cost = F.xxhash64(iteration, "other") if mappings else F.col("cost")
        candidate = F.least(
            F.struct(self_cost.alias("cost"), F.col("node").alias("to")),
            F.struct(neighbour_cost.alias("cost"), F.col("other").alias("to")),
        )
        mapping = LookupTable(
            edges.select(bidirectional_edges)
            .groupBy("node")
            .agg(F.min(candidate)["to"].alias("to"))
        )
        mappings.append(mapping)
        edges = remap_nodes(remap_nodes(edges, "a", mapping), "b", mapping)
        edges, num_edges = checkpoint_and_count(
            edges.filter(F.col("a") != F.col("b")).distinct()
        )

    components = mappings.pop()
    while mappings:
        components = LookupTable(remap_nodes(mappings.pop().rows, "to", components))
    return components.rows.withColumnRenamed("to", "component")


def remap_nodes(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    """Replace each node in ``column`` with its ``to`` value in ``mapping``, if it has one."""
    joined_df = mapping.renamed(node=column, to="moved").join_to(df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("moved", column)).select(*df.columns)
