"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.tasks import store


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    The smallest node is the ``root`` and has no row of its own. Each iteration hooks every node to
    its smallest neighbour, pointer-jumps to that neighbour's parent, and redirects the remaining
    edges to the parents of their endpoints. Path lengths halve per iteration, so long chains
    converge quickly. No step collects an adjacency list: minima use map-side partial aggregation,
    and joins split the skewed partitions of high-degree nodes.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges_df = store(edges_df.where("high > low").distinct(), "links")
    while True:
        edges_df = store(_hook_and_jump(edges_df), "links")
        if edges_df.where("moved").isEmpty():
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    parents_df = store(
        edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
    )
    joined_df = edges_df.join(parents_df, "high").join(
        parents_df.toDF("low", "low_parent"), "low", "left"
    )
    src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("low_parent", "low")
    return (
        joined_df.select(
            F.greatest(src, dst).alias("high"),
            F.least(src, dst).alias("low"),
            ((src != F.col("high")) | (dst != F.col("low"))).alias("moved"),
        )
        .where("high > low")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
