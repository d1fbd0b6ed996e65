"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.frames import join_skewed, settle


def connected_components(input_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``input_df`` is a two-column edge list of non-null ids. Root nodes have no row of their own in the output.
    To avoid skewed tasks, neighbours are only ever reduced to their minimum with a partial aggregate, and the
    minimum of each high-degree node is broadcast. Every step is checkpointed.
    """
    src, dst = map(F.col, input_df.columns)
    edge_cols = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    edges_df = settle(input_df.filter(src != dst).select(*edge_cols).distinct())
    while True:
        bidirectional_df = edges_df.select(
            F.inline(
                F.array(_edge_struct("node", "root"), _edge_struct("root", "node"))
            )
        )
        min_neighbours_df = _min_root_per_node(bidirectional_df)
        # Converged once the graph is a star forest: any node with a smaller neighbour has degree 1.
        if min_neighbours_df.filter("lowest < node AND count > 1").count() == 0:
            return edges_df
        edges_df = settle(_small_star(settle(_large_star(edges_df, min_neighbours_df))))


def _edge_struct(node_col: str, root_col: str) -> Column:
    return F.struct(F.col(node_col).alias("node"), F.col(root_col).alias("root"))


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return settle(
        edges_df.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("count")
        )
    )


def _large_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    joined_df = join_skewed(
        edges_df, min_neighbours_df.withColumnRenamed("node", "root"), "root"
    )
    return joined_df.select("node", F.least("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined_df = join_skewed(edges_df, _min_root_per_node(edges_df), "node")
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
