"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.operators.joins import lookup_join
from faresift.runtime import materialise


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where root is its component's smallest id.

    `pairs_df` has two node id columns; pairs with a null id are ignored. Adjacency lists are never
    collected: each step aggregates a minimum per node and joins it back, salting large tables.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = materialise(edges_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        parents_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
        large_star_df = materialise(
            lookup_join(edges_df, parents_df, ["root"], "node").selectExpr(
                "node", "nvl(lowest, root) AS root"
            )
        )
        edges_df = materialise(
            lookup_join(
                large_star_df, _min_root_per_node(large_star_df), ["node"], "root"
            )
            .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
            .distinct()
        )
    return edges_df


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return not degrees_df.filter("points = 1 AND n > 1").count()
