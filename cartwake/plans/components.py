"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
takes a logarithmic number of passes, the edge count never grows, and a high-degree node's
neighbours are only aggregated or joined, never collected. Each aggregate is materialized before its
join, because adaptive query execution only splits a skewed key in a join of two plain shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from cartwake.plans.lineage import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize_to_parquet(edges.filter("node != root").distinct())
    while True:
        node_stats = _summarize_nodes(edges)
        # The graph has converged to stars once every node with a root has no other edge.
        if node_stats.filter("smallest IS NOT NULL AND edges > 1").isEmpty():
            return edges
        edges = materialize_to_parquet(
            _small_star(_large_star(edges, node_stats)), replacing=edges
        )


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's ``id``, degree (``edges``) and ``smallest`` neighbour with a lower ID."""
    by_node = edges.selectExpr(
        "stack(2, node, root, root, NULL) AS (id, below)"
    ).groupBy("id")
    return materialize(
        by_node.agg(count("*").alias("edges"), F.min("below").alias("smallest"))
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = edges.join(node_stats.withColumnRenamed("id", "root"), "root")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    upper_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = edges.join(min_roots, "node")
    return joined.select(
        upper_node.alias("node"), col("smallest").alias("root")
    ).distinct()
