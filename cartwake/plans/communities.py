"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the largest modularity gain. Once the gain levels off,
each community is contracted into one node and the process repeats on the smaller graph.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from cartwake.plans.lineage import materialize, materialize_to_parquet
from cartwake.plans.neighbours import neighbour_join

_SWEEPS_PER_CHECK = 3

# Percentage of nodes held fixed in each sweep. If all moved at once, labels would oscillate.
_INACTIVE_PERCENT = 30


def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each node a ``community`` from undirected (``node``, ``neighbour``, ``weight``) edges.

    Stops when modularity improves by less than ``min_gain``. Each community is labelled with an
    arbitrary node ID. The result is deterministic for a given set of edges.
    """
    edges = edges.select("node", "neighbour", "weight")
    graph = _sum_edge_weights(edges.union(edges.select("neighbour", "node", "weight")))
    assignments = materialize(
        graph.select("node", col("node").alias("community")).distinct()
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return assignments

    best_modularity = -1.0
    while True:
        labels, modularity, converged = _move_nodes(
            graph, total_weight, best_modularity, min_gain
        )
        if modularity > best_modularity:
            assignments = _relabel(assignments, "community", labels)
        if converged:
            return assignments
        best_modularity = modularity
        graph = _sum_edge_weights(
            _relabel(_relabel(graph, "node", labels), "neighbour", labels), graph
        )


def _move_nodes(
    graph: DataFrame, total_weight: float, baseline_modularity: float, min_gain: float
) -> tuple[DataFrame, float, bool]:
    """Run the local moving phase, starting from singleton communities. Return the labels, their
    modularity, and whether the gain over ``baseline_modularity`` is below ``min_gain``.
    """
    degrees = graph.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    self_loops = degrees.selectExpr("node", "node AS neighbour", "0 AS weight")
    links = graph.union(self_loops).join(degrees, "node")
    labels = degrees.selectExpr("node", "node AS community", "degree AS volume")

    modularity = baseline_modularity
    sweeps = itertools.count()
    with neighbour_join(links, labels) as join_neighbours:
        while True:
            for sweep in itertools.islice(sweeps, _SWEEPS_PER_CHECK):
                labels = _sweep(
                    _candidate_communities(join_neighbours(labels)), total_weight, sweep
                )
            labels = materialize(labels)
            previous, modularity = modularity, _modularity(
                _candidate_communities(join_neighbours(labels)), total_weight
            )
            if modularity < previous + min_gain:
                return labels, modularity, modularity < baseline_modularity + min_gain


def _candidate_communities(labelled_edges: DataFrame) -> DataFrame:
    """Sum edge weights per node and adjacent community, flagging the node's current community."""
    is_self_loop = col("node") == col("neighbour")
    weight = col("weight")
    return labelled_edges.groupBy("node", "degree", "community", "volume").agg(
        F.sum(when(is_self_loop, 0).otherwise(weight)).alias("ties"),
        F.sum(weight).alias("ties_with_loops"),
        F.max(is_self_loop).alias("is_own"),
    )


def _sweep(candidates: DataFrame, total_weight: float, sweep: int) -> DataFrame:
    degree = col("degree")
    volume_without_node = col("volume") - when(col("is_own"), degree).otherwise(0)
    gain = col("ties") - degree * volume_without_node / total_weight
    is_active = pmod(xxhash64("node", lit(str(sweep))), lit(100)) >= _INACTIVE_PERCENT
    best_community = F.max(struct(gain, "is_own", "community"))["community"]
    volume = F.sum(degree).over(Window.partitionBy("community"))
    return (
        candidates.filter(col("is_own") | is_active)
        .groupBy("node", "degree")
        .agg(best_community.alias("community"))
        .select("node", "community", volume.alias("volume"))
    )


def _modularity(candidates: DataFrame, total_weight: float) -> float:
    contribution = col("ties_with_loops") - col("degree") * col("volume") / total_weight
    return (
        candidates.filter("is_own").agg(F.sum(contribution)).first()[0] / total_weight
    )


def _sum_edge_weights(
    edges: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    summed = edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    return materialize_to_parquet(summed, replacing)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "community AS new_name")
    return (
        df.join(mapping, column).withColumn(column, col("new_name")).select(df.columns)
    )
