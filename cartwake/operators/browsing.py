"""The product-to-product transition graph and the per-SKU metrics derived from it."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cartwake.functions.times import shift_timestamp
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.operators.visits import VISIT_GAP
from cartwake.plans.communities import find_communities
from cartwake.plans.fixed_point import solve_fixed_point
from cartwake.plans.lineage import materialize
from cartwake.plans.ranking import rank_globally
from cartwake.plans.timelines import Following, with_timeline_values
from cartwake.schema import ORDER, VIEW


def browsing_steps(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return each distinct view with the user's ``next`` event, or null if none is within ``gap``.

    Timestamp ties are ordered with views first, then by SKU.
    """
    sort_cols = ("event_at", "is_order", "sku")
    events = filter_not_null(events, "user_id", "event_at", "sku").withColumn(
        "is_order", is_type(ORDER)
    )
    events = events.select("user_id", *sort_cols)
    steps = with_timeline_values(
        events, ["user_id"], "event_at", next=Following(sort_cols)
    )
    is_last_occurrence = ~col("next").eqNullSafe(struct(*sort_cols))
    is_within_gap = col("next.event_at") <= shift_timestamp("event_at", gap)
    views = steps.filter(is_last_occurrence & ~col("is_order"))
    return views.select("sku", when(is_within_gap, col("next")).alias("next"))


class TransitionGraph(NamedTuple):
    """A directed graph of SKUs, weighted by the number of view-to-view transitions.

    ``skus`` holds the nodes: ``sku``, ``node``, ``moves_in`` and ``moves_out``. ``links`` holds the
    edges: the source node's columns, the target ``neighbour`` and the transition count ``moves``.
    """

    skus: DataFrame
    links: DataFrame


def build_transition_graph(events: DataFrame) -> TransitionGraph:
    """Build and materialize the graph of view transitions between different SKUs."""
    transitions = materialize(
        browsing_steps(events.filter(is_type(VIEW)))
        .filter("next.sku != sku")
        .groupBy("sku", col("next.sku").alias("next_sku"))
        .agg(count("*").alias("moves"))
    )
    endpoints = transitions.selectExpr(
        "stack(2, next_sku, moves, 0L, sku, 0L, moves) AS (sku, came, left)"
    )
    degree_aggs = F.sum("came").alias("moves_in"), F.sum("left").alias("moves_out")
    return TransitionGraph(
        *_assign_node_ids(endpoints.groupBy("sku").agg(*degree_aggs), transitions)
    )


def sku_browse_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each SKU's PageRank ``score`` in the transition graph and its ``moves_in`` count.

    Dangling nodes distribute their score uniformly, like random restarts. That only rescales the
    solution, so they are left out of the equations and the scores are normalized at the end.
    """
    skus, edges = build_transition_graph(events)
    incoming_edges = edges.select(
        col("neighbour").alias("node"),
        col("node").alias("neighbour"),
        (col("moves") / col("moves_out") * damping).alias("weight"),
    )
    solution = solve_fixed_point(skus.withColumn("constant", lit(1.0)), incoming_edges)
    score = col("value") / solution.agg(F.sum("value")).scalar()
    return skus.join(solution, "node").select("sku", "moves_in", score.alias("score"))


def sku_order_absorption(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return the probability that browsing from each viewed SKU ends in an order of any SKU.

    Browsing is modelled as an absorbing Markov chain in which a view leads to an order, another
    view or, after more than ``gap`` of inactivity, an exit.
    """
    outcomes = materialize(
        browsing_steps(events.filter(is_type(VIEW, ORDER)), gap)
        .groupBy("sku", when(~col("next.is_order"), col("next.sku")).alias("next_sku"))
        .agg(count("*").alias("times"), count_if("next.is_order").alias("orders"))
    )
    sku_aggs = F.sum("times").alias("views"), (F.sum("orders") / F.sum("times")).alias(
        "constant"
    )
    skus, edges = _assign_node_ids(outcomes.groupBy("sku").agg(*sku_aggs), outcomes)
    solution = solve_fixed_point(
        skus, edges.withColumn("weight", expr("times / views"))
    )
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return skus.join(solution, "node").select(
        "sku", "views", probability.alias("order_chance")
    )


def sku_communities(events: DataFrame) -> DataFrame:
    """Detect communities of SKUs that are browsed together, each labelled by its smallest SKU."""
    skus, edges = build_transition_graph(events)
    communities = find_communities(edges.withColumnRenamed("moves", "weight"))
    members = materialize(skus.join(communities, "node"))
    labels = members.groupBy("community").agg(F.min("sku").alias("name"))
    labelled = members.join(labels, "community")
    return labelled.selectExpr(
        "sku", "moves_in + moves_out AS moves", "name AS community"
    )


def _assign_node_ids(
    skus: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each SKU a ``node`` id, and add each transition's ``next_sku`` id as ``neighbour``.

    Graph algorithms join on these ids repeatedly, and integer join keys are faster than strings.
    """
    skus = materialize(
        rank_globally(skus, ["sku"]).select(*skus.columns, col("place").alias("node"))
    )
    targets = skus.selectExpr("sku AS next_sku", "node AS neighbour")
    return skus, transitions.join(skus, "sku").join(targets, "next_sku")
