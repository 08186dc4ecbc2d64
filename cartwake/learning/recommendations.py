"""Recommend unseen products using item-to-item collaborative filtering."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, isnull, lit, sequence

from cartwake.functions.times import timestamp_literal
from cartwake.learning.reports import report_metrics
from cartwake.operators.affinity import jaccard, related_skus, distinct_user_skus
from cartwake.operators.staging import filter_not_null
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.ranking import rank_globally, top_per_group
from cartwake.plans.skew import split_hot_keys
from cartwake.sources.warehouse import Warehouse

MODEL = "sku_recommendations"

# Popularity breaks ties and pads short lists. Its weight is small relative to co-occurrence scores.
_POPULARITY_WEIGHT = 0.01


def recommend_skus(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: datetime,
    n: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Train before ``cutoff``, write ``n`` unseen SKUs per user and report the holdout hit rate.

    Each SKU a user has seen adds to the scores of its nearest ``neighbours`` by Jaccard similarity,
    weighted by the fraction of its users who also saw that neighbour. No user is scored against
    the whole catalog.
    """
    is_train = col("event_at") < timestamp_literal(cutoff)
    pairs = distinct_user_skus(events.filter(is_train))
    interactions = pairs.toDF("user_id", "sku")
    user_counts = interactions.groupBy("sku").count()
    ranks = broadcast_if_small(
        rank_globally(user_counts, [desc("count"), "sku"]).select("sku", "place")
    )
    related = related_skus(pairs, neighbours, jaccard).join(user_counts, "sku")
    related = broadcast_if_small(
        related.selectExpr("sku", "other_sku", "shared_users / count AS vote")
    )

    def build_recommendations(df: DataFrame) -> DataFrame:
        candidates = df.join(related, "sku").select("user_id", "other_sku", "vote")
        return _select_top_unseen(
            _get_popular_candidates(df, ranks, n).union(candidates), df, n
        )

    # Repartition regular users before the join fans out into many more candidate rows. Hot keys,
    # such as crawlers, stay spread across partitions and have their scores summed per SKU.
    regular, hot = split_hot_keys(interactions, ["user_id"])
    splits = [regular.repartition("user_id")] + ([] if hot is None else [hot])
    recommendations = warehouse.table(MODEL).replace(
        reduce(DataFrame.union, map(build_recommendations, splits))
    )

    test_pairs = (
        filter_not_null(events.filter(~is_train), "user_id")
        .select("user_id", "sku")
        .distinct()
    )
    ground_truth = materialize(
        test_pairs.join(ranks, "sku", "left_semi")
        .join(interactions, ["user_id", "sku"], "left_anti")
        .join(interactions.select("user_id").distinct(), "user_id", "left_semi")
    )
    eval_history = interactions.join(ground_truth, "user_id", "left_semi")
    baseline = _select_top_unseen(
        _get_popular_candidates(eval_history, ranks, n), eval_history, n
    )
    _report_hit_rates(
        warehouse, ground_truth, hit_rate=recommendations, popular_hit_rate=baseline
    )
    return recommendations


def _get_popular_candidates(
    interactions: DataFrame, ranks: DataFrame, n: int
) -> DataFrame:
    """Return the n + k most popular SKUs for a user who has seen k, so at least n are unseen."""
    positions = explode(sequence(lit(1), col("count") + n)).alias("place")
    candidates = (
        interactions.groupBy("user_id")
        .count()
        .select("user_id", positions)
        .join(ranks, "place")
    )
    return candidates.select(
        "user_id", "sku", (_POPULARITY_WEIGHT / col("place")).alias("vote")
    )


def _select_top_unseen(
    candidates: DataFrame, interactions: DataFrame, n: int
) -> DataFrame:
    scores = (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "sku")
        .agg(F.sum("vote").alias("score"), F.max(isnull("vote")).alias("is_seen"))
    )
    top_n = top_per_group(
        scores.filter("NOT is_seen"), "user_id", [desc("score"), "sku"], n
    )
    return top_n.select("user_id", "place", "sku", "score")


def _report_hit_rates(
    warehouse: Warehouse, ground_truth: DataFrame, **rankings: DataFrame
) -> None:
    """Report each ranking's hit rate: the fraction of ``ground_truth`` users with any match."""
    for name, recommendations in rankings.items():
        hit_flags = recommendations.select("user_id", "sku", lit(1).alias(name))
        ground_truth = ground_truth.join(hit_flags, ["user_id", "sku"], "left")
    hits = (F.max(name).alias(name) for name in rankings)
    users = ground_truth.fillna(0).groupBy("user_id").agg(*hits)
    rates = users.agg(
        count("*").alias("users"), *(avg(name).alias(name) for name in rankings)
    )
    report_metrics(warehouse, MODEL, **rates.first().asDict())
