"""Product affinity based on co-views and co-purchases."""

import math
from collections.abc import Callable
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, greatest, least, lit

from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.baskets import Baskets
from cartwake.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)
from cartwake.plans.ranking import top_per_group
from cartwake.plans.set_similarity import find_similar_sets
from cartwake.plans.wide_pairs import WidePairSearch
from cartwake.schema import ORDER, VIEW

# Similarity of two audiences, given their shared user count and the size of each audience.
# A measure must never exceed shared / audience or increase with other_audience. Removing a shared
# user must lower it at least as much as adding a non-shared user to the second audience.
SimilarityMeasure = Callable[[Column, Column, Column], Column]

_MAX_BLOCKS = 4
# Tolerance on pruning bounds, so that floating-point error never drops a valid candidate.
_EPSILON = 1e-6


def jaccard(shared: Column, audience: Column, other_audience: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two SKUs' audiences."""
    return shared / (audience + other_audience - shared)


def distinct_user_skus(events: DataFrame) -> DataFrame:
    """Materialize the distinct user-SKU pairs as ``owner`` and ``item``."""
    pairs = filter_not_null(events, "user_id", "sku").selectExpr(
        "user_id AS owner", "sku AS item"
    )
    return materialize(pairs.distinct())


def also_viewed_skus(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each SKU's top ``n`` related SKUs by Jaccard similarity of their viewers."""
    return related_skus(distinct_user_skus(events.filter(is_type(VIEW))), n, jaccard)


def similar_shoppers(
    events: DataFrame, threshold: float = 0.4, min_skus: int = 3
) -> DataFrame:
    """Match each user to another, if any, whose viewed SKUs meet the Jaccard ``threshold``."""
    matches = find_similar_sets(
        distinct_user_skus(events.filter(is_type(VIEW))), threshold, min_skus
    )
    return matches.toDF("user_id", "skus", "match_user_id", "similarity")


def related_skus(
    pairs: DataFrame,
    n: int,
    measure: SimilarityMeasure,
    min_shared: int = 2,
    narrow_limit: int = 256,
) -> DataFrame:
    """Return the exact top ``n`` matches by ``measure`` for each SKU in ``distinct_user_skus``.

    Candidates come from narrow baskets (users with at most ``narrow_limit`` SKUs), and wide baskets
    are then added to their counts. Pairs that occur only in wide baskets are searched only if they
    could still enter a SKU's top ``n``. Among SKUs with identical wide baskets, such as a long tail
    visited only by crawlers, only the best few can qualify. The nearest are searched first, and a
    SKU is pruned once no more distant candidate could enter its top ``n``. The limit therefore
    affects performance, never the result.
    """
    audiences = broadcast_if_small(
        pairs.groupBy("item").agg(count("*").alias("audience"))
    )
    baskets = Baskets(pairs, narrow_limit)
    similarity = measure(col("shared_users"), col("audience"), col("other_audience"))

    def select_top_matches(candidates: DataFrame) -> DataFrame:
        scored = (
            candidates.filter(col("shared_users") >= min_shared)
            .join(audiences.toDF("sku", "audience"), "sku")
            .join(audiences.toDF("other_sku", "other_audience"), "other_sku")
            .withColumn("similarity", similarity)
        )
        ranked = top_per_group(scored, "sku", [desc("similarity"), "other_sku"], n)
        return ranked.select("sku", "place", "other_sku", "shared_users", "similarity")

    pair_counts = baskets.with_wide_count(baskets.narrow_sets(["a", "b"]), ["a", "b"])
    symmetric_pairs = "stack(2, a, b, b, a) AS (sku, other_sku)"
    top_matches = materialize(
        select_top_matches(
            pair_counts.selectExpr(symmetric_pairs, "narrow + wide AS shared_users")
        )
    )

    def filter_pending(pending: DataFrame, top_matches: DataFrame) -> DataFrame:
        """Keep SKUs whose top ``n`` could still change, given the score upper bound ``ceiling``."""
        cutoffs = top_matches.filter(col("place") == n).selectExpr(
            "sku AS item", "similarity AS to_beat"
        )
        with_cutoffs = (
            pending.drop("to_beat").join(cutoffs, "item", "left").fillna(0, ["to_beat"])
        )
        return materialize_to_parquet(with_cutoffs.filter("to_beat <= ceiling"))

    def merge_candidates(top_matches: DataFrame, new_pairs: DataFrame) -> DataFrame:
        candidates = baskets.with_wide_count(new_pairs, new_pairs.columns)
        candidates = top_matches.select("sku", "other_sku", "shared_users").union(
            candidates
        )
        shared_users = F.max("shared_users").alias("shared_users")
        return select_top_matches(
            candidates.groupBy("sku", "other_sku").agg(shared_users)
        )

    wide_count = col("wide")
    audience = col("audience")
    wide_items = (
        baskets.wide_counts().filter(wide_count >= min_shared).join(audiences, "item")
    )
    pending = filter_pending(
        wide_items.withColumn("ceiling", wide_count / audience), top_matches
    )
    if pending.isEmpty():
        return top_matches

    # Keep n + 1 per signature, since a SKU cannot match itself.
    max_similarity = measure(wide_count, wide_count, audience)
    top_items = top_per_group(
        wide_items, "signature", [max_similarity.desc(), "item"], n + 1
    )
    can_qualify = measure(col("possible"), audience, col("other_audience")) >= col(
        "to_beat"
    )
    search = WidePairSearch(
        baskets.wide_holdings, top_items.select("item", "audience"), can_qualify
    )
    for num_blocks in range(1, _MAX_BLOCKS + 1):
        searched, new_pairs = search.by_blocks(pending, num_blocks)
        if searched.isEmpty():
            break
        top_matches = materialize_to_parquet(merge_candidates(top_matches, new_pairs))
        pending = pending.join(
            searched.withColumn("strangers", lit(2 * num_blocks)), "item", "left"
        )
        upper_bound = least(
            "ceiling", measure(wide_count, audience, wide_count + col("strangers"))
        )
        pending = filter_pending(
            pending.withColumn("ceiling", upper_bound).drop("strangers"), top_matches
        )
        if pending.isEmpty():
            return top_matches

    min_overlap = greatest(ceil(col("to_beat") * audience - _EPSILON), lit(min_shared))
    return merge_candidates(
        top_matches, search.by_prefix(pending.withColumn("needed", min_overlap))
    )


def bought_together_sets(
    events: DataFrame, support_divisor: int = 2000, narrow_limit: int = 48
) -> DataFrame:
    """Return frequent itemsets of two or three purchased SKUs, with their lift.

    Minimum support is one in every ``support_divisor`` buyers, and at least two buyers. A frequent
    itemset either occurs in a basket of at most ``narrow_limit`` frequent SKUs, or is frequent in
    the wide baskets alone. Both cases are searched, so the limit only affects performance.
    """
    purchases = distinct_user_skus(events.filter(is_type(ORDER)))
    num_buyers = purchases.select("owner").distinct().count()
    min_support = max(2, math.ceil(num_buyers / support_divisor))
    frequent_items = broadcast_if_small(
        purchases.groupBy("item").count().filter(col("count") >= min_support)
    )
    baskets = Baskets(purchases.join(frequent_items, "item", "left_semi"), narrow_limit)
    wide_items = materialize(
        baskets.wide_counts().filter(col("wide") >= min_support).select("item")
    )

    def find_frequent_itemsets(
        sku_cols: list[str], narrow: DataFrame, wide: DataFrame
    ) -> DataFrame:
        wide = wide.select(*sku_cols, lit(0))
        candidates = (
            narrow.union(wide).groupBy(sku_cols).agg(F.sum("narrow").alias("narrow"))
        )
        itemsets = baskets.with_wide_count(candidates, sku_cols)
        itemsets = itemsets.withColumn("buyers", expr("narrow + wide")).filter(
            col("buyers") >= min_support
        )
        for name in sku_cols:
            itemsets = itemsets.join(frequent_items.toDF(name, f"{name}_buyers"), name)
        expected_support = reduce(
            mul, (col(f"{name}_buyers") / num_buyers for name in sku_cols)
        )
        lift = (col("buyers") / num_buyers / expected_support).alias("lift")
        return itemsets.select(*sku_cols, "buyers", lift, "wide")

    pair_cols = ["sku_1", "sku_2"]
    triple_cols = ["sku_1", "sku_2", "sku_3"]
    search = WidePairSearch(
        baskets.wide_holdings, wide_items, expr("item < other_item")
    )
    wide_pairs = search.by_prefix(wide_items.withColumn("needed", lit(min_support)))
    pairs = materialize(
        find_frequent_itemsets(
            pair_cols, baskets.narrow_sets(pair_cols), wide_pairs.toDF(*pair_cols)
        )
    )

    # Apriori pruning: only frequent pairs can form a frequent triple, overall or in wide baskets.
    edges = pairs.filter(col("wide") >= min_support).select(pair_cols)
    wedges = edges.join(edges.toDF("sku_1", "sku_3"), "sku_1").filter("sku_2 < sku_3")
    triangles = wedges.join(
        edges.toDF("sku_2", "sku_3"), ["sku_2", "sku_3"], "left_semi"
    )
    triples = find_frequent_itemsets(
        triple_cols,
        baskets.narrow_sets(triple_cols, broadcast_if_small(pairs.select(pair_cols))),
        triangles,
    )
    return triples.unionByName(pairs, allowMissingColumns=True).drop("wide")
