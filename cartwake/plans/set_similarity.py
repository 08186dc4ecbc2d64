"""Set similarity join: find a Jaccard match for each set without comparing all pairs.

Items are ranked by ascending frequency. Similar sets overlap enough that their two rarest shared
items fall in both prefixes (prefix filtering; Wang, Li and Feng, 2012). A single shuffle therefore
groups sets by each prefix item, and ``set_groups`` matches them on longer keys. A bitmap fingerprint
prunes almost all false positives, and every match is verified against the full sets.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.ranking import rank_globally
from cartwake.plans.set_groups import match_group
from cartwake.session import HOT_KEY_ROWS, ship_library

_FINGERPRINT_COLUMNS = [f"print_{word}" for word in range(4)]

# Filters relax the threshold by this tolerance so floating-point error never drops a match.
_EPSILON = 1e-9


def find_similar_sets(
    owner_items: DataFrame, threshold: float, min_size: int, pair_limit: int = 128
) -> DataFrame:
    """Return ``size``, ``match`` and ``similarity`` per ``owner`` with at least ``min_size`` items.

    ``owner_items`` must hold materialized, distinct (``owner``, ``item``) rows. An owner gets a
    match whenever one reaches the Jaccard ``threshold``, though not necessarily the best one.
    Sets larger than ``pair_limit`` are too big to replicate to every group and use a join instead.
    """
    if threshold * min_size <= 1:
        raise ValueError(
            "threshold and min_size must require an overlap of two or more items"
        )
    size = col("size")
    relaxed_threshold = threshold - _EPSILON
    sets = _with_representatives(
        materialize(
            _build_sets(owner_items, relaxed_threshold).filter(size >= min_size)
        )
    )
    min_match_size = greatest(ceil(size * relaxed_threshold), lit(min_size))
    min_overlap = ceil(_min_overlap(size + min_match_size, relaxed_threshold)).cast(
        "int"
    )
    representatives = sets.filter("id = stand_in").withColumn(
        "spare", F.size("items") - min_overlap + 1
    )
    prefix_items = posexplode(F.slice("items", 1, col("spare"))).alias("first", "item")
    prefix_index = representatives.filter("spare > 0").select("*", prefix_items)

    candidates = _match_within_groups(
        prefix_index.filter(size <= pair_limit), relaxed_threshold
    )
    if not prefix_index.filter(size > pair_limit).isEmpty():
        candidates = candidates.union(
            _large_set_candidates(prefix_index, relaxed_threshold, pair_limit)
        )
    matches = _verify_candidates(
        representatives, candidates, threshold
    ).withColumnRenamed("id", "stand_in")
    sets_with_matches = sets.join(matches, "stand_in", "left")
    return sets_with_matches.select("owner", "size", "found.match", "found.similarity")


def _build_sets(owner_items: DataFrame, threshold: float) -> DataFrame:
    """Aggregate to one row per owner. Unmatchable items count towards size but are not collected.

    An item is unmatchable if no other owner has it, or if its owner is a size outlier.
    """
    is_matchable = coalesce(
        ~col("owner").isin(_find_size_outliers(owner_items, threshold)), lit(True)
    )
    item_counts = (
        owner_items.filter(is_matchable)
        .groupBy("item")
        .agg(F.count("*").alias("owners"))
    )
    ranked = rank_globally(item_counts.filter("owners > 1"), ["owners", "item"])
    item_ranks = broadcast_if_small(ranked.select("item", col("place").cast("int")))
    bit = f"int(pmod(xxhash64(item), {64 * len(_FINGERPRINT_COLUMNS)}))"
    fingerprint_exprs = (
        expr(
            f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L)) AS {name}"
        )
        for word, name in enumerate(_FINGERPRINT_COLUMNS)
    )
    items = sort_array(collect_list(when(is_matchable, col("place")))).alias("items")
    per_owner = owner_items.join(item_ranks, "item", "left").groupBy("owner")
    sets = per_owner.agg(F.count("*").alias("size"), items, *fingerprint_exprs)
    return sets.withColumn("id", xxhash64("owner"))


def _find_size_outliers(owner_items: DataFrame, threshold: float) -> list:
    """Return owners, such as a lone crawler, whose set size is too far from all others to match.

    Sizes are bucketed on a log scale with a base of at least two, so under 64 rows are collected.
    """
    size_bucket = floor(log(max(1 / threshold, 2.0), "count"))
    per_bucket = owner_items.groupBy("owner").count().groupBy(size_bucket)
    bucket_stats = per_bucket.agg(F.count("*"), F.min("owner")).collect()
    adjacent = {bucket + offset for bucket, _, _ in bucket_stats for offset in (-1, 1)}
    return [
        owner
        for bucket, count, owner in bucket_stats
        if count == 1 and bucket not in adjacent
    ]


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Map sets with the same size and shared items to at most two representatives to search."""
    duplicates = sets.groupBy("size", "items").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
    )
    joined = sets.join(
        broadcast_if_small(duplicates.filter("copies > 2")), ["size", "items"], "left"
    )
    representative_id = when(col("id") < col("high"), col("low")).otherwise(col("id"))
    return joined.select(*sets.columns, representative_id.alias("stand_in"))


def _match_within_groups(prefix_index: DataFrame, threshold: float) -> DataFrame:
    """Return the ``other_id`` of the best match found for each ``id`` across its groups.

    An item with too many sets for one task is sharded by their second item. A shard that is still
    too large is split into blocks, and each pair of blocks forms a group.
    """
    max_rows = HOT_KEY_ROWS.of(prefix_index.sparkSession)

    def with_split_count(
        df: DataFrame, keys: list[str], name: str, split_size: int
    ) -> DataFrame:
        splits = df.groupBy(keys).agg(
            ceil(F.count("*") / split_size).cast("int").alias(name)
        )
        return df.join(
            broadcast_if_small(splits.filter(col(name) > 1)), keys, "left"
        ).fillna(1, name)

    def find_matches(group: pa.Table) -> pa.Table:
        return match_group(group, threshold)

    first_pos = col("first")
    num_blocks = col("blocks")
    second_items = F.slice("items", first_pos + 2, col("spare") - first_pos)
    shard_ids = array_distinct(
        transform(second_items, lambda item: item % col("shards"))
    )
    shard = explode(when(col("shards") > 1, shard_ids).otherwise(lit([0])))
    sharded = with_split_count(prefix_index, ["item"], "shards", max_rows).withColumn(
        "shard", shard
    )
    blocked = with_split_count(sharded, ["item", "shard"], "blocks", 2 * max_rows)
    replicated = blocked.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        *("item", "shard", "shards", "id", "owner", "size"),
        least(pmod("id", num_blocks), "other").alias("low"),
        greatest(pmod("id", num_blocks), "other").alias("high"),
        F.slice("items", first_pos + 1, F.size("items")).alias("items"),
    )
    owner_type = prefix_index.schema["owner"].dataType.simpleString()
    schema = f"id long, other_id long, match {owner_type}, similarity double"
    ship_library(prefix_index.sparkSession)
    matches = replicated.groupBy("item", "shard", "low", "high").applyInArrow(
        find_matches, schema
    )
    best_match = F.max(struct("similarity", "match", "other_id"))
    return matches.groupBy("id").agg(best_match["other_id"].alias("other_id"))


def _large_set_candidates(
    prefix_index: DataFrame, threshold: float, pair_limit: int
) -> DataFrame:
    """Return symmetric (``id``, ``other_id``) candidates involving a set over ``pair_limit``."""
    max_overlap = (F.size("items") - col("first")).alias("room")
    entry = struct("id", "size", max_overlap, *_FINGERPRINT_COLUMNS)
    large_sets = prefix_index.filter(col("size") > pair_limit).select(
        "item", entry.alias("a")
    )
    other_sets = prefix_index.filter(col("size") > pair_limit * threshold).select(
        "item", entry.alias("b")
    )
    pairs = (
        large_sets.join(other_sets, "item")
        .filter("a.id != b.id")
        .filter(_passes_fingerprint_filter(threshold))
    )
    return pairs.selectExpr(
        "stack(2, a.id, b.id, b.id, a.id) AS (id, other_id)"
    ).distinct()


def _verify_candidates(
    sets: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Check exact Jaccard similarity and return the best match per ``id`` as ``found``."""
    left = sets.select("id", "owner", "size", "items")
    right = left.toDF("other_id", "match", "other_size", "other_items")
    overlap = F.size(array_intersect("items", "other_items"))
    return (
        candidates.join(left, "id")
        .join(right, "other_id")
        .withColumn("similarity", overlap / (col("size") + col("other_size") - overlap))
        .filter(col("similarity") >= threshold)
        .groupBy("id")
        .agg(F.max(struct("similarity", "match")).alias("found"))
    )


def _passes_fingerprint_filter(threshold: float) -> Column:
    """Check overlap bounds: each differing fingerprint bit implies at least one unshared item."""
    total_size = col("a.size") + col("b.size")
    min_overlap = _min_overlap(total_size, threshold)
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _FINGERPRINT_COLUMNS)
    )
    return (least("a.room", "b.room") >= min_overlap) & (
        total_size - hamming_distance >= 2 * min_overlap
    )


def _min_overlap(total_size: Column, threshold: float) -> Column:
    """Return the overlap two sets with a combined ``total_size`` need to reach the threshold."""
    return total_size * (threshold / (1 + threshold))
