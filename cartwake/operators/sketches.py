"""Approximate metrics from fixed-size sketches, where exact results would shuffle every user.

Audiences are theta sketches. They are exact up to 2**lg_k users and depend only on the set of
users, so duplicates and row order do not affect the estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from cartwake.functions.times import (
    micros_to_seconds,
    micros_between,
    monday_of,
    utc_date,
)
from cartwake.operators.funnels import STEP_TOTALS
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.schema import EVENT_TYPES, VIEW

# Defaults for lg_k, the log2 of a sketch's nominal entries.
# The relative standard error is 2**(-lg_k / 2): 0.8% for 14 (128 KB), 1.1% for 13 (64 KB).
AUDIENCE_BITS = 14
REACH_BITS = 13

# Merge in two stages so that no single task merges the partial sketches of an entire large scan.
_MERGE_BUCKETS = 64


def approx_daily_funnel(events: DataFrame, lg_k: int = AUDIENCE_BITS) -> DataFrame:
    """Compute the exact event count and approximate distinct users at each step, per event date."""
    sketches = (
        theta_sketch_agg(when(is_type(step), _hash_user_id()), lg_k).alias(name)
        for step, name in zip(EVENT_TYPES, STEP_TOTALS, strict=True)
    )
    estimates = (_estimate_union(name, lg_k).alias(name) for name in STEP_TOTALS)
    return (
        _with_merge_bucket(filter_not_null(events, "event_at"))
        .groupBy(utc_date("event_at").alias("event_date"), "lane")
        .agg(count("*").alias("events"), *sketches)
        .groupBy("event_date")
        .agg(F.sum("events").alias("events"), *estimates)
    )


def daily_audiences(events: DataFrame, lg_k: int = REACH_BITS) -> DataFrame:
    """Build an ``audience`` sketch of viewers per SKU and ``view_date``, intended for storage."""
    views = filter_not_null(events.filter(is_type(VIEW)), "user_id", "sku", "event_at")
    grouped_views = views.groupBy("sku", utc_date("event_at").alias("view_date"))
    return grouped_views.agg(theta_sketch_agg(_hash_user_id(), lg_k).alias("audience"))


def weekly_reach(audiences: DataFrame, lg_k: int = REACH_BITS) -> DataFrame:
    """Estimate distinct ``viewers`` per SKU and week by merging ``daily_audiences`` sketches."""
    return audiences.groupBy("sku", monday_of("view_date").alias("week_start")).agg(
        size(collect_set("view_date")).cast("long").alias("days_seen"),
        _estimate_union("audience", lg_k).alias("viewers"),
    )


def approx_audience_overlap(
    events: DataFrame, n: int = 20, lg_k: int = AUDIENCE_BITS
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the top ``n`` viewed SKUs."""
    views = filter_not_null(events.filter(is_type(VIEW)), "user_id", "sku")
    top_skus = views.groupBy("sku").count().orderBy(desc("count"), "sku").limit(n)
    audiences = (
        _with_merge_bucket(views.join(broadcast(top_skus), "sku", "left_semi"))
        .groupBy("sku", "lane")
        .agg(theta_sketch_agg(_hash_user_id(), lg_k).alias("audience"))
        .groupBy("sku")
        .agg(theta_union_agg("audience", lg_k).alias("audience"))
    )
    pairs = (
        audiences.agg(collect_list(struct("sku", "audience")).alias("leaders"))
        .withColumn("a", explode("leaders"))
        .select("a", explode("leaders").alias("b"))
        .filter("a.sku < b.sku")
    )
    union_size = theta_sketch_estimate(theta_union("a.audience", "b.audience", lg_k))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return pairs.select(
        col("a.sku").alias("sku_a"),
        col("b.sku").alias("sku_b"),
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("both_users"),
    )


def approx_latency_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate ingestion latency quantiles per ingestion date, within a relative ``rank_error``."""
    latency = micros_between("event_at", "ingested_at")
    quantiles = percentile_approx(
        latency, [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        filter_not_null(events, "event_at")
        .groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(count("*").alias("events"), quantiles.alias("delays"))
        .select(
            "ingest_date", "events", posexplode("delays").alias("position", "delay")
        )
        .select(
            "ingest_date",
            lit(list(percentiles))[col("position")].alias("pct"),
            "events",
            micros_to_seconds(col("delay")).alias("delay_seconds"),
        )
    )


def heavy_hitter_keys(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "sku"),
    min_support: float = 0.005,
) -> DataFrame:
    """Find values in more than a ``min_support`` fraction of rows, with estimated ``events``.

    A single pass builds frequent-items sketches with an error below 10% of ``min_support``.
    Filtering at 90% of it therefore misses no heavy hitter and includes no value below 80% of it.
    """
    error = min_support / 10
    max_tracked = int(4 / error)
    top_k = int(1 / (min_support - 2 * error)) + 1
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in columns
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch")
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        _with_merge_bucket(events)
        .groupBy("lane")
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch)
        .select("rows", "field_name", top_items.alias("field_value", "events"))
        .filter(
            isnotnull("field_value")
            & (col("events") > col("rows") * (min_support - error))
        )
        .drop("rows")
    )


def _hash_user_id() -> Column:
    """Hash user IDs so that null and empty strings, which sketches skip, each count as a user."""
    return xxhash64("user_id")


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def _estimate_union(sketch_col: str, lg_k: int) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, lg_k))
