"""Price analytics: price history, order audits against the catalog, and price sensitivity."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    regr_slope,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cartwake.functions.times import (
    DAY,
    WEEK,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import broadcast_if_small
from cartwake.schema import ADD_TO_CART, ORDER, VIEW

_SLOPE_EPSILON = 1e-9


def sku_price_periods(events: DataFrame) -> DataFrame:
    """Build each SKU's price history as non-overlapping validity periods (SCD Type 2).

    The daily price is the mode of that day's prices, which suppresses stale and mistyped values.
    """
    price_counts = (
        filter_not_null(events, "sku", "event_at")
        .groupBy("sku", utc_date("event_at").alias("day"), "price")
        .count()
    )
    modal_price = F.min(struct(-col("count"), "price"))["price"]
    sku_window = Window.partitionBy("sku").orderBy("day")
    periods = (
        price_counts.groupBy("sku", "day")
        .agg(modal_price.alias("price"))
        .withColumn("changed", col("price") != lag("price").over(sku_window))
        .withColumn("period", count_if("changed").over(sku_window))
        .groupBy("sku", "period", "price")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    return periods.select(
        "sku", "valid_from", valid_to.alias("valid_to"), "price", "days_seen"
    )


def order_price_audit(events: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return orders that do not match the catalog price at order time, each with a ``finding``.

    Orders are joined to the catalog's validity periods. The periods are broadcast when small
    enough, which avoids shuffling the orders.
    """
    valid_to = lead("valid_from").over(
        Window.partitionBy("listed_sku").orderBy("valid_from")
    )
    periods = (
        price_list.groupBy(col("sku").alias("listed_sku"), "valid_from")
        .agg(F.min("price").alias("list_price"))
        .withColumn("valid_to", valid_to)
    )
    join_condition = expr(
        "sku = listed_sku AND event_at >= valid_from AND (valid_to IS NULL OR event_at < valid_to)"
    )
    price = col("price")
    list_price = col("list_price")
    finding = (
        when(list_price.isNull(), "unlisted")
        .when(price < list_price, "undercharged")
        .when(price > list_price, "overcharged")
    )
    orders = filter_not_null(events.filter(is_type(ORDER)), "event_at").join(
        broadcast_if_small(periods), join_condition, "left"
    )
    columns = ("session_id", "user_id", "sku", "event_at", "price", "list_price")
    return filter_not_null(orders.select(*columns, finding.alias("finding")), "finding")


def price_change_impact(
    events: DataFrame, price_list: DataFrame, duration: timedelta = WEEK
) -> DataFrame:
    """Count a SKU's views and orders for ``duration`` before and after each catalog price change.

    Catalog entries that repeat the previous price are ignored. Only events in the observation
    period, from the first to the last ingestion time, are counted. ``days_before`` and
    ``days_after`` give each window's overlap with that period. Counts are null for a window with
    no overlap.
    """
    ingested_micros = unix_micros("ingested_at")
    ingestion_range = events.agg(F.min(ingested_micros), F.max(ingested_micros)).first()
    min_ts, max_ts = (timestamp_micros(lit(bound or 0)) for bound in ingestion_range)
    sku_window = Window.partitionBy("sku").orderBy("changed_at")
    changes = (
        price_list.groupBy("sku", col("valid_from").alias("changed_at"))
        .agg(F.min("price").alias("new_price"))
        .withColumn("old_price", lag("new_price").over(sku_window))
        .filter("old_price != new_price")
        .select("sku", "changed_at", "old_price", "new_price")
    )
    event_at = col("event_at")
    is_after = expr("event_at >= changed_at")
    counts = (
        events.filter(is_type(VIEW, ORDER) & event_at.between(min_ts, max_ts))
        .join(broadcast_if_small(changes), "sku")
        .filter(
            (event_at >= shift_timestamp("changed_at", -duration))
            & (event_at < shift_timestamp("changed_at", duration))
        )
        .groupBy("sku", "changed_at")
        .agg(
            count_if(is_type(VIEW) & ~is_after).alias("views_before"),
            count_if(is_type(ORDER) & ~is_after).alias("orders_before"),
            count_if(is_type(VIEW) & is_after).alias("views_after"),
            count_if(is_type(ORDER) & is_after).alias("orders_after"),
        )
    )
    bounds = [
        shift_timestamp("changed_at", offset)
        for offset in (-duration, timedelta(0), duration)
    ]
    bounds = [least(greatest(bound, min_ts), max_ts) for bound in bounds]
    metrics = []
    for period, (start, end) in zip(("before", "after"), pairwise(bounds), strict=True):
        metrics.append(
            (micros_between(start, end) / to_micros(DAY)).alias(f"days_{period}")
        )
        for name in (f"views_{period}", f"orders_{period}"):
            metrics.append(when(start < end, zeroifnull(name)).alias(name))
    return changes.join(counts, ["sku", "changed_at"], "left").select(
        *changes.columns, *metrics
    )


def sku_price_response(
    events: DataFrame, min_observations: int = 20, min_log_spread: float = 0.01
) -> DataFrame:
    """Compute the least-squares ``slope`` of the add-to-cart flag on log viewed price, per SKU.

    An observation is a session that viewed the SKU. SKUs with too few observations or a nearly
    constant price have no meaningful slope and are excluded.
    """
    observations = (
        filter_not_null(events.filter(is_type(VIEW, ADD_TO_CART)), "session_id", "sku")
        .groupBy("session_id", "sku")
        .agg(
            log(F.min(when(is_type(VIEW), col("price")))).alias("log_price"),
            F.max(is_type(ADD_TO_CART).cast("int")).alias("added"),
        )
    )
    slope = regr_slope("added", "log_price")
    return (
        filter_not_null(observations, "log_price")
        .groupBy("sku")
        .agg(
            count("*").alias("observations"),
            avg("added").alias("add_rate"),
            when(F.abs(slope) < _SLOPE_EPSILON, 0.0).otherwise(slope).alias("slope"),
            (F.max("log_price") - F.min("log_price")).alias("spread"),
        )
        .filter(
            (col("observations") >= min_observations) & (col("spread") > min_log_spread)
        )
        .drop("spread")
    )
