"""Sales analytics: revenue, order attribution and cart abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from cartwake.functions.money import to_dollars, sum_prices, revenue, round_to_cents
from cartwake.functions.times import (
    DAY,
    WEEK,
    monday_of,
    shift_timestamp,
    slot,
    utc_date,
)
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import broadcast_if_small
from cartwake.plans.ranking import rank_globally
from cartwake.plans.timelines import Running, with_timeline_values
from cartwake.schema import ADD_TO_CART, ORDER, VIEW

# Rollup grain labels, indexed by Spark's grouping ID for a cube over week and SKU.
_GRAINS = ("week_sku", "week", "sku", "total")


def revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue by week, SKU, both and overall."""
    week_start = monday_of(utc_date("event_at")).alias("week_start")
    buyer_totals = (
        events.filter(is_type(ORDER))
        .groupBy(week_start, "sku", "user_id")
        .agg(count("*").alias("orders"), sum_prices(col("price")).alias("total"))
    )
    has_null_buyer = F.max(isnull("user_id").cast("long"))
    cube = buyer_totals.cube("week_start", "sku").agg(
        lit(list(_GRAINS))[grouping_id().cast("int")].alias("grain"),
        F.sum("orders").alias("orders"),
        (count_distinct("user_id") + has_null_buyer).alias("buyers"),
        to_dollars(F.sum("total")).alias("revenue"),
    )
    return cube.select("grain", "week_start", "sku", "orders", "buyers", "revenue")


def daily_sku_sales(events: DataFrame) -> DataFrame:
    """Count ``orders`` and compute their exact ``total`` per UTC ``sale_date`` and SKU."""
    return (
        filter_not_null(events.filter(is_type(ORDER)), "event_at")
        .groupBy(utc_date("event_at").alias("sale_date"), "sku")
        .agg(count("*").alias("orders"), sum_prices(col("price")).alias("total"))
    )


def daily_top_skus(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` SKUs by revenue, with their previous-day rank even beyond ``n``.

    The windows process one row per SKU and day, so they scale with catalog size, not event volume.
    """
    rank_window = Window.partitionBy("sale_date").orderBy(
        round_to_cents(col("total")).desc(), "sku"
    )
    prev_day_window = (
        Window.partitionBy("sku").orderBy(unix_date("sale_date")).rangeBetween(-1, -1)
    )
    return (
        daily_sku_sales(filter_not_null(events, "sku"))
        .withColumn("place", row_number().over(rank_window))
        .select(
            "sale_date",
            "place",
            "sku",
            "orders",
            to_dollars(col("total")).alias("revenue"),
            F.max("place").over(prev_day_window).alias("previous_place"),
        )
        .filter(col("place") <= n)
    )


def sku_revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank all SKUs by revenue, with their individual and cumulative share of the total."""
    revenues = (
        filter_not_null(events.filter(is_type(ORDER)), "sku")
        .groupBy("sku")
        .agg(round_to_cents(sum_prices(col("price"))).alias("revenue"))
    )
    ranked = rank_globally(revenues, [desc("revenue"), "sku"], weight="revenue")
    sku_revenue, cumulative_revenue, total_revenue = (
        col(name).cast("double")
        for name in ("revenue", "running_weight", "total_weight")
    )
    return ranked.select(
        "sku",
        col("place").cast("int"),
        sku_revenue.alias("revenue"),
        try_divide(sku_revenue, total_revenue).alias("share"),
        try_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
    )


def order_attribution(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute first-touch attribution of orders and revenue per ``entry_sku``.

    The entry SKU is the buyer's first view in the ``lookback`` window before the order. Each order
    is shifted to the start of that window, where a forward-looking aggregate finds the first view.
    This avoids joining every order to all of the user's views.
    """
    events = filter_not_null(
        events.filter(is_type(VIEW, ORDER)), "user_id", "sku", "event_at"
    )
    is_order = is_type(ORDER)
    sort_ts = when(is_order, shift_timestamp("event_at", -lookback)).otherwise(
        col("event_at")
    )
    price = when(is_order, col("price")).alias("price")
    timeline = events.select("user_id", sort_ts.alias("at"), "sku", "event_type", price)
    first_view = Running("min", when(~is_order, struct("at", "sku")), ahead=True)
    entry_sku = when(
        col("entry.at") <= shift_timestamp("at", lookback), col("entry.sku")
    )
    same_sku_orders = when(col("sku") == col("entry_sku"), col("copies")).otherwise(0)
    return (
        with_timeline_values(timeline, ["user_id"], "at", entry=first_view)
        .filter(is_order)
        .withColumn("entry_sku", entry_sku)
        .groupBy("entry_sku")
        .agg(
            F.sum("copies").alias("orders"),
            F.sum(same_sku_orders).alias("same_sku_orders"),
            to_dollars(sum_prices(col("price"), times=col("copies"))).alias("revenue"),
        )
    )


def cart_recovery(events: DataFrame, recovery_window: timedelta = WEEK) -> DataFrame:
    """Count total, abandoned and recovered carts per SKU, and sum the abandoned value.

    An abandoned cart is recovered if its user orders the SKU in another session within
    ``recovery_window``. With time bucketed by that duration, this holds if and only if the last
    order in the cart's bucket is at or after the cart, or the first order in the next bucket is
    within the window. Each cart therefore joins to one summary row instead of all the user's orders.
    """
    keys = ("user_id", "sku")
    event_at = col("event_at")
    events = filter_not_null(
        events.filter(is_type(ADD_TO_CART, ORDER)), *keys, "session_id", "event_at"
    )
    sessions = events.groupBy(*keys, "session_id").agg(
        F.min(when(is_type(ADD_TO_CART), struct("event_at", "price"))).alias("cart"),
        F.min(is_type(ADD_TO_CART)).alias("is_left"),
    )
    carts = filter_not_null(sessions, "cart").select(*keys, "cart.*", "is_left")

    bucket_offset = col("slots_back")
    orders = (
        events.filter(is_type(ORDER))
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy(*keys, (slot(event_at, recovery_window) - bucket_offset).alias("slot"))
        .agg(
            F.max(when(bucket_offset == 0, event_at)).alias("last_order"),
            F.min(when(bucket_offset == 1, event_at)).alias("next_order"),
        )
    )
    # An abandoned cart's session has no order for the SKU, so any match is from another session.
    in_window = (col("last_order") >= event_at) | (
        col("next_order") <= shift_timestamp(event_at, recovery_window)
    )
    is_abandoned = col("is_left")
    return (
        carts.withColumn("slot", slot(event_at, recovery_window))
        .join(broadcast_if_small(orders), [*keys, "slot"], "left")
        .groupBy("sku")
        .agg(
            count("*").alias("carts"),
            count_if(is_abandoned).alias("abandoned"),
            count_if(is_abandoned & in_window).alias("recovered"),
            revenue(when(is_abandoned, col("price"))).alias("abandoned_value"),
        )
    )
