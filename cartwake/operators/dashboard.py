"""Shop dashboard metrics, computed over all stored rows without the staging filter."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    stack,
    when,
    zeroifnull,
)

from cartwake.functions.labels import format_count, format_dollars, format_percent
from cartwake.functions.money import sum_prices, round_to_cents
from cartwake.functions.payloads import parse_event_sql, parse_price_sql
from cartwake.functions.times import timestamp_literal, shift_timestamp, utc_hour
from cartwake.operators.funnels import (
    STEP_TOTALS,
    step_flags,
    step_totals,
    with_conversion_rates,
)
from cartwake.operators.staging import (
    is_type,
    filter_not_null,
    prefilter_by_event_type,
    parse_raw_events,
)
from cartwake.plans.lineage import materialize
from cartwake.plans.skew import spread
from cartwake.schema import EVENT_FIELDS, ORDER

# Default display limits.
TRAILING_HOURS = 24
TOP_SKUS = 10
FEED_LENGTH = 20

FEED_COLUMNS = ("event_time", "event_type", "user_id", "session_id", "sku", "price")


def total_events(raw: DataFrame) -> DataFrame:
    """Count the stored rows."""
    return raw.agg(count("*").alias("total_events"))


def compute_kpis(events: DataFrame, weight: str = "1") -> DataFrame:
    """Compute ``total_events``, funnel totals and conversion rates in one pass over typed events.

    ``weight`` is a SQL expression for the number of events each row represents.
    """
    user_funnels = events.groupBy("user_id").agg(
        F.sum(expr(weight)).alias("events"), *step_flags()
    )
    event_count = coalesce(F.sum("events"), lit(0)).alias("total_events")
    return with_kpi_rates(user_funnels.agg(event_count, *step_totals()))


def with_kpi_rates(totals: DataFrame) -> DataFrame:
    """Add conversion rates in dashboard order, with the overall ``conversion_rate`` first."""
    return with_conversion_rates(totals).select(
        "total_events",
        *STEP_TOTALS,
        col("overall_conversion_pct").alias("conversion_rate"),
        "page_to_cart_pct",
        "cart_to_order_pct",
    )


def raw_funnel(raw: DataFrame) -> DataFrame:
    """Compute the user funnel over all raw rows, regardless of price or timestamp."""
    return compute_kpis(parse_raw_events(raw, ["user_id", "event_type"])).drop(
        "total_events"
    )


def kpi_summary(raw: DataFrame) -> DataFrame:
    """Return the KPI row with display labels and ``has_data``, which is false without visitors."""
    return compute_kpis(parse_raw_events(raw, ["user_id", "event_type"])).withColumns(
        {
            "has_data": coalesce(col("total_visitors") > 0, lit(False)),
            "events_label": format_count(col("total_events")),
            "conversion_label": format_percent(col("conversion_rate")),
        }
    )


def build_kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Unpivot a ``compute_kpis`` row into five tiles with ``place``, ``tile`` and two labels."""

    def count_label(name: str) -> Column:
        return format_count(zeroifnull(name))

    def rate_label(name: str, suffix: str = "") -> Column:
        return concat(format_percent(col(name)), lit(suffix))

    tiles = [
        ("Total Events", count_label("total_events"), None),
        ("Unique Visitors", count_label("total_visitors"), None),
        (
            "Add to Cart",
            count_label("total_adds"),
            rate_label("page_to_cart_pct", " of visitors"),
        ),
        (
            "Orders",
            count_label("total_purchases"),
            rate_label("cart_to_order_pct", " of carts"),
        ),
        ("Overall Conversion", rate_label("conversion_rate"), None),
    ]
    cells = (
        lit(cell)
        for index, tile in enumerate(tiles, start=1)
        for cell in (index, *tile)
    )
    rows = stack(lit(len(tiles)), *cells)
    return kpis.select(rows.alias("place", "tile", "value_label", "delta_label"))


def counts_per_hour(events: DataFrame) -> DataFrame:
    """Return ``event_count`` per UTC event ``hour`` and event type. Empty hours are omitted."""
    by_hour = events.groupBy(utc_hour("event_at").alias("hour"), "event_type")
    return by_hour.agg(count("*").alias("event_count"))


def is_in_trailing_window(
    as_of: datetime | None, hours: int = TRAILING_HOURS
) -> Column:
    """Check whether an event is at most ``hours`` before ``as_of`` (default: now), or after it."""
    return col("event_at") >= shift_timestamp(
        timestamp_literal(as_of), -timedelta(hours=hours)
    )


def hourly_event_counts(
    raw: DataFrame, as_of: datetime | None = None, hours: int = TRAILING_HOURS
) -> DataFrame:
    """Count events per hour and type over the trailing window. The first hour is partial."""
    events = parse_raw_events(raw, ["event_type", "event_at"]).filter(
        is_in_trailing_window(as_of, hours)
    )
    return counts_per_hour(events).orderBy("hour", "event_type")


def top_skus(raw: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """Return the top SKUs by revenue from a raw batch or stream. Only likely orders are parsed."""
    events = parse_raw_events(
        prefilter_by_event_type(raw, ORDER), ["event_type", "sku", "price"]
    )
    by_sku = events.filter(is_type(ORDER)).groupBy("sku")
    sales = by_sku.agg(
        count("*").alias("orders"), sum_prices(col("price")).alias("total")
    )
    return rank_top_skus(sales, n)


def rank_top_skus(sales: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """Return the top ``n`` SKUs by revenue (``total`` rounded to cents), breaking ties by SKU."""
    revenue = round_to_cents(col("total"))
    return (
        sales.orderBy(revenue.desc(), "sku")
        .limit(n)
        .select(
            "sku",
            "orders",
            revenue.cast("double").alias("revenue"),
            format_dollars(revenue).alias("revenue_label"),
        )
    )


def latest_arrivals(raw: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Return feed rows for the ``n`` most recently ingested events, including ``ingested_at``.

    Tie-breaking depends on the payload, so a first pass over ingestion times alone selects the
    candidate rows. Only those are parsed.
    """
    latest = raw.select("ingested_at").orderBy(desc("ingested_at")).limit(n)
    candidates = raw.filter(
        col("ingested_at") >= latest.agg(F.min("ingested_at")).scalar()
    )
    event = expr(parse_event_sql("event_json", EVENT_FIELDS, exact=EVENT_FIELDS)).alias(
        "event"
    )

    # Cast the string to decimal so that 1.005 rounds up; the nearest double is just below it.
    price = expr(parse_price_sql("event.price"))
    rounded_price = col("event.price").try_cast("decimal(20,2)").cast("double")
    feed = candidates.select(event, "ingested_at").select(
        col("event.timestamp").alias("event_time"),
        "event.event_type",
        "event.user_id",
        "event.session_id",
        "event.sku",
        when(price.isNotNull(), coalesce(rounded_price, price)).alias("price"),
        "ingested_at",
    )
    return limit_feed(feed, n)


def feed_order() -> list[Column]:
    """Return the feed's sort keys: latest ingestion, latest event time, then the other columns."""
    tiebreakers = (asc_nulls_last(name) for name in FEED_COLUMNS[1:])
    return [desc("ingested_at"), desc_nulls_last("event_time"), *tiebreakers]


def limit_feed(feed: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in feed order."""
    return feed.orderBy(feed_order()).limit(n)


def recent_events(raw: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Return the ``n`` most recently ingested events, keeping their original timestamp strings."""
    return latest_arrivals(raw, n).select(*FEED_COLUMNS)


def build_panels(raw: DataFrame, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """Return the five panels and the tiles by name. Those that need all payloads share one pass."""
    is_order = is_type(ORDER)
    hour = when(is_in_trailing_window(as_of), utc_hour("event_at")).alias("hour")
    total = sum_prices(when(is_order, col("price"))).alias("total")
    summary = materialize(
        parse_raw_events(
            spread(raw), ["user_id", "event_type", "sku", "price", "event_at"]
        )
        .groupBy("user_id", "event_type", hour, when(is_order, col("sku")).alias("sku"))
        .agg(count("*").alias("events"), total)
    )
    by_hour = filter_not_null(summary, "hour").groupBy("hour", "event_type")
    by_sku = summary.filter(is_order).groupBy("sku")
    sales = by_sku.agg(F.sum("events").alias("orders"), F.sum("total").alias("total"))
    return {
        "funnel": compute_kpis(summary).drop("total_events"),
        "hourly": by_hour.agg(F.sum("events").alias("event_count")),
        "top_skus": rank_top_skus(sales),
        "recent": latest_arrivals(raw),
        "total_events": total_events(raw),
        "tiles": build_kpi_tiles(compute_kpis(summary, "events")),
    }
