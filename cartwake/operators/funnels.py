"""Conversion funnels over page view, add-to-cart and order events.

Except in ``ordered_funnel``, steps are counted independently: an order counts without a preceding
view, so a conversion rate can exceed 100%.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cartwake.functions.rates import percent, compute_conversion_rates
from cartwake.functions.times import DAY, shift_timestamp, utc_date
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.skew import aggregate_by
from cartwake.plans.timelines import Running, with_timeline_values
from cartwake.schema import EVENT_TYPES

# Flag column, total column and chart label for each funnel step.
STEP_FLAGS = ("saw_page", "added_to_cart", "purchased")
STEP_TOTALS = ("total_visitors", "total_adds", "total_purchases")
STEP_LABELS = ("Page View", "Add to Cart", "Order Placed")

PRICE_BANDS = (0, 10, 25, 50, 100, 250, 500)


def step_flags(steps: Sequence[str] = EVENT_TYPES) -> list[Column]:
    """Return an aggregate expression per step: 1 if any event matches the step, otherwise 0."""
    return [
        F.max(when(is_type(step), 1).otherwise(0)).alias(flag)
        for step, flag in zip(steps, STEP_FLAGS, strict=True)
    ]


def step_totals() -> list[Column]:
    """Return aggregate expressions that sum the step flags into step totals."""
    return [
        F.sum(flag).alias(total)
        for flag, total in zip(STEP_FLAGS, STEP_TOTALS, strict=True)
    ]


def with_conversion_rates(totals: DataFrame) -> DataFrame:
    """Add the three conversion rate columns to a DataFrame of step totals."""
    return totals.withColumns(compute_conversion_rates(*STEP_TOTALS))


def user_journeys(
    events: DataFrame, key: str = "user_id", steps: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return one row per ``key``, flagging the steps reached. Null keys form a single group."""
    return events.groupBy(key).agg(*step_flags(steps))


def conversion_funnel(
    events: DataFrame,
    key: str = "user_id",
    steps: Sequence[str] = EVENT_TYPES,
    by: Sequence[str] = (),
    many_keys: bool = False,
) -> DataFrame:
    """Compute exact distinct key counts per step and conversion rates, overall or grouped ``by``.

    Aggregating flags and then summing them shuffles one small row per key and task, whereas three
    distinct counts would first expand every event into three rows. Without ``by``, empty input
    yields one row of nulls.

    Set ``many_keys`` for high-cardinality keys with few events each, such as sessions. It bounds
    the number of keys per task at the cost of an extra scan, and does not affect results.
    """
    keys, flags = [*by, key], step_flags(steps)
    journeys = (
        aggregate_by(events, keys, *flags)
        if many_keys
        else events.groupBy(keys).agg(*flags)
    )
    return with_conversion_rates(journeys.groupBy(*by).agg(*step_totals()))


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Unpivot a funnel row into one row per step, with its percentage of the first step."""
    stages = [
        struct(
            lit(position).alias("step_order"),
            lit(label).alias("step"),
            col(total).alias("users"),
            percent(col(total), col(STEP_TOTALS[0])).alias("pct_of_first"),
        )
        for position, (label, total) in enumerate(
            zip(STEP_LABELS, STEP_TOTALS, strict=True), 1
        )
    ]
    return funnel.select(inline(array(*stages)))


def daily_funnel(events: DataFrame) -> DataFrame:
    """Compute the user funnel per UTC date. Null timestamps are grouped under a null date."""
    dated_events = events.withColumn("event_date", utc_date("event_at"))
    return conversion_funnel(dated_events, by=["event_date"])


def price_band_funnel(
    events: DataFrame, bands: Sequence[int] = PRICE_BANDS
) -> DataFrame:
    """Compute the user funnel per price band. ``bands`` are the inclusive lower bounds."""
    band = coalesce(
        *(when(col("price") >= low, low) for low in sorted(bands, reverse=True))
    )
    return conversion_funnel(events.withColumn("band_from", band), by=["band_from"])


def sku_funnel(events: DataFrame, price_list: DataFrame) -> DataFrame:
    """Compute the user funnel per SKU, with zero counts for ``listed`` SKUs that have no events."""
    journeys = events.groupBy("sku", "user_id").agg(*step_flags())
    observed = journeys.select("sku", lit(False).alias("listed"), *STEP_FLAGS)
    catalog = price_list.select("sku", lit(True), *(lit(0) for _ in STEP_FLAGS))
    totals = (
        observed.union(catalog)
        .groupBy("sku")
        .agg(F.max("listed").alias("listed"), *step_totals())
    )
    return with_conversion_rates(totals)


def new_vs_returning_funnel(events: DataFrame) -> DataFrame:
    """Compute the session funnel for new (started on the user's first day) and later sessions."""
    count_cols = ("viewed", "added", "ordered")
    sessions = (
        filter_not_null(events, "user_id", "session_id", "event_at")
        .groupBy("user_id", "session_id")
        .agg(utc_date(F.min("event_at")).alias("day"), *step_flags())
    )
    # Pre-aggregate to one row per user and day to keep window partitions small, even for crawlers.
    user_days = sessions.groupBy("user_id", "day").agg(
        count("*").alias("sessions"),
        *(
            F.sum(flag).alias(name)
            for flag, name in zip(STEP_FLAGS, count_cols, strict=True)
        ),
    )
    is_first_day = col("day") == F.min("day").over(Window.partitionBy("user_id"))
    return (
        user_days.withColumn(
            "visitor_kind", when(is_first_day, "new").otherwise("returning")
        )
        .groupBy("visitor_kind")
        .agg(*(F.sum(name).alias(name) for name in ("sessions", *count_cols)))
        .withColumns(compute_conversion_rates(*count_cols))
    )


def ordered_funnel(events: DataFrame, conversion_window: timedelta = DAY) -> DataFrame:
    """Compute the strict funnel: a view, then an add-to-cart, then an order of the same SKU.

    All steps must occur within ``conversion_window`` of the view. The shortest sequence containing
    an add uses the last view before it and the first order after it, so one running aggregate in
    each direction replaces a three-way self-join.
    """
    is_view, is_add, is_order = (is_type(step) for step in EVENT_TYPES)
    columns = ("user_id", "sku", "event_at", "event_type")
    sequences = with_timeline_values(
        filter_not_null(events, *columns).select(*columns),
        ["user_id", "sku"],
        "event_at",
        viewed_at=Running("max", when(is_view, col("event_at"))),
        ordered_at=Running("min", when(is_order, col("event_at")), ahead=True),
    )
    deadline = shift_timestamp("viewed_at", conversion_window)
    step_conditions = (
        is_view,
        is_add & (col("event_at") <= deadline),
        is_add & (col("ordered_at") <= deadline),
    )
    users = sequences.groupBy("user_id").agg(
        *(
            F.max(step).alias(name)
            for step, name in zip(step_conditions, STEP_TOTALS, strict=True)
        )
    )
    return with_conversion_rates(
        users.agg(*(count_if(name).alias(name) for name in STEP_TOTALS))
    )
