"""Session analytics: session facts, funnel paths and integrity checks.

Each report starts from one fixed-size aggregate per session, so very large sessions add no extra
overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from cartwake.functions.money import revenue
from cartwake.functions.rates import percent
from cartwake.functions.times import micros_to_seconds, micros_between
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import materialize
from cartwake.plans.quantiles import exact_quantiles
from cartwake.schema import ADD_TO_CART, EVENT_TYPES, ORDER, VIEW

TRANSITIONS = {
    "view_to_cart": (VIEW, ADD_TO_CART),
    "cart_to_order": (ADD_TO_CART, ORDER),
    "view_to_order": (VIEW, ORDER),
}


def activity_aggregates() -> list[Column]:
    """Return aggregate expressions for ``views``, ``adds``, ``orders`` and ``revenue``."""
    return [
        count_if(is_type(VIEW)).alias("views"),
        count_if(is_type(ADD_TO_CART)).alias("adds"),
        count_if(is_type(ORDER)).alias("orders"),
        revenue(when(is_type(ORDER), col("price"))).alias("revenue"),
    ]


def first_event_time(event_type: str) -> Column:
    """Return an aggregate expression for the earliest timestamp of the given event type."""
    return F.min(when(is_type(event_type), col("event_at")))


def session_facts(events: DataFrame) -> DataFrame:
    """Return one row per session with its minimum user ID, time range, step counts and revenue."""
    return (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            *activity_aggregates(),
        )
    )


def session_integrity_audit(events: DataFrame) -> DataFrame:
    """Return sessions violating the producer contract: one user, SKU and price, steps in order."""
    has_view, has_add, has_order = (F.max(is_type(step)) for step in EVENT_TYPES)
    view_at, add_at, order_at = (first_event_time(step) for step in EVENT_TYPES)
    violations = {
        "mixed_users": F.min("user_id") != F.max("user_id"),
        "mixed_skus": F.min("sku") != F.max("sku"),
        "mixed_prices": F.min("price") != F.max("price"),
        "missing_step": ~has_view | (has_order & ~has_add),
        "out_of_order": (add_at < view_at) | (order_at < view_at) | (order_at < add_at),
    }
    flags = (
        condition.eqNullSafe(True).alias(name) for name, condition in violations.items()
    )
    return (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(*flags)
        .filter(" OR ".join(violations))
    )


def step_durations(events: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of the time between funnel steps.

    Durations are measured between the first event of each step in a session.
    """
    duration_cols = (
        micros_between(*steps).alias(name) for name, steps in TRANSITIONS.items()
    )
    duration = col("duration")
    percentiles = (50, 90)
    durations = materialize(
        _first_step_times(events)
        .select(*duration_cols)
        .unpivot([], list(TRANSITIONS), "transition", "duration")
        .filter(duration >= 0)
    )
    totals = durations.groupBy("transition").agg(
        count("*").alias("sessions"),
        F.sum(duration.cast("decimal(28,0)")).alias("total"),
    )
    quantiles = exact_quantiles(durations, "transition", "duration", percentiles)
    return totals.join(quantiles, "transition").select(
        "transition",
        "sessions",
        micros_to_seconds(col("total").cast("double") / col("sessions")).alias(
            "mean_seconds"
        ),
        *(micros_to_seconds(col(f"p{p}")).alias(f"p{p}_seconds") for p in percentiles),
    )


def session_paths(events: DataFrame) -> DataFrame:
    """Count sessions per funnel path, such as ``page_view>add_to_cart``."""
    steps = array(
        *(
            struct(
                col(step).alias("at"), lit(rank).alias("rank"), lit(step).alias("step")
            )
            for rank, step in enumerate(EVENT_TYPES)
        )
    )
    sorted_steps = sort_array(F.filter(steps, lambda step: step["at"].isNotNull()))
    path = array_join(sorted_steps["step"], ">").alias("path")
    paths = materialize(
        _first_step_times(events).groupBy(path).agg(count("*").alias("sessions"))
    )
    total_sessions = paths.agg(F.sum("sessions")).scalar()
    return paths.withColumn("share_pct", percent(col("sessions"), total_sessions))


def _first_step_times(events: DataFrame) -> DataFrame:
    """Return each session's earliest timestamp per step, in columns named after the steps."""
    valid_events = filter_not_null(events, "session_id", "event_at")
    return valid_events.groupBy("session_id").agg(
        *(first_event_time(step).alias(step) for step in EVENT_TYPES)
    )
