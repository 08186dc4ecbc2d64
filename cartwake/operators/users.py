"""User analytics: retention, active users, RFM scores and burst detection.

Windows partitioned only by user process one row per day or week, not individual events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwake.functions.money import sum_prices, round_to_cents
from cartwake.functions.rates import percent
from cartwake.functions.times import MINUTE, monday_of, shift_timestamp, utc_date
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import materialize
from cartwake.plans.quantiles import exact_quantiles
from cartwake.plans.timelines import Running, with_timeline_values
from cartwake.schema import ORDER


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for each weekly cohort of new users."""
    user_weeks = (
        filter_not_null(events, "user_id", "event_at")
        .groupBy("user_id", monday_of(utc_date("event_at")).alias("week"))
        .agg(F.max(is_type(ORDER)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        user_weeks.groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention_pct", percent(col("active_users"), col("cohort_size")))
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users over trailing ``window_days``, per date with events.

    On any date, a user is represented by their most recent active day. It is therefore enough to
    count users by active day and gap to their next one, then explode those few counts across dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    user_days = filter_not_null(events, "user_id", "event_at").select(
        "user_id", utc_date("event_at").alias("day")
    )
    activity_intervals = user_days.distinct().select(
        "day",
        lag("day").over(user_window).isNull().alias("is_first"),
        least(
            datediff(lead("day").over(user_window), "day"), lit(max(window_days))
        ).alias("lasts"),
    )
    days_since_active = col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        activity_intervals.groupBy(activity_intervals.columns)
        .count()
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", days_since_active).alias("event_date"))
        .agg(
            F.min(days_since_active).alias("youngest"),
            count_users_if(col("is_first") & (days_since_active == 0)).alias(
                "new_users"
            ),
            *(
                count_users_if(days_since_active < n).alias(f"users_{n}d")
                for n in window_days
            ),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def time_to_first_order(events: DataFrame) -> DataFrame:
    """Estimate the share of each weekly cohort that orders within ``days`` of first being seen.

    Uses the Kaplan-Meier estimator: users without an order are right-censored at the last observed
    date. Days are based on ingestion time because producer clocks can be off by years.
    """
    ingest_date = utc_date("ingested_at")
    users = (
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(
            F.min(ingest_date).alias("first_day"),
            F.min(when(is_type(ORDER), ingest_date)).alias("order_day"),
        )
        .withColumn(
            "last_day", coalesce("order_day", events.agg(F.max(ingest_date)).scalar())
        )
    )
    duration_counts = users.groupBy(
        monday_of("first_day").alias("cohort_week"),
        datediff("last_day", "first_day").alias("days"),
    ).agg(count("*").alias("users"), count("order_day").alias("first_orders"))
    cohort_window = Window.partitionBy("cohort_week")
    at_risk = (
        F.sum("users").over(cohort_window.orderBy(desc("days"))).alias("waiting_users")
    )
    survival = product(1 - col("first_orders") / col("waiting_users"))
    risk_table = duration_counts.select("cohort_week", "days", at_risk, "first_orders")
    return risk_table.withColumn(
        "ordered_share", 1 - survival.over(cohort_window.orderBy("days"))
    )


def buyer_rfm(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is one plus the number of quintile cutoffs below the value, so ties get the same score.
    Computing the twelve cutoffs avoids three global sorts of the buyers.
    """
    buyers = materialize(
        filter_not_null(events.filter(is_type(ORDER)), "user_id", "event_at")
        .groupBy("user_id")
        .agg(
            F.max("event_at").alias("last_order_at"),
            count("*").alias("orders"),
            round_to_cents(sum_prices(col("price"))).alias("revenue"),
        )
    )
    measures = {
        "recency_score": unix_micros("last_order_at"),
        "frequency_score": col("orders"),
        "money_score": col("revenue"),
    }
    values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    quintiles = exact_quantiles(values, "measure", "value", (20, 40, 60, 80))
    cutoffs = {name: bounds for name, *bounds in quintiles.collect()}
    scores = {
        name: sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs.get(name, ())), lit(1)
        )
        for name, value in measures.items()
    }
    return buyers.withColumns(scores).withColumn(
        "revenue", col("revenue").cast("double")
    )


def peak_pace(events: DataFrame, duration: timedelta = MINUTE) -> DataFrame:
    """Return each user's distinct ``events``, peak count in any ``duration``, and first peak time.

    Uses a sweep line: each event adds 1 to a running sum and subtracts 1 ``duration`` later. A
    sliding window frame would be recomputed for each row, which is quadratic for the high-volume
    users this is meant to detect.
    """
    dedup_keys = ("user_id", "session_id", "event_type", "sku", "event_at")
    delta = col("change")
    delta_ts = when(delta > 0, col("event_at")).otherwise(
        shift_timestamp("event_at", duration)
    )

    def explode_deltas(df: DataFrame) -> DataFrame:
        deltas = (
            df.select(*dedup_keys)
            .distinct()
            .withColumn("change", explode(lit([1, -1])))
        )
        return deltas.select("user_id", delta_ts.alias("at"), delta)

    def aggregate_peaks(df: DataFrame) -> DataFrame:
        peak = F.max(struct("pace", (-unix_micros("at")).alias("earliness")))
        increments = df.filter(delta > 0)
        return increments.groupBy("user_id").agg(
            F.sum(delta).alias("events"),
            peak["pace"].alias("peak_events"),
            timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )

    valid_events = filter_not_null(events, "user_id", "event_at").select(*dedup_keys)
    return with_timeline_values(
        valid_events,
        ["user_id"],
        "at",
        explode_deltas,
        aggregate_peaks,
        pace=Running("sum", delta),
    )


def burst_users(
    events: DataFrame, threshold: int = 10, duration: timedelta = MINUTE
) -> DataFrame:
    """Return likely bots: users with at least ``threshold`` distinct events within ``duration``."""
    return peak_pace(events, duration).filter(col("peak_events") >= threshold)
