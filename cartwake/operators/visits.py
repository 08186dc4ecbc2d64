"""Sessionize each user's events into visits, split by an inactivity gap.

Visits differ from the producer's sessions, which each cover only one product.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from cartwake.functions.times import (
    MINUTE,
    micros_to_seconds,
    micros_between,
    shift_timestamp,
    slot,
    utc_date,
)
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.schema import ORDER

VISIT_GAP = 30 * MINUTE


def build_partial_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of length ``gap``.

    No gap inside a window is long enough to end a visit, so even a high-volume user such as a
    crawler can be reduced to one row per window before any sort.
    """
    return (
        filter_not_null(events, "user_id", "event_at")
        .groupBy("user_id", slot("event_at", gap).alias("slot"))
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_type(ORDER)).alias("orders"),
        )
        .drop("slot")
    )


def merge_visits(partial_visits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each user's partial and existing visits that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = col("started_at") > shift_timestamp(max_prior_end, gap)
    return (
        partial_visits.withColumn("after_pause", is_new_visit)
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("orders").alias("orders"),
        )
        .drop("visit")
    )


def daily_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Aggregate visits by UTC start date. A bounce is a zero-duration visit with no order."""
    seconds = micros_to_seconds(micros_between("started_at", "ended_at"))
    has_order = col("orders") > 0
    visits = merge_visits(build_partial_visits(events, gap), gap)
    return visits.groupBy(utc_date("started_at").alias("visit_date")).agg(
        count("*").alias("visits"),
        count_if((seconds == 0) & ~has_order).alias("bounces"),
        count_if(has_order).alias("buying_visits"),
        avg(seconds).alias("mean_seconds"),
    )
