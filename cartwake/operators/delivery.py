"""Event delivery metrics: data loss, duplicates, consumer lag, ingestion latency and outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from cartwake.functions.money import to_dollars, sum_prices, revenue
from cartwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_to_seconds,
    to_micros,
    micros_between,
    shift_timestamp,
    slot,
    time_bucket_start,
    utc_date,
    utc_hour,
)
from cartwake.operators.staging import (
    EVENT_COLUMNS,
    is_type,
    filter_not_null,
    parse_raw_events,
)
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.quantiles import exact_quantiles
from cartwake.plans.timelines import (
    Running,
    with_timeline_values,
    with_chunked_window_values,
)
from cartwake.schema import ORDER


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ingestion time and the number of ``copies``.

    Events have no id, so rows that match on all six fields are treated as duplicates.
    """
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("ingested_at").alias("ingested_at"), count("*").alias("copies")
    )


def redelivery_inflation(events: DataFrame) -> DataFrame:
    """Return distinct orders and revenue per sale date, plus the excess caused by duplicates."""
    orders = deduplicate_events(
        filter_not_null(events.filter(is_type(ORDER)), "event_at")
    )
    price = col("price")
    duplicate_count = col("copies") - 1
    return orders.groupBy(utc_date("event_at").alias("sale_date")).agg(
        count("*").alias("orders"),
        revenue(price).alias("revenue"),
        F.sum(duplicate_count).alias("extra_orders"),
        to_dollars(sum_prices(price, times=duplicate_count)).alias("extra_revenue"),
    )


def daily_completeness(
    events: DataFrame, hours: Sequence[int] = (0, 6, 24)
) -> DataFrame:
    """Count, per event date, the events not yet ingested the given ``hours`` after end of day."""
    lateness = micros_between(
        time_bucket_start(slot("event_at", DAY) + 1, DAY), "ingested_at"
    )
    missing_counts = (
        count_if(lateness >= to_micros(n * HOUR)).alias(f"missing_after_{n}h")
        for n in hours
    )
    by_date = filter_not_null(events, "event_at").groupBy(
        utc_date("event_at").alias("event_date")
    )
    return by_date.agg(count("*").alias("events"), *missing_counts)


def delivery_reconciliation(sent: DataFrame, raw: DataFrame) -> DataFrame:
    """Count, per event date, the distinct sent events that are missing, stored once or duplicated.

    Prices are not compared. Unlike a join, grouping the union of both sides matches null keys and
    avoids fan-out when both sides contain duplicates.
    """
    key_cols = [name for name in EVENT_COLUMNS if name != "price"]
    combined = sent.select(*key_cols, lit(True).alias("is_sent")).union(
        parse_raw_events(raw, key_cols).select(*key_cols, lit(False))
    )
    events = combined.groupBy(key_cols).agg(
        F.max("is_sent").alias("was_sent"), count_if(~col("is_sent")).alias("copies")
    )
    copies = col("copies")
    return (
        filter_not_null(events.filter("was_sent"), "event_at")
        .groupBy(utc_date("event_at").alias("event_date"))
        .agg(
            count("*").alias("sent"),
            count_if(copies == 0).alias("missing"),
            count_if(copies == 1).alias("stored_once"),
            count_if(copies > 1).alias("stored_repeatedly"),
        )
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's ``next_offset`` per partition.

    Groups can rewind, so this uses the latest commit rather than the highest offset.
    """
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_id", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread count and oldest unread timestamp per consumer group and partition.

    The committed offsets split each partition into a few offset ranges. Messages are counted per
    range in one pass, without being replicated per group, and each group sums its unread ranges.
    """
    offsets = materialize(latest_committed_offsets(commits))
    boundaries = broadcast_if_small(
        offsets.groupBy("partition_id").agg(collect_set("next_offset").alias("cuts"))
    )
    range_start = array_max(
        F.filter("cuts", lambda offset: offset <= col("message_offset"))
    )
    offset_ranges = (
        messages.join(boundaries, "partition_id", "left")
        .groupBy("partition_id", range_start.alias("from_offset"))
        .agg(count("*").alias("messages"), F.min("appended_at").alias("oldest"))
    )
    group_ids = offsets.agg(collect_set("group_id")).scalar()
    is_unread = col("next_offset").isNull() | (col("from_offset") >= col("next_offset"))
    return (
        offset_ranges.withColumn("groups", group_ids)
        .withColumn("group_id", explode("groups"))
        .join(offsets, ["group_id", "partition_id"], "left")
        .groupBy("group_id", "partition_id", "next_offset")
        .agg(
            F.sum(when(is_unread, col("messages")).otherwise(0)).alias("unread"),
            F.min(when(is_unread, col("oldest"))).alias("oldest_unread_at"),
        )
    )


def ingest_latency(raw: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Compute exact quantiles of event-to-ingestion latency per ingestion hour."""
    delay, percentiles = col("delay"), (50, 95, 99)
    delays = parse_raw_events(raw, ["event_at"]).select(
        utc_hour("ingested_at").alias("hour"),
        micros_between("event_at", "ingested_at").alias("delay"),
    )
    delays = filter_not_null(materialize(delays), "delay")
    counts = delays.groupBy("hour").agg(
        count("*").alias("events"),
        micros_to_seconds(F.max(delay)).alias("max_seconds"),
        count_if(delay < 0).alias("future_events"),
        count_if(delay > to_micros(late_threshold)).alias("late_events"),
    )
    return counts.join(
        exact_quantiles(delays, "hour", "delay", percentiles), "hour"
    ).select(
        "hour",
        "events",
        *(micros_to_seconds(col(f"p{p}")).alias(f"p{p}_seconds") for p in percentiles),
        "max_seconds",
        "future_events",
        "late_events",
    )


def arrival_disorder(events: DataFrame) -> DataFrame:
    """Count, per ingestion date, the events that arrived out of order within their session."""
    arrivals = with_timeline_values(
        filter_not_null(events, "session_id", "event_at").select(
            "session_id", "ingested_at", "event_at"
        ),
        ["session_id"],
        "ingested_at",
        seen_before=Running("max", col("event_at"), strict=True),
    )
    lag = micros_between("event_at", "seen_before")
    copies = col("copies")
    return arrivals.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.sum(copies).alias("events"),
        F.sum(when(lag > 0, copies).otherwise(0)).alias("overtaken"),
        micros_to_seconds(F.max(when(lag > 0, lag))).alias("max_lag_seconds"),
    )


def ingest_outages(events: DataFrame, threshold: timedelta = 15 * MINUTE) -> DataFrame:
    """Find ingestion gaps longer than ``threshold``, each with its ``backlog`` of delayed events.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    ingestion times need sorting. Events are joined to gaps by day to avoid a cross join.
    """
    bounds = F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last")
    buckets = materialize(
        events.groupBy(slot("ingested_at", threshold).alias("slot")).agg(*bounds)
    )
    previous_arrival = Running("max", col("last"), strict=True)
    days = sequence(slot("gap_start", DAY), slot("gap_end", DAY))
    gap_days = broadcast_if_small(
        with_chunked_window_values(
            buckets, [], "gap_end", 30 * DAY, gap_start=previous_arrival
        )
        .filter(col("gap_end") > shift_timestamp("gap_start", threshold))
        .select("gap_start", "gap_end", explode(days).alias("day"))
    )
    delayed_events = (
        events.withColumn("day", slot("event_at", DAY))
        .join(gap_days, "day")
        .filter(
            "event_at > gap_start AND event_at < gap_end AND ingested_at >= gap_end"
        )
        .select("gap_start", "gap_end", lit(1).alias("waiting"))
    )
    return (
        delayed_events.union(gap_days.select("gap_start", "gap_end", lit(0)))
        .groupBy("gap_start", "gap_end")
        .agg(
            micros_to_seconds(micros_between("gap_start", "gap_end")).alias(
                "gap_seconds"
            ),
            F.sum("waiting").alias("backlog"),
        )
    )
