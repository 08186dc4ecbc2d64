"""Shopper activity tables maintained incrementally from a stream of typed events.

These jobs use no watermark, so arbitrarily late rows still correct the result. Each batch only
appends its own changes, so its cost does not depend on the table size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from cartwake.functions.times import (
    HOUR,
    MINUTE,
    micros_to_seconds,
    micros_between,
    shift_timestamp,
    slot,
)
from cartwake.operators.staging import (
    is_type,
    is_valid_event,
    filter_not_null,
    filter_valid_events,
)
from cartwake.operators.visits import VISIT_GAP, merge_visits, build_partial_visits
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.schema import ADD_TO_CART, ORDER, VIEW
from cartwake.sources.versioned import Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import Batch, LiveTable

CART_ABANDONMENT_TIMEOUT = 30 * MINUTE


class LiveVisits(LiveTable):
    """User events sessionized into visits by inactivity gap. A late event may merge two visits.

    Each batch appends partial visits built from its own events. These are merged on read, and the
    merged visits are persisted during compaction.
    """

    name = "live_visits"
    reads = "events"
    schema = "user_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT, orders BIGINT"

    def __init__(self, warehouse: Warehouse, gap: timedelta = VISIT_GAP):
        super().__init__(warehouse)
        self.gap = gap

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).select("user_id", "event_type", "event_at")

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        snapshot.append(
            self.combined(build_partial_visits(batch.rows, self.gap)), batch.progress()
        )

    def combined(self, df: DataFrame) -> DataFrame:
        return merge_visits(df, self.gap)


class LiveAbandonedCarts(LiveTable):
    """Sessions whose first cart timed out without an order, as of the latest ingestion time.

    Event time is split into buckets the length of the timeout. A cart converts in time if and only
    if its bucket's last order is at or after the add-to-cart, or the next bucket's first order is
    at or before the deadline. State size is therefore constant per session and bucket, regardless
    of event count. Each batch appends the carts it updated, and each session's first cart is
    selected on read.
    """

    name = "live_abandoned_carts"
    reads = "events"
    schema = (
        "session_id STRING, user_id STRING, sku STRING, price DOUBLE, added_at TIMESTAMP, "
        "unordered BOOLEAN"
    )
    output_mode = "update"
    has_large_state = True

    def __init__(
        self, warehouse: Warehouse, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
    ):
        super().__init__(warehouse)
        self.wait = timeout

    def changes(self, stream: DataFrame) -> DataFrame:
        # Irrelevant rows are grouped under an all-null key and only advance the ingestion clock.
        event_at = col("event_at")
        is_relevant = (
            is_valid_event()
            & is_type(ADD_TO_CART, ORDER)
            & col("session_id").isNotNull()
        )
        is_relevant &= event_at.isNotNull()
        is_add = is_relevant & is_type(ADD_TO_CART)
        is_order = is_relevant & is_type(ORDER)
        bucket_offsets = explode(when(is_order, lit([0, 1])).otherwise(lit([0])))
        bucket_offset = col("slots_back")
        buckets = (
            stream.select(
                "*", event_at.alias("added_at"), bucket_offsets.alias("slots_back")
            )
            .groupBy(
                when(is_relevant, col("session_id")).alias("cart_session"),
                when(is_relevant, slot(event_at, self.wait) - bucket_offset).alias(
                    "slot"
                ),
            )
            .agg(
                F.min(when(is_add, _cart_struct())).alias("cart"),
                F.max(when(is_order & (bucket_offset == 0), event_at)).alias(
                    "last_order"
                ),
                F.min(when(is_order & (bucket_offset == 1), event_at)).alias(
                    "next_order"
                ),
                F.max("ingested_at").alias("ingested_at"),
            )
        )
        added_at = col("cart.added_at")
        deadline = shift_timestamp(added_at, self.wait)
        is_ordered = (col("last_order") >= added_at) | (col("next_order") <= deadline)
        is_unordered = (~is_ordered.eqNullSafe(True)).alias("unordered")
        session_id = col("cart_session").alias("session_id")
        return buckets.select(session_id, "cart.*", is_unordered, "ingested_at")

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        batch = batch.materialized()
        carts = filter_not_null(batch.rows, "added_at").drop(
            "no_sku", "no_user", "ingested_at"
        )
        progress = batch.progress(clock=batch.clock_after(snapshot))
        snapshot.append(self.table.clustered(carts), progress)

    def combined(self, df: DataFrame) -> DataFrame:
        # Keep each session's earliest cart. For the same cart, the row marked as ordered is newer.
        first_carts = df.groupBy("session_id").agg(
            F.min(_cart_struct("unordered")).alias("cart")
        )
        return first_carts.select("session_id", "cart.*").select(df.columns)

    def read(self) -> DataFrame:
        snapshot = self.table.snapshot()
        clock = timestamp_micros(lit(snapshot.progress.get("clock")).cast("long"))
        is_overdue = col("added_at") < shift_timestamp(clock, -self.wait)
        return (
            self.combined(snapshot.read())
            .filter(col("unordered") & is_overdue)
            .drop("unordered")
        )


def _cart_struct(*extra_columns: str) -> Column:
    """Build a cart struct that sorts by time, price, SKU and user, with null SKUs and users last."""
    no_sku = isnull("sku").alias("no_sku")
    no_user = isnull("user_id").alias("no_user")
    return struct(
        "added_at", "price", no_sku, "sku", no_user, "user_id", *extra_columns
    )


class LiveViewToOrder(LiveTable):
    """Orders joined to preceding views of the same session and SKU within a lookback window.

    A stream-stream join would keep every view in state indefinitely. Instead, past events are
    stored in a Parquet table, and a batch reads only the hourly partitions near its own events.
    """

    name = "live_view_to_order"
    reads = "events"
    schema = "session_id STRING, sku STRING, viewed_at TIMESTAMP, ordered_at TIMESTAMP, seconds DOUBLE"
    _EVENT = ("session_id", "sku", "event_type", "event_at")

    def __init__(
        self, warehouse: Warehouse, lookback: timedelta = CART_ABANDONMENT_TIMEOUT
    ):
        super().__init__(warehouse)
        self.within = lookback
        seen_schema = (
            "session_id STRING, sku STRING, event_type STRING, event_at TIMESTAMP, "
            "first_batch BIGINT, hour_number BIGINT"
        )
        self.seen = self.own_table("seen", seen_schema, ["hour_number"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(
            filter_valid_events(stream).filter(is_type(VIEW, ORDER)), *self._EVENT
        ).select(*self._EVENT)

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        seen_snapshot = self.seen.snapshot()
        events = batch.rows.withColumn("first_batch", lit(batch.number).cast("long"))
        if seen_snapshot.folders:
            events = events.unionByName(self._seen_around(batch.rows, seen_snapshot))
        first_batch = F.min("first_batch").alias("first_batch")
        events = materialize(events.groupBy(*self._EVENT).agg(first_batch))

        # Events record their first batch, so they still count as new if that batch is replayed.
        is_new = col("first_batch") == batch.number
        if not batch.is_in(seen_snapshot):
            new_events = events.filter(is_new).withColumn(
                "hour_number", slot("event_at", HOUR)
            )
            seen_snapshot.append(self.seen.clustered(new_events), batch.progress())
        snapshot.append(
            self._new_matches(events.withColumn("is_new", is_new)), batch.progress()
        )

    def _seen_around(self, events: DataFrame, seen_snapshot: Snapshot) -> DataFrame:
        first_hour, last_hour = (
            slot(shift_timestamp("event_at", delta), HOUR)
            for delta in (-self.within, self.within)
        )
        hours = events.select(
            explode(sequence(first_hour, last_hour)).alias("hour_number")
        )
        join_keys = broadcast_if_small(events.select("session_id", "sku").distinct())
        nearby_events = seen_snapshot.touched_by(hours).read().drop("hour_number")
        return nearby_events.join(join_keys, ["session_id", "sku"], "left_semi")

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Return the view-order pairs in which at least one event is new.

        The time bucket in the join key reduces skew from long sessions and limits the join to
        nearby events.
        """
        time_bucket = slot("event_at", self.within)
        views = events.filter(is_type(VIEW)).select(
            "session_id",
            "sku",
            time_bucket.alias("slot"),
            col("event_at").alias("viewed_at"),
            col("is_new").alias("view_is_new"),
        )
        orders = events.filter(is_type(ORDER)).select(
            "session_id",
            "sku",
            explode(array(time_bucket - 1, time_bucket)).alias("slot"),
            col("event_at").alias("ordered_at"),
            col("is_new").alias("order_is_new"),
        )
        in_window = col("ordered_at").between(
            col("viewed_at"), shift_timestamp("viewed_at", self.within)
        )
        seconds = micros_to_seconds(micros_between("viewed_at", "ordered_at"))
        return (
            views.join(orders, ["session_id", "sku", "slot"])
            .filter(in_window & (col("view_is_new") | col("order_is_new")))
            .select(
                "session_id", "sku", "viewed_at", "ordered_at", seconds.alias("seconds")
            )
        )
