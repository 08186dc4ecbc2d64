"""Dashboard panels maintained incrementally from a stream of raw rows.

Each matches its batch counterpart on the same input, regardless of row order or batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline_outer,
    lit,
    struct,
    timestamp_micros,
    when,
)

from cartwake.functions.times import HOUR, to_micros, slot
from cartwake.operators import dashboard
from cartwake.operators.funnels import STEP_TOTALS
from cartwake.operators.staging import is_type, parse_raw_events
from cartwake.plans.skew import spread
from cartwake.schema import EVENT_TYPES
from cartwake.sources.versioned import ADDED, Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import Batch, LiveTable, aggregate_with_first_seen


class LiveFunnel(LiveTable):
    """Exact funnel counts and the total event count.

    Streaming state tracks which steps each user has reached. A batch adds only newly reached steps
    to the stored totals, so its cost does not depend on the number of known users.
    """

    name = "live_funnel"
    schema = ", ".join(f"{name} BIGINT" for name in ("total_events", *STEP_TOTALS))
    output_mode = "update"
    has_large_state = True

    def changes(self, stream: DataFrame) -> DataFrame:
        # Also count each row under an all-null key, whose running count is the event total.
        user_step_key = struct("user_id", "event_type")
        keys = when(is_type(*EVENT_TYPES), array(lit(None), user_step_key))
        events = parse_raw_events(stream, ["user_id", "event_type"])
        keyed_events = events.select(inline_outer(keys))
        return aggregate_with_first_seen(
            keyed_events, ["user_id", "event_type"], count("*").alias("events")
        )

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        updates = batch.rows.select(
            when(col("event_type").isNull(), col("events")),
            *(
                when(col("is_new") & is_type(step), 1).otherwise(0)
                for step in EVENT_TYPES
            ),
        )
        step_totals = (F.sum(name).alias(name) for name in STEP_TOTALS)
        total_events = F.max("total_events").alias("total_events")
        snapshot.replace(
            snapshot.read().union(updates).agg(total_events, *step_totals),
            batch.progress(),
        )

    def read(self) -> DataFrame:
        """Return exactly one row, with zero events and null totals before the first batch."""
        stored_totals = super().read()
        totals = stored_totals.agg(
            *(F.max(name).alias(name) for name in stored_totals.columns)
        )
        return dashboard.with_kpi_rates(totals.fillna(0, ["total_events"]))


class LiveHourlyCounts(LiveTable):
    """Event counts by hour and type over the trailing day, as of the latest ingestion time.

    Late events are always counted. The window starts partway through an hour, which hourly counts
    cannot represent, so in-window event times are stored and the boundary hour is recounted.
    """

    name = "live_hourly_counts"
    schema = "hour TIMESTAMP, event_type STRING, event_count BIGINT"

    def __init__(self, warehouse: Warehouse, hours: int = dashboard.TRAILING_HOURS):
        super().__init__(warehouse)
        self.window = timedelta(hours=hours)
        times_schema = "event_type STRING, event_at TIMESTAMP, hour_number BIGINT"
        self.times = self.own_table("times", times_schema, ["hour_number"])

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        clock = batch.clock_after(snapshot)
        if clock is None:
            return
        window_start = clock - to_micros(self.window)
        boundary_hour = window_start // to_micros(HOUR)
        in_window = col("event_at") >= timestamp_micros(lit(window_start))
        events = parse_raw_events(
            spread(batch.rows), ["event_type", "event_at"]
        ).filter(in_window)
        hour_number = slot("event_at", HOUR).alias("hour_number")
        events = events.select("event_type", "event_at", hour_number)

        times_snapshot = self.times.snapshot()
        if not batch.is_in(times_snapshot):
            expired = times_snapshot.only(
                lambda partition: int(partition["hour_number"]) < boundary_hour
            )
            with self.times.draft(self.times.clustered(events), ADDED) as draft:
                times_snapshot = self.times.commit(
                    draft, times_snapshot, expired.folders, batch.progress()
                )
            # Read back the committed rows to avoid parsing the batch again.
            events = times_snapshot.appended_after(times_snapshot.version - 1).read()

        boundary_events = times_snapshot.only(
            lambda partition: int(partition["hour_number"]) == boundary_hour
        ).read()
        events_to_count = boundary_events.filter(in_window).union(
            events.filter(col("hour_number") > boundary_hour)
        )
        full_hour_counts = snapshot.read().filter(slot("hour", HOUR) > boundary_hour)
        hourly_counts = (
            full_hour_counts.union(dashboard.counts_per_hour(events_to_count))
            .groupBy("hour", "event_type")
            .agg(F.sum("event_count").alias("event_count"))
        )
        snapshot.replace(hourly_counts, batch.progress(clock=clock))

    def read(self) -> DataFrame:
        return super().read().orderBy("hour", "event_type")


class LiveTopSkus(LiveTable):
    """Top SKUs by revenue. Streaming state holds one exact running total per SKU."""

    name = "live_top_skus"
    schema = "sku STRING, orders BIGINT, revenue DOUBLE"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, n: int = dashboard.TOP_SKUS):
        super().__init__(warehouse)
        self.n = n

    def changes(self, stream: DataFrame) -> DataFrame:
        return dashboard.top_skus(stream, self.n).drop("revenue_label")

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        snapshot.replace(batch.rows, batch.progress())

    def read(self) -> DataFrame:
        return super().read().orderBy(desc("revenue"), "sku").limit(self.n)


class LiveRecentEvents(LiveTable):
    """A feed of the most recently ingested events. The stored feed is the job's only state."""

    name = "live_recent_events"
    schema = (
        "event_time STRING, event_type STRING, user_id STRING, session_id STRING, sku STRING, "
        "price DOUBLE, ingested_at TIMESTAMP"
    )

    def __init__(self, warehouse: Warehouse, n: int = dashboard.FEED_LENGTH):
        super().__init__(warehouse)
        self.n = n

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        candidates = snapshot.read().unionByName(
            dashboard.latest_arrivals(batch.rows, self.n)
        )
        snapshot.replace(dashboard.limit_feed(candidates, self.n), batch.progress())

    def read(self) -> DataFrame:
        return dashboard.limit_feed(super().read(), self.n).select(
            *dashboard.FEED_COLUMNS
        )
