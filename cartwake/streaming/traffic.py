"""Live traffic tables: reject rates, deduplicated events, trending SKUs and final hourly counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from cartwake.functions.payloads import digest
from cartwake.functions.rates import percent
from cartwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    shift_timestamp,
    slot,
    time_bucket_start,
    utc_hour,
)
from cartwake.operators.staging import is_type, filter_not_null, parse_raw_events
from cartwake.operators.validation import validate_events
from cartwake.plans.lineage import materialize
from cartwake.plans.ranking import top_per_group
from cartwake.plans.timelines import Running, with_chunked_window_values
from cartwake.schema import RAW_EVENTS_SCHEMA, VIEW
from cartwake.sources.versioned import ADDED, Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import Batch, LiveTable, aggregate_with_first_seen


class LiveRejectRates(LiveTable):
    """Stored and skipped message counts by topic append hour, for spotting bad releases quickly."""

    name = "live_reject_rates"
    reads = "messages"
    schema = "hour TIMESTAMP, stored BIGINT, skipped BIGINT, skipped_pct DOUBLE"
    output_mode = "complete"

    def changes(self, stream: DataFrame) -> DataFrame:
        is_accepted = col("reject_reason").isNull()
        return (
            validate_events(stream)
            .groupBy(utc_hour("appended_at").alias("hour"))
            .agg(
                count_if(is_accepted).alias("stored"),
                count_if(~is_accepted).alias("skipped"),
                percent(count_if(~is_accepted), count("*")).alias("skipped_pct"),
            )
        )

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        snapshot.replace(batch.rows, batch.progress())


class LiveDeduplicate(LiveTable):
    """Raw events deduplicated by payload text, regardless of how far apart duplicates arrive.

    Streaming state holds only digests. The payload rows bypass the stateful aggregation.
    """

    name = "live_deduplicate"
    schema = RAW_EVENTS_SCHEMA
    output_mode = "update"
    has_large_state = True

    def changes(self, stream: DataFrame) -> DataFrame:
        hashed_events = stream.withColumn("digest", digest("event_json"))
        new_digests = aggregate_with_first_seen(hashed_events, ["digest"]).filter(
            "is_new"
        )
        return hashed_events.unionByName(new_digests, allowMissingColumns=True)

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        aggregates = (
            F.min(name).alias(name) for name in ("event_json", "ingested_at", "is_new")
        )
        new_events = batch.rows.groupBy("digest").agg(*aggregates).filter("is_new")
        snapshot.append(
            new_events.select("event_json", "ingested_at"), batch.progress()
        )


class LiveTrendingSkus(LiveTable):
    """The most viewed SKUs in each sliding window. Late views are always counted.

    Counts only increase, so a window's new top N must come from its previous top N or the SKUs
    updated in this batch. All other counts stay in streaming state and are not read.
    """

    name = "live_trending_skus"
    schema = "window_start TIMESTAMP, place INT, sku STRING, views BIGINT"
    output_mode = "update"
    has_large_state = True

    def __init__(
        self,
        warehouse: Warehouse,
        n: int = 3,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
    ):
        super().__init__(warehouse)
        self.n = n
        self.spans = [
            f"{duration.total_seconds():f} seconds" for duration in (length, slide)
        ]

    def changes(self, stream: DataFrame) -> DataFrame:
        events = parse_raw_events(stream, ["event_type", "sku", "event_at"])
        views = filter_not_null(events.filter(is_type(VIEW)), "sku")
        counts = views.groupBy(window("event_at", *self.spans), "sku").count()
        return counts.selectExpr(
            "window.start AS window_start", "sku", "count AS views"
        )

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        candidates = snapshot.read().drop("place").unionByName(batch.rows)
        latest_counts = candidates.groupBy("window_start", "sku").agg(
            F.max("views").alias("views")
        )
        top_skus = top_per_group(
            latest_counts, "window_start", [desc("views"), "sku"], self.n
        )
        snapshot.replace(top_skus, batch.progress())


class FinalHourlyCounts(LiveTable):
    """Hourly counts that are finalized once and never restated, for append-only consumers.

    Every input row is counted under exactly one ``status``:

    * ``final``: event time has advanced ``grace`` past the end of the hour;
    * ``open``: the hour is not yet final; these rows are the job's only state;
    * ``late``: the row arrived after its hour was finalized;
    * ``misdated``: its event time is unparseable, or more than ``max_ahead`` after ingestion.

    A row cannot advance event time past its own ingestion time; otherwise one producer sending the
    wrong year would make all other rows late. Open hours therefore span at most ``grace`` plus
    ``max_ahead``. A backlog is classified in order of ingestion minute, as if processed live.
    Spark's watermark is not used because it is vulnerable to producer clock skew and does not
    report which rows it dropped.
    """

    name = "final_hourly_counts"
    schema = "hour TIMESTAMP, event_type STRING, status STRING, event_count BIGINT"
    partition_by = ("status",)

    def __init__(
        self,
        warehouse: Warehouse,
        grace: timedelta = 2 * HOUR,
        max_ahead: timedelta = DAY,
    ):
        super().__init__(warehouse)
        self.grace = grace
        self.max_ahead = max_ahead

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        minute_counts = materialize(self._counts_per_arrival_minute(batch.rows))
        previous_event_time = timestamp_micros(
            lit(snapshot.progress.get("event_time")).cast("long")
        )
        max_event_time = minute_counts.agg(
            unix_micros(greatest(F.max("reached"), previous_event_time))
        ).first()[0]

        closes_at = shift_timestamp("hour", HOUR + self.grace)
        preceding_max = Running("max", col("reached"), strict=True)
        arrival_status = (
            when(~col("is_plausible"), "misdated")
            .when(closes_at <= greatest("earlier", previous_event_time), "late")
            .otherwise("open")
        )
        classified_counts = with_chunked_window_values(
            minute_counts, [], "minute", DAY, earlier=preceding_max
        ).select("hour", "event_type", arrival_status.alias("status"), "event_count")

        open_snapshot = snapshot.only(lambda partition: partition["status"] == "open")
        should_finalize = (col("status") == "open") & (
            unix_micros(closes_at) <= lit(max_event_time)
        )
        status = when(should_finalize, "final").otherwise(col("status")).alias("status")
        counts = (
            open_snapshot.read()
            .unionByName(classified_counts)
            .groupBy("hour", "event_type", status)
            .agg(F.sum("event_count").alias("event_count"))
        )
        with self.table.draft(counts, ADDED) as draft:
            self.table.commit(
                draft,
                snapshot,
                open_snapshot.folders,
                batch.progress(event_time=max_event_time),
            )

    def combined(self, df: DataFrame) -> DataFrame:
        """Sum partial counts, since an hour's late and misdated rows can span multiple batches."""
        grouped = df.groupBy("hour", "event_type", "status")
        return grouped.agg(F.sum("event_count").alias("event_count"))

    def _counts_per_arrival_minute(self, raw_events: DataFrame) -> DataFrame:
        max_plausible_time = shift_timestamp("ingested_at", self.max_ahead)
        is_plausible = (col("event_at") <= max_plausible_time).eqNullSafe(True)
        return (
            parse_raw_events(raw_events, ["event_type", "event_at"])
            .groupBy(
                time_bucket_start(slot("ingested_at", MINUTE), MINUTE).alias("minute"),
                utc_hour("event_at").alias("hour"),
                "event_type",
                is_plausible.alias("is_plausible"),
            )
            .agg(
                count("*").alias("event_count"),
                F.max(when(is_plausible, least("event_at", "ingested_at"))).alias(
                    "reached"
                ),
            )
        )
