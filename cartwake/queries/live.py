"""Streaming queries that consume an entire input table and return the resulting live table."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.sources.tables import stream_table
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming import dashboard, shoppers, traffic


def live_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the funnel and total event count as raw events arrive."""
    stream = stream_table(spark, data_dir, "raw_events")
    return dashboard.LiveFunnel(Warehouse.scratch(spark)).refreshed(stream)


def live_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and type over the 24 hours before the latest ingestion time."""
    stream = stream_table(spark, data_dir, "raw_events")
    return dashboard.LiveHourlyCounts(Warehouse.scratch(spark)).refreshed(stream)


def live_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten best-selling SKUs as raw events arrive."""
    stream = stream_table(spark, data_dir, "raw_events")
    return dashboard.LiveTopSkus(Warehouse.scratch(spark)).refreshed(stream)


def live_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the twenty most recently ingested events as new ones arrive."""
    stream = stream_table(spark, data_dir, "raw_events")
    return dashboard.LiveRecentEvents(Warehouse.scratch(spark)).refreshed(stream)


def live_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per hour to catch bad producer releases in real time."""
    stream = stream_table(spark, data_dir, "topic_messages")
    return traffic.LiveRejectRates(Warehouse.scratch(spark)).refreshed(stream)


def live_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw payloads so redeliveries do not inflate downstream metrics."""
    stream = stream_table(spark, data_dir, "raw_events")
    return traffic.LiveDeduplicate(Warehouse.scratch(spark)).refreshed(stream)


def live_trending_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed SKUs per one-hour window, sliding every 15 minutes."""
    stream = stream_table(spark, data_dir, "raw_events")
    return traffic.LiveTrendingSkus(Warehouse.scratch(spark)).refreshed(stream)


def live_hourly_counts_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly counts after a two-hour delay, and report open, late and misdated rows."""
    stream = stream_table(spark, data_dir, "raw_events")
    return traffic.FinalHourlyCounts(Warehouse.scratch(spark)).refreshed(stream)


def live_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose cart was not ordered within thirty minutes, for sending reminders."""
    stream = stream_table(spark, data_dir, "event_history")
    return shoppers.LiveAbandonedCarts(Warehouse.scratch(spark)).refreshed(stream)


def live_view_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its session's views of the same SKU in the preceding thirty minutes."""
    stream = stream_table(spark, data_dir, "event_history")
    return shoppers.LiveViewToOrder(Warehouse.scratch(spark)).refreshed(stream)


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, split at inactivity gaps over thirty minutes."""
    stream = stream_table(spark, data_dir, "event_history")
    return shoppers.LiveVisits(Warehouse.scratch(spark)).refreshed(stream)
