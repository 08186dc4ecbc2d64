"""Event delivery health metrics, from producer to storage."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import anomalies, delivery
from cartwake.queries._inputs import history, payloads, topic
from cartwake.sources.tables import read_table


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a storefront's events that were lost, stored once or duplicated, per day."""
    sent_events = read_table(spark, data_dir, "sent_events")
    return delivery.delivery_reconciliation(sent_events, payloads(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return delivery.consumer_lag(topic(data_dir).read(spark), commits)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of event-to-storage latency per ingestion hour."""
    return delivery.ingest_latency(payloads(spark, data_dir))


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much a session's events arrived out of order, per day."""
    return delivery.arrival_disorder(history(spark, data_dir))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than 15 minutes and the backlog each one caused."""
    return delivery.ingest_outages(read_table(spark, data_dir, "event_history"))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's traffic against the same hour on the previous fourteen days."""
    return anomalies.hourly_anomalies(read_table(spark, data_dir, "event_history"))


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered orders inflate daily order counts and revenue."""
    return delivery.redelivery_inflation(history(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events a daily report would miss if it ran at midnight or hours later."""
    return delivery.daily_completeness(history(spark, data_dir))
