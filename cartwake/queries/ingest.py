"""Queries that publish events to the topic and ingest them into the raw table."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwake.jobs import dashboard, publish, recovery
from cartwake.jobs.full_run import StreamingPipeline, run_funnel_pipeline
from cartwake.operators import validation
from cartwake.queries._inputs import DASHBOARD_AS_OF, HANDOVERS, payloads, topic
from cartwake.sources.tables import read_table, stream_table
from cartwake.sources.topics import (
    LineFolder,
    is_at_or_after_offsets,
    is_before_offsets,
)
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.groups import ReaderGroup
from cartwake.streaming.ingest import Ingest

log = logging.getLogger(__name__)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``sent_events`` to a file-backed topic and read them back."""
    file_topic = LineFolder(Warehouse.scratch(spark).path("topic"))
    sent_count = publish.publish_events(
        read_table(spark, data_dir, "sent_events"), file_topic
    )
    log.info("Sent %d messages to %s", sent_count, file_topic.path)
    return validation.decode_messages(file_topic.read(spark)).selectExpr(
        "payload_text AS payload",
        "event.event_type",
        "event.user_id",
        "event.session_id",
        "event.sku",
        "CAST(event.price AS DOUBLE) AS price",
        "event.timestamp AS event_time",
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic message's reject reason: the first rule it fails, or null if valid."""
    validated = validation.validate_events(payloads(spark, data_dir, "topic_messages"))
    return validated.select("partition_id", "message_offset", "reject_reason")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic messages and return them so their producers can be fixed."""
    landing = Warehouse.scratch(spark).landing()
    rejects = validation.rejected_events(
        validation.validate_events(topic(data_dir).read(spark))
    )
    landing.snapshot().append(landing.rows_for_messages(rejects, lit("topic")))
    return landing.quarantine().select(
        "partition_id",
        "message_offset",
        "appended_at",
        "reject_reason",
        "missing_fields",
        validation.payload_text(),
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic messages that would be accepted, and those rejected for each reason."""
    return validation.ingest_summary(validate_events(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload keys and JSON types with first-seen times to detect schema drift early."""
    return validation.payload_key_drift(payloads(spark, data_dir, "topic_messages"))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through validation into a new raw table, and return that table."""
    job = Ingest(Warehouse.scratch(spark))
    job.run(topic(data_dir).stream(spark))
    log.info("Stored %d messages and skipped %d", *job.counts())
    return job.table.raw_events()


def resume_ingest_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from the consumer group's committed offsets and report per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    landing = Warehouse.scratch(spark).landing()
    return recovery.resume_from_offsets(landing, topic(data_dir).read(spark), commits)


def ingest_handover(
    spark: SparkSession, data_dir: str, handovers: tuple[datetime, ...] = HANDOVERS
) -> DataFrame:
    """Alternate streaming and batch ingestion, reporting consumer group lag after each run."""
    warehouse = Warehouse.scratch(spark)
    source = topic(data_dir)
    landing = warehouse.landing()
    messages = source.read(spark)
    group, reports = ReaderGroup(landing), []
    group.adopt(read_table(spark, data_dir, "offset_commits"))
    for run, cutoff in enumerate([*handovers, None], start=1):
        snapshot = landing.snapshot()
        unread = messages.filter(
            is_at_or_after_offsets(group.state(snapshot).positions)
        )
        end_offsets = cutoff and recovery.offsets_for_time(unread, cutoff)
        if run % 2:
            job = Ingest(warehouse, until=end_offsets)
            job.run(job.unread(source))
        else:
            recovery.resume_from_offsets(
                landing, messages.filter(is_before_offsets(end_offsets))
            )
        reports.append(
            group.describe_since(snapshot, messages).select(lit(run).alias("run"), "*")
        )
    return reduce(DataFrame.union, reports)


def merge_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ``raw_events``, then merge in a full topic replay without creating duplicates."""
    landing = Warehouse.scratch(spark).landing()
    recovery.import_raw_events(
        landing, read_table(spark, data_dir, "raw_events"), "raw_events"
    )
    return recovery.merge_replay(landing, topic(data_dir).read(spark))


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then recover the messages quarantined due to two known producer bugs."""
    job = Ingest(Warehouse.scratch(spark))
    job.run(topic(data_dir).stream(spark))
    return recovery.redrive_quarantine(job.table).select(
        "partition_id", "message_offset", "event.event_type", "event.sku", "price"
    )


def topic_to_funnel_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, build and validate the models, and return the counts and the funnel."""
    return run_funnel_pipeline(Warehouse.scratch(spark), topic(data_dir))


def storefront_to_dashboard_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_AS_OF
) -> DataFrame:
    """Publish ``sent_events``, ingest them, refresh the dashboard and return its five tiles."""
    warehouse = Warehouse.scratch(spark)
    events = stream_table(spark, data_dir, "sent_events")
    pipeline = StreamingPipeline(warehouse, events, LineFolder(warehouse.path("topic")))
    pipeline.catch_up()
    log.info(pipeline.summary())
    return dashboard.read_panel(pipeline.refresh(as_of), dashboard.TILES)
