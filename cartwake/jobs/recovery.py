"""Recover the raw table after an outage, lost offsets or a faulty producer release."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from cartwake.functions.payloads import digest
from cartwake.functions.times import timestamp_literal, utc_date
from cartwake.operators.validation import (
    is_repairable,
    repaired_payload,
    validate_events,
)
from cartwake.plans.lineage import literal_dataframe, materialize
from cartwake.plans.sieve import bloom_prefilter
from cartwake.sources.raw import LandingTable
from cartwake.sources.topics import PartitionOffsets
from cartwake.sources.versioned import ADDED, VersionedTable
from cartwake.streaming.groups import INGEST_CONSUMER_GROUP, ReaderGroup

REPLAY_ORIGIN = "replay"

_RESUME_REPORT_SCHEMA = "partition_id BIGINT, start_offset BIGINT, stored BIGINT, skipped BIGINT, last_offset BIGINT"


def resume_from_offsets(
    landing: LandingTable,
    messages: DataFrame,
    commits: DataFrame | None = None,
    group: str = INGEST_CONSUMER_GROUP,
) -> DataFrame:
    """Ingest a consumer group's unread messages in one batch and return a per-partition report.

    Resumes from the offsets saved by the group's last streaming or batch run. A partition with no
    saved offset starts at the group's latest ``commits``, or else at its earliest message.
    """
    consumer_group = ReaderGroup(landing, group)
    if commits is not None:
        consumer_group.adopt(commits)
    snapshot = landing.snapshot()
    start_offsets = consumer_group.state(snapshot).positions
    stats = {
        partition: counts
        for partition, *counts in consumer_group.land(messages, snapshot)
    }

    # A saved offset may also belong to a partition that no longer exists in the topic.
    idle = messages.filter(
        col("partition_id").isin(list(start_offsets.keys() - stats.keys()))
    )
    stats |= {
        row[0]: (0, 0, None) for row in idle.select("partition_id").distinct().collect()
    }
    report = [
        (partition, start_offsets.get(partition), *counts)
        for partition, counts in stats.items()
    ]
    return literal_dataframe(landing.spark, report, _RESUME_REPORT_SCHEMA)


def offsets_for_time(messages: DataFrame, timestamp: datetime) -> PartitionOffsets:
    """Return each partition's lowest offset among messages appended at or after ``timestamp``."""
    messages_since = messages.filter(col("appended_at") >= timestamp_literal(timestamp))
    return dict(messages_since.groupBy("partition_id").min("message_offset").collect())


def import_raw_events(landing: LandingTable, raw: DataFrame, name: str) -> None:
    """Import the rows of an external raw table unchanged. Each ``name`` is imported only once."""
    _import_once(landing, landing.rows_for_raw_events(raw, lit(name)), name)


def import_event_history(history: VersionedTable, events: DataFrame, name: str) -> None:
    """Import external typed events unchanged. Each ``name`` is imported only once."""
    _import_once(
        history, events.withColumn("ingest_date", utc_date("ingested_at")), name
    )


def _import_once(table: VersionedTable, df: DataFrame, name: str) -> None:
    snapshot = table.snapshot()
    progress_key = f"imported:{name}"
    if progress_key not in snapshot.progress:
        snapshot.append(df, {progress_key: True})


def merge_replay(landing: LandingTable, messages: DataFrame) -> DataFrame:
    """Deduplicate a replayed topic and insert the valid payloads missing from the raw table.

    Returns the raw table with ``inserted`` set on the new rows. The table is far larger than any
    topic, so only the SHA-256 digests of rows that pass a Bloom filter of the replay are shuffled.
    """
    target = landing.stored()
    replayed = materialize(
        messages.select("payload", digest("payload").alias("digest")).distinct()
    )
    digests = target.read().select(digest("event_json").alias("digest"))
    existing_digests = bloom_prefilter(digests, replayed, "digest").distinct()
    new_messages = replayed.join(existing_digests, "digest", "left_anti")
    valid_messages = validate_events(new_messages).filter(col("reject_reason").isNull())
    rows = landing.rows_for_messages(valid_messages, lit(REPLAY_ORIGIN))

    # The progress key makes the second of two concurrent merges fail instead of duplicating rows.
    merged = target.append(rows, {"replayed_onto": target.version})
    raw_events = landing.stored(merged).read(with_version=True)
    is_inserted = (col("version") == merged.version).alias("inserted")
    return raw_events.select("event_json", is_inserted, "ingested_at")


def redrive_quarantine(landing: LandingTable) -> DataFrame:
    """Move the quarantined messages that pass validation after repair into the raw table.

    The move is a single atomic commit, so no message is recovered twice. Only date partitions
    with recovered messages are rewritten. Returns the recovered, validated messages.
    """
    quarantine = landing.rejected()
    rejected = quarantine.read()
    retried = rejected.withColumn("original", struct(*rejected.columns))
    retried = validate_events(retried.withColumn("payload", repaired_payload()))
    is_valid = col("reject_reason").isNull()

    recovered = materialize(
        retried.filter(is_repairable("original.reject_reason") & is_valid)
    )
    affected = quarantine.touched_by(recovered.select("original.*"))
    dates = [partition["ingest_date"] for partition in affected.partitions()]
    remaining = retried.filter(col("ingest_date").isin(dates) & ~is_valid).select(
        "original.*"
    )
    rows = landing.rows_for_messages(recovered, col("original.origin")).unionByName(
        remaining
    )
    with landing.draft(rows, ADDED) as draft:
        landing.commit(draft, quarantine, replaces=affected.folders)
    return recovered.drop("original")
