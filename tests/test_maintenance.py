"""Test the recovery, compaction and incremental load jobs. Malformed payloads are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from cartwake.jobs import incremental, recovery
from cartwake.jobs.compaction import compact_raw_events
from cartwake.operators.staging import stage_events
from cartwake.operators.validation import validate_events
from cartwake.queries.ingest import merge_topic_replay
from cartwake.queries.sql import RAW_TABLE_AFTER_REPLAY
from cartwake.schema import ADD_TO_CART
from cartwake.sources.merging import COMMITS_PER_COMPACTION
from cartwake.streaming.dashboard import LiveFunnel
from tests.builders import (
    Event,
    at,
    events,
    messages,
    payload,
    raw_rows,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    shuffled_columns,
)

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


@pytest.fixture
def landing(warehouse):
    return warehouse.landing()


def test_replay_inserts_missing_accepted_payloads_without_duplicates(spark, odd_dir):
    merged_df = merge_topic_replay(spark, odd_dir).filter("ingested_at IS NOT NULL")
    normalized_df = merged_df.withColumn(
        "ingested_at", expr("if(inserted, NULL, ingested_at)")
    )
    assert_matches_sql(normalized_df, RAW_TABLE_AFTER_REPLAY, odd_dir)


def import_hourly_batches(landing, *ingest_times):
    for ingest_time in ingest_times:
        batch_df = raw_rows(
            [payload(), payload(), payload(user_id=ingest_time)], at(ingest_time)
        )
        recovery.import_raw_events(landing, batch_df.coalesce(1), ingest_time)


def test_compaction_preserves_rows_and_skips_unchanged_partitions(landing):
    import_hourly_batches(landing, "10:00", "11:00", "2025-05-02 10:00")
    original_rows = collect_rows(landing.raw_events())
    report_df = compact_raw_events(landing).drop("payload_bytes")
    assert_rows_equal(report_df, [(MAY_1, 6, 3, 2, 1), (MAY_2, 3, 2, 1, 1)])
    assert_rows_equal(landing.raw_events(), original_rows)

    compacted_folder = landing.snapshot().folders[0]
    import_hourly_batches(landing, "2025-05-02 11:00")
    report_df = compact_raw_events(landing, describe_all=True).drop("payload_bytes")
    assert_rows_equal(report_df, [(MAY_1, 6, 3, 1, 1), (MAY_2, 6, 3, 2, 1)])
    assert compacted_folder in landing.snapshot().folders


def test_default_compaction_report_reads_only_rewritten_partitions_without_shuffling_payloads(
    landing,
):
    import_hourly_batches(landing, "10:00", "2025-05-02 10:00")
    assert_rows_equal(
        compact_raw_events(landing, until=MAY_2).select("ingest_date"), [(MAY_1,)]
    )
    report_df = compact_raw_events(landing)
    assert shuffled_columns(report_df) & {"ingest_date", "event_json"} == {
        "ingest_date"
    }
    assert all(f"={MAY_2}/" in file for file in report_df.inputFiles())
    assert_rows_equal(report_df.select("ingest_date"), [(MAY_2,)])


def test_compaction_splits_large_partition_of_duplicate_rows(spark, landing):
    duplicates_df = raw_rows([payload()]).select(
        "*", explode(sequence(lit(1), lit(60_000)))
    )
    recovery.import_raw_events(landing, duplicates_df.drop("col"), "copies")
    total_bytes = 60_000 * len(payload())
    report_df = compact_raw_events(landing, bytes_per_file=total_bytes // 3)
    assert_rows_equal(report_df, [(MAY_1, 60_000, 1, total_bytes, 1, 3)])


def test_compaction_merges_quarantine_files(landing):
    rejected_df = landing.rows_for_messages(
        validate_events(messages(["{", None])), lit("topic")
    )
    for _ in range(2):
        landing.snapshot().append(rejected_df.withColumn("ingest_date", lit(MAY_1)))
    original_rows = collect_rows(landing.quarantine())
    compact_raw_events(landing)
    assert_rows_equal(landing.quarantine(), original_rows)
    assert len(landing.quarantine().inputFiles()) == 1


def test_stream_does_not_reprocess_compacted_rows(warehouse, landing):
    import_hourly_batches(landing, "10:00")
    LiveFunnel(warehouse).run(landing.raw_stream())
    import_hourly_batches(landing, "11:00")
    compact_raw_events(landing)
    funnel_df = LiveFunnel(warehouse).refreshed(landing.raw_stream())
    assert_rows_equal(funnel_df.select("total_events", "total_visitors"), [(6, 3)])


def test_staging_includes_out_of_order_rows_after_compaction(warehouse, landing):
    import_hourly_batches(landing, "11:00")
    incremental.stage_new_events(warehouse, landing)
    import_hourly_batches(landing, "10:00")
    compact_raw_events(landing)
    for _ in range(2):
        staged_df = (
            incremental.stage_new_events(warehouse, landing).read().drop("event_date")
        )
        assert_rows_equal(staged_df, collect_rows(stage_events(landing.raw_events())))


def test_upsert_writes_only_changed_users_and_compaction_merges_updates(warehouse):
    incremental.upsert_user_journeys(
        warehouse, events(Event(f"u{n}") for n in range(500))
    )
    incremental.upsert_user_journeys(
        warehouse, events([Event("u1"), Event("u2", event_type=ADD_TO_CART)])
    )
    table = warehouse.table("user_journeys")
    assert table.snapshot().read(with_version=True).filter("version = 2").count() == 1

    for _ in range(COMMITS_PER_COMPACTION):
        table.snapshot().note({})
    incremental.upsert_user_journeys(warehouse, events([]))
    assert table.read().count() == 500
    expected = [(f"u{n}", 1, int(n == 2), 0) for n in range(500)]
    assert_rows_equal(incremental.read_user_journeys(warehouse), expected)
