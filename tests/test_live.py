"""Test that live table results are independent of input order, batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from cartwake.functions.times import MINUTE
from cartwake.jobs.recovery import import_raw_events
from cartwake.queries.sql import load_statements
from cartwake.schema import ADD_TO_CART, ORDER, VIEW
from cartwake.sources.tables import stream_table
from cartwake.streaming.batches import LostCheckpointError
from cartwake.streaming.dashboard import LiveFunnel, LiveHourlyCounts, LiveTopSkus
from cartwake.streaming.shoppers import LiveAbandonedCarts, LiveViewToOrder, LiveVisits
from cartwake.streaming.traffic import FinalHourlyCounts, LiveDeduplicate
from tests.builders import Event, append_input_file, at, payload, raw_rows
from tests.comparison import assert_rows_equal, collect_rows

INPUTS = {"messages": "topic_messages", "raw": "raw_events", "events": "event_history"}


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a function that appends input rows, restarts a live table and returns its result."""

    def append_and_refresh(table_cls, rows):
        if rows:
            append_input_file(tmp_path, INPUTS[table_cls.reads], rows)
        return table_cls(warehouse).refreshed(
            stream_table(spark, str(tmp_path), INPUTS[table_cls.reads])
        )

    return append_and_refresh


def test_trailing_24h_window_expires_events_within_an_hour_bucket(feed):
    def ingest_batch(ingest_time, *event_times):
        rows = [
            (payload(timestamp=str(at(t))), at(f"2025-05-02 {ingest_time}"))
            for t in event_times
        ]
        return {
            hour.hour: count
            for hour, _, count in collect_rows(feed(LiveHourlyCounts, rows))
        }

    assert ingest_batch("09:00", "10:10", "10:30", "10:50", "11:10") == {10: 3, 11: 1}
    assert ingest_batch("10:30", "10:29:59.999999") == {10: 2, 11: 1}
    assert ingest_batch("11:05", "11:05") == {11: 2}


def test_abandoned_cart_is_emitted_after_timeout_and_retracted_by_late_order(feed):
    cart_event = Event(event_type=ADD_TO_CART, ingested_at=at("10:30"))
    assert feed(LiveAbandonedCarts, [cart_event]).isEmpty()
    clock_advance_event = Event(price=None, ingested_at=at("10:30:00.000001"))
    abandoned_df = feed(LiveAbandonedCarts, [clock_advance_event])
    assert_rows_equal(abandoned_df, [("s1", "u1", "SKU-1", 10.0, at("10:00"))])
    assert feed(
        LiveAbandonedCarts, [Event(event_type=ORDER, event_at=at("10:30"))]
    ).isEmpty()
    earlier_cart = cart_event._replace(event_at=at("2025-04-01 10:00"), sku=None)
    assert_rows_equal(
        feed(LiveAbandonedCarts, [earlier_cart]),
        [("s1", "u1", None, 10.0, earlier_cart.event_at)],
    )


def test_late_events_merge_and_extend_visits_of_any_length(feed):
    rows = [Event(event_at=at("23:40") + n * 30 * MINUTE) for n in range(200)]
    first_event = rows[0]
    gap_event = rows[40]
    last_event = rows[-1]
    assert (
        feed(
            LiveVisits, [row for row in rows if row not in (first_event, gap_event)]
        ).count()
        == 2
    )
    assert feed(LiveVisits, [gap_event]).count() == 1
    assert_rows_equal(
        feed(LiveVisits, [first_event]),
        [("u1", first_event.event_at, last_event.event_at, 200, 0)],
    )


def test_hourly_window_is_finalized_once_and_not_closed_by_clock_skew(feed):
    def ingest_batch(ingest_time, *event_times):
        rows = [(payload(timestamp=str(at(t))), at(ingest_time)) for t in event_times]
        return feed(FinalHourlyCounts, rows).filter(
            "hour < timestamp '2025-05-01 11:00:00Z'"
        )

    window_key = (at("10:00"), VIEW)
    assert_rows_equal(
        ingest_batch("12:59", "10:10", "12:59", "2026-01-01 00:00"),
        [(*window_key, "open", 1)],
    )
    assert_rows_equal(
        ingest_batch("13:00", "10:20", "13:00"), [(*window_key, "final", 2)]
    )
    assert_rows_equal(
        ingest_batch("13:01", "10:30"),
        [(*window_key, "final", 2), (*window_key, "late", 1)],
    )
    assert_rows_equal(
        ingest_batch("13:02", "10:40"),
        [(*window_key, "final", 2), (*window_key, "late", 2)],
    )


def test_lost_checkpoint_raises_instead_of_double_counting(
    spark, feed, odd_dir, warehouse
):
    feed(LiveVisits, [Event()])
    live_table = LiveVisits(warehouse)
    live_table.checkpoint = warehouse.path("nowhere")
    with pytest.raises(LostCheckpointError):
        live_table.run(stream_table(spark, odd_dir, "event_history"))


def test_running_job_publishes_on_trigger_interval(spark, tmp_path, warehouse):
    order_row = (payload(event_type=ORDER), at("10:00"))
    append_input_file(tmp_path, "raw_events", [])
    stream_df = stream_table(spark, str(tmp_path), "raw_events")
    query = LiveTopSkus(warehouse).start(stream_df, every=timedelta(milliseconds=100))
    try:
        for order_count in (1, 2):
            append_input_file(tmp_path, "raw_events", [order_row])
            query.processAllAvailable()
            assert_rows_equal(
                LiveTopSkus(warehouse).read(),
                [("SKU-1", order_count, 10.0 * order_count)],
            )
    finally:
        query.stop()


def test_long_running_job_compacts_small_files_and_vacuums_old_versions(
    spark, tmp_path, warehouse
):
    for i in range(4):
        rows = [Event(session_id=f"s{i}"), Event(None, f"s{3 - i}", ORDER)]
        append_input_file(tmp_path, "event_history", rows)
    live_table = LiveViewToOrder(warehouse)
    live_table.batches_per_merge, live_table.versions_kept = 2, 1
    stream_df = stream_table(
        spark, str(tmp_path), "event_history", maxFilesPerTrigger="1"
    )
    assert_rows_equal(
        live_table.refreshed(stream_df).select("session_id"),
        [(f"s{n}",) for n in range(4)],
    )
    for table_name in ("result", "seen"):
        remaining_versions = {
            path.name
            for path in Path(warehouse.path(live_table.name), table_name).iterdir()
        }
        assert remaining_versions == {"version=6"}, "only the last merge should remain"


def test_job_vacuums_old_versions_on_termination(spark, tmp_path, warehouse):
    for _ in range(3):
        append_input_file(
            tmp_path, "raw_events", [(payload(event_type=ORDER), at("10:00"))]
        )
    live_table = LiveTopSkus(warehouse)
    live_table.run(
        stream_table(spark, str(tmp_path), "raw_events", maxFilesPerTrigger="1")
    )
    assert (live_table.table.snapshot().version, live_table.table.superseded()) == (
        3,
        [],
    )


def test_committed_file_is_processed_regardless_of_modification_time(warehouse):
    landing = warehouse.landing()
    for age_days in (0, 8):
        import_raw_events(landing, raw_rows([payload()]), f"{age_days} days old")
        mtime = time.time() - timedelta(days=age_days).total_seconds()
        version_dir = Path(
            warehouse.path(f"landing/version={landing.snapshot().version}")
        )
        for file in version_dir.rglob("*.parquet"):
            os.utime(file, (mtime, mtime))
        funnel_df = LiveFunnel(warehouse).refreshed(landing.raw_stream())
    assert_rows_equal(funnel_df.select("total_events"), [(2,)])
