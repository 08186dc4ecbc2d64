"""Test ingestion from producers through the topic to the raw table. Malformed payloads are synthetic."""

import json
import math
import os
from datetime import date

import pytest

from cartwake.jobs import publish
from cartwake.jobs.backfill import ChangedFileError, load_event_files
from cartwake.queries import ingest as queries
from cartwake.queries.sql import ACCEPTED_PAYLOADS
from cartwake.schema import EVENT_FIELDS, SENT_EVENTS_SCHEMA, VIEW
from cartwake.sources.tables import read_table, stream_table
from cartwake.sources.topics import KafkaTopic, LineFolder, TopicArchive, open_topic
from cartwake.streaming.batches import LostCheckpointError
from cartwake.streaming.ingest import Ingest
from tests.builders import append_input_file, at, make_dataframe, message_rows, payload
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows


def test_publish_and_decode_round_trip(spark, odd_dir):
    expected = [
        (
            *string_values,
            price if math.isfinite(price or 0) else None,
            event_at and f"{event_at.isoformat()}+00:00",
        )
        for *string_values, price, event_at in collect_rows(
            read_table(spark, odd_dir, "sent_events")
        )
    ]
    published = collect_rows(queries.publish_events(spark, odd_dir))
    assert_rows_equal([values for _, *values in published], expected)
    for event_json, *values in published:
        assert list(json.loads(event_json).items()) == list(
            zip(EVENT_FIELDS, values, strict=True)
        )


def test_publish_appends_messages_and_returns_count(spark, tmp_path):
    topic = LineFolder(str(tmp_path / "topic"))
    sent_df = make_dataframe(
        SENT_EVENTS_SCHEMA, [(VIEW, "u1", "s1", "SKU-1", 1.0, at("10:00"))] * 3
    )
    assert [publish.publish_events(sent_df.limit(n), topic) for n in (3, 0, 2)] == [
        3,
        0,
        2,
    ]
    assert topic.read(spark).count() == 5


def test_streaming_publisher_delivers_each_event_exactly_once(
    spark, tmp_path, warehouse
):
    topic = LineFolder(str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    for price in (1.0, -1.0):
        append_input_file(
            tmp_path, "sent_events", [(VIEW, "u1", "s1", "SKU-1", price, at("10:00"))]
        )
        sent_df = stream_table(spark, str(tmp_path), "sent_events")
        publish.start_publishing(sent_df, topic, checkpoint).awaitTermination()
        Ingest(warehouse).run(topic.stream(spark))
    assert Ingest(warehouse).counts() == (1, 1)

    publish.publish_events(read_table(spark, str(tmp_path), "sent_events"), topic)
    Ingest(warehouse).run(topic.stream(spark))
    assert Ingest(warehouse).counts() == (2, 2)


def test_text_file_topic_send_is_idempotent(spark, tmp_path):
    topic = LineFolder(str(tmp_path))
    for delivery_id in ("first", "second", "first"):
        topic.send(make_dataframe("value STRING", [(delivery_id,)]), delivery_id)
    assert_rows_equal(topic.read(spark).select("payload"), [(b"first",), (b"second",)])
    assert {path.name for path in tmp_path.iterdir()} == {"first", "second"}


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, warehouse):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    for year in (2025, 2020):
        file = topic_dir / f"{year}.jsonl"
        mtime = at(f"{year}-01-01").timestamp()
        file.write_text(payload())
        os.utime(file, (mtime, mtime))
        Ingest(warehouse).run(LineFolder(str(topic_dir)).stream(spark))
    assert Ingest(warehouse).counts() == (2, 0)


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all():
    topic = open_topic(
        "kafka://one:9092,two:9092/clicks", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {"startingOffsets": "earliest", "maxRecordsPerPartition": "500000"}
    assert topic.source_options() == common_options | {
        "subscribe": "clicks",
        **read_options,
    }
    assert topic.sink_options() == common_options | {
        "topic": "clicks",
        "kafka.acks": "all",
    }
    schema = "key BINARY, value BINARY, partition INT, offset LONG, timestamp TIMESTAMP"
    records_df = make_dataframe(schema, [(None, b"{}", 2, 7, at("10:00"))])
    assert_rows_equal(KafkaTopic.as_messages(records_df), [(2, 7, b"{}", at("10:00"))])


def test_open_topic_infers_topic_type_from_uri():
    assert open_topic("kafka://broker:9092") == KafkaTopic(
        "broker:9092", "ecommerce_events"
    )
    assert open_topic("/archive.parquet/") == TopicArchive("/archive.parquet/")
    assert open_topic("/lines") == LineFolder("/lines")


def test_accepted_payloads_are_stored_unmodified(spark, odd_dir):
    raw_df = queries.ingest_events(spark, odd_dir).filter("ingested_at IS NOT NULL")
    assert_matches_sql(raw_df.select("event_json"), ACCEPTED_PAYLOADS, odd_dir)


def test_ingest_raises_on_lost_checkpoint(spark, tmp_path, warehouse):
    topic = TopicArchive(
        append_input_file(tmp_path, "topic_messages", message_rows([payload()]))
    )
    job = Ingest(warehouse)
    job.run(topic.stream(spark))
    job.checkpoint = warehouse.path("nowhere")
    with pytest.raises(LostCheckpointError, match="replay"):
        job.run(topic.stream(spark))
