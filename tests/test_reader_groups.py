"""Tests for the consumer offsets shared by streaming and batch ingest. Payloads are synthetic."""

import json
from unittest.mock import patch

import pytest

from cartwake.jobs.incremental import stage_new_events
from cartwake.jobs.recovery import resume_from_offsets
from cartwake.schema import OFFSET_COMMITS_SCHEMA
from cartwake.sources.topics import LineFolder, TopicArchive, open_topic
from cartwake.streaming.batches import LostCheckpointError
from cartwake.streaming.dashboard import LiveFunnel
from cartwake.streaming.groups import ReaderGroup
from cartwake.streaming.ingest import Ingest
from tests.builders import append_input_file, at, make_dataframe, message_rows, payload
from tests.comparison import assert_rows_equal


@pytest.fixture
def topic(tmp_path):
    return TopicArchive(append_input_file(tmp_path, "topic_messages", []))


@pytest.fixture
def send(tmp_path):
    """Provide a function that appends one valid and one malformed message to a partition.

    The function returns their (partition, offset) pairs.
    """

    def append_messages(partition, start_offset):
        rows = message_rows([payload(), None], partition, start_offset)
        append_input_file(tmp_path, "topic_messages", rows)
        return [row[:2] for row in rows]

    return append_messages


def ingest_stream(warehouse, topic):
    job = Ingest(warehouse)
    job.run(job.unread(topic))


def ingest_batch(warehouse, topic):
    resume_from_offsets(warehouse.landing(), topic.read(warehouse.spark))


def read_landed_offsets(warehouse):
    return warehouse.landing().read().select("partition_id", "message_offset")


def test_running_stream_skips_offsets_already_ingested_by_batch(
    spark, warehouse, topic, send
):
    sent_offsets, job = send(0, 0), Ingest(warehouse)
    job.run(topic.stream(spark))
    sent_offsets += send(0, 2)
    ingest_batch(warehouse, topic)
    sent_offsets += send(0, 4)
    with patch.object(Ingest, "changes", lambda _, stream: stream):
        job.run(topic.stream(spark))
    ingest_stream(warehouse, topic)
    assert_rows_equal(read_landed_offsets(warehouse), sent_offsets)


def test_stream_ingests_out_of_order_archive_files(warehouse, topic, send):
    sent_offsets = []
    for start_offset in (10, 0):
        sent_offsets += send(0, start_offset)
        ingest_stream(warehouse, topic)
    assert_rows_equal(read_landed_offsets(warehouse), sent_offsets)


def test_stream_starts_from_imported_offsets_and_group_reports_lag(
    warehouse, topic, send
):
    for partition, start_offset in ((0, 0), (0, 2), (1, 0)):
        send(partition, start_offset)
    group = ReaderGroup(warehouse.landing())
    group.adopt(
        make_dataframe(OFFSET_COMMITS_SCHEMA, [(group.name, 0, 1, at("10:00"))])
    )
    job = Ingest(warehouse, until={0: 3, 1: 0})
    job.run(job.unread(topic))
    expected_lag = [(0, 3, 1, at("10:01")), (1, None, 2, at("10:01"))]
    assert_rows_equal(group.lag(topic.read(warehouse.spark)), expected_lag)
    ingest_stream(warehouse, topic)
    assert_rows_equal(
        read_landed_offsets(warehouse), [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]
    )


def test_batch_ingest_recovers_from_lost_checkpoint(warehouse, topic, send):
    sent_offsets, job = send(0, 0), Ingest(warehouse)
    job.checkpoint = warehouse.path("lost")
    job.run(job.unread(topic))
    with pytest.raises(LostCheckpointError, match="resume"):
        ingest_stream(warehouse, topic)
    ingest_batch(warehouse, topic)
    sent_offsets += send(0, 2)
    ingest_stream(warehouse, topic)
    assert_rows_equal(read_landed_offsets(warehouse), sent_offsets)


def test_batch_ingest_cannot_resume_text_file_stream_without_offsets(
    tmp_path, warehouse, topic
):
    text_topic = LineFolder(str(tmp_path / "lines"))
    text_topic.send(make_dataframe("value STRING", [(payload(),)]), "delivery")
    ingest_stream(warehouse, text_topic)
    with pytest.raises(LostCheckpointError, match="without offsets"):
        ingest_batch(warehouse, topic)


def test_kafka_starting_offsets_cover_every_partition():
    options = open_topic("kafka://broker:9092/clicks?partitions=3").source_options(
        {1: 42}
    )
    assert json.loads(options["startingOffsets"]) == {
        "clicks": {"0": -2, "1": 42, "2": -2}
    }


def test_compaction_bounds_folder_count_and_readers_see_each_row_once(
    warehouse, topic, send
):
    landing = warehouse.landing()
    for run_index in range(2):
        for batch_index in range(10):
            send(0, 100 * run_index + 2 * batch_index)
        job = Ingest(warehouse)
        job.batches_per_merge = 4
        job.run(job.unread(TopicArchive(topic.path, {"maxFilesPerTrigger": "1"})))
        funnel_count = (
            LiveFunnel(warehouse).refreshed(landing.raw_stream()).first().total_events
        )
        staged_count = stage_new_events(warehouse, landing).read().count()
        assert (
            funnel_count
            == staged_count
            == landing.raw_events().count()
            == 10 * (run_index + 1)
        )
    folder_counts = [
        len(landing.snapshot_at(n).folders) for n in range(landing.snapshot().version)
    ]
    assert max(folder_counts) == 2 * (4 + 1)
