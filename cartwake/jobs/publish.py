"""Publish typed events to a topic as JSON messages."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.payloads import event_json
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.topics import LineFolder, WritableTopic
from cartwake.sources.versioned import Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import (
    REFRESH_INTERVAL,
    Batch,
    TriggerInterval,
    StreamJob,
    for_each_batch,
)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as an unkeyed message ``value``. Validation happens at ingestion."""
    return events.select(event_json().alias("value"))


def publish_events(
    events: DataFrame, topic: WritableTopic, delivery_id: str | None = None
) -> int:
    """Send all events, block until they are acknowledged or written, and return the count."""
    observation = Observation()
    messages = encode_events(events).observe(observation, count("*").alias("messages"))
    topic.send(messages, delivery_id or uuid.uuid4().hex)
    return observation.get["messages"]


def start_publishing(
    events: DataFrame,
    topic: WritableTopic,
    checkpoint: str,
    every: TriggerInterval = None,
) -> StreamingQuery:
    """Start publishing an event stream. Query progress reports the message count per batch."""

    def send_batch(batch: Batch) -> None:
        topic.send(batch.rows, f"{batch.stream_id}-{batch.number}")

    return for_each_batch(encode_events(events), send_batch, checkpoint, every).start()


class Publisher(StreamJob):
    """Like ``start_publishing``, but stores its checkpoint and message count in a warehouse."""

    def __init__(self, warehouse: Warehouse, topic: WritableTopic):
        super().__init__(
            warehouse.table("publisher/count"), warehouse.path("publisher/checkpoint")
        )
        self.topic = topic

    def start(
        self, stream: DataFrame, every: TriggerInterval = REFRESH_INTERVAL
    ) -> StreamingQuery:
        if isinstance(self.topic, LineFolder):
            # A consumer may open the directory before the first event is sent.
            HadoopFileSystem(stream.sparkSession, self.topic.path).make_folder(
                self.topic.path
            )
        return super().start(stream, every)

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        sent_count = publish_events(
            batch.rows, self.topic, f"{batch.stream_id}-{batch.number}"
        )
        snapshot.note(
            batch.progress(sent=snapshot.progress.get("sent", 0) + sent_count)
        )
        self.table.discard_own_versions(keep=2)

    def sent(self) -> int:
        """Return the number of messages sent across all runs."""
        return self.table.snapshot().progress.get("sent", 0)
