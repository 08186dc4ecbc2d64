"""Event topics backed by Kafka or by files.

All topic types are read as ``partition_id``, ``message_offset``, ``payload`` and ``appended_at``.
``options`` are passed to Spark's reader or writer, e.g. for authentication or micro-batch limits.
``start`` offsets are pushed down to the source to skip earlier messages.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cartwake.schema import TOPIC_MESSAGES_SCHEMA
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.tables import file_stream_reader, stream_parquet

DEFAULT_TOPIC = "ecommerce_events"

# Split a backlog into tasks of this size, regardless of the topic's partition count.
_MESSAGES_PER_TASK = 500_000
# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2

# Maps partition ID to offset. May cover only some of the partitions.
PartitionOffsets = Mapping[int, int]


def is_at_or_after_offsets(start: PartitionOffsets | None) -> Column:
    """Build a pushdown filter for messages at or after ``start``, or in unlisted partitions."""
    return _compare_offsets(start, ">=")


def is_before_offsets(stop: PartitionOffsets | None) -> Column:
    """Build a pushdown filter for messages before ``stop``, or in unlisted partitions."""
    return _compare_offsets(stop, "<")


def _compare_offsets(offsets: PartitionOffsets | None, operator: str) -> Column:
    if not offsets:
        return lit(True)
    predicates = (
        f"partition_id = {p} AND message_offset {operator} {n}"
        for p, n in offsets.items()
    )
    is_unlisted = f"partition_id NOT IN ({', '.join(map(str, offsets))})"
    return expr(" OR ".join([*predicates, is_unlisted, "partition_id IS NULL"]))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    The connector rejects starting offsets that omit a partition, so set ``partitions`` to the
    partition count if the highest-numbered partition might not have an offset yet.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def source_options(self, start: PartitionOffsets | None = None) -> dict[str, str]:
        """Return reader options. With no checkpoint, read from ``start`` or the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }
        if start:
            partition_ids = range(max(self.partitions, max(start) + 1))
            offsets = {p: start.get(p, _EARLIEST_OFFSET) for p in partition_ids}
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return options

    def sink_options(self) -> dict[str, str]:
        """Return writer options that require all in-sync replicas to acknowledge each message."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish each row's ``value`` at least once. Task retries can produce duplicates."""
        messages.write.save(format="kafka", **self.sink_options())

    def read(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.source_options(start))
        )

    def stream(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.source_options(start))
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("message_offset"),
            col("value").alias("payload"),
            col("timestamp").alias("appended_at"),
        )


@dataclass(frozen=True)
class LineFolder:
    """A directory of text files with one message per line. Messages have no partition or offset."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        """Append each row's ``value``. The write is atomic and idempotent per ``delivery_id``."""
        fs = HadoopFileSystem(messages.sparkSession, self.path)
        with fs.hidden_folder(self.path) as temp_dir:
            messages.write.options(**self.options).text(temp_dir)
            fs.rename_if_free(temp_dir, f"{self.path}/{delivery_id}")

    def read(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        reader = spark.read.options(**self.options)
        return self.as_messages(reader.text(self.path, recursiveFileLookup=True))

    def stream(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        reader = file_stream_reader(spark, **self.options)
        return self.as_messages(reader.text(self.path, recursiveFileLookup=True))

    @staticmethod
    def as_messages(lines: DataFrame) -> DataFrame:
        """Map lines to messages without decoding, so invalid UTF-8 reaches validation intact."""
        return lines.withColumns(
            {
                "partition_id": lit(None).cast("long"),
                "message_offset": lit(None).cast("long"),
                "payload": col("value").cast("binary"),
                "appended_at": col("_metadata.file_modification_time"),
            }
        ).drop("value")


@dataclass(frozen=True)
class TopicArchive:
    """A read-only copy of a topic in Parquet, with its partitions and offsets."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        reader = spark.read.schema(TOPIC_MESSAGES_SCHEMA).options(**self.options)
        return reader.parquet(self.path).filter(is_at_or_after_offsets(start))

    def stream(
        self, spark: SparkSession, start: PartitionOffsets | None = None
    ) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, TOPIC_MESSAGES_SCHEMA, **self.options
        )
        return messages.filter(is_at_or_after_offsets(start))


WritableTopic = KafkaTopic | LineFolder
Topic = WritableTopic | TopicArchive


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open a topic from ``kafka://host:port/name``, ``<path>.parquet`` or a text file directory.

    A Kafka address may end in ``?partitions=<number>``.
    """
    options = options or {}
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        partitions = int(dict(parse_qsl(parts.query)).get("partitions", 0))
        return KafkaTopic(
            parts.netloc, parts.path.strip("/") or DEFAULT_TOPIC, options, partitions
        )
    if address.rstrip("/").endswith(".parquet"):
        return TopicArchive(address, options)
    return LineFolder(address, options)
