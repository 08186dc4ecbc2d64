"""Exactly-once micro-batch writes from a stream to a table."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, reflect, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.plans.lineage import materialize, empty_dataframe
from cartwake.session import defaults
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.merging import COMMITS_PER_COMPACTION, compact_if_due
from cartwake.sources.versioned import Snapshot, VersionedTable
from cartwake.sources.warehouse import Warehouse

REFRESH_INTERVAL = timedelta(seconds=10)

# The processing-time trigger interval, or None to process all available data and stop.
TriggerInterval = timedelta | None

# Use RocksDB to keep state that grows with the number of users or payloads off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LostCheckpointError(RuntimeError):
    """Raised when a table has data but the checkpoint needed to resume its stream is missing."""


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Numbers reset with a new checkpoint, so they are scoped to ``stream_id``."""

    rows: DataFrame
    stream_id: str
    number: int

    def progress(self, **extra: object) -> dict[str, object]:
        """Return the progress metadata to commit atomically with this batch's changes."""
        return {f"batch:{self.stream_id}": self.number, **extra}

    def is_in(self, snapshot: Snapshot) -> bool:
        return snapshot.progress.get(f"batch:{self.stream_id}", -1) >= self.number

    def materialized(self) -> "Batch":
        """Return a materialized copy that is safe to reread, even from a stateful stream."""
        return Batch(materialize(self.rows), self.stream_id, self.number)

    def clock_after(self, snapshot: Snapshot) -> int | None:
        """Return the maximum ``ingested_at`` so far, in microseconds, to commit as ``clock``."""
        previous_clock = lit(snapshot.progress.get("clock")).cast("long")
        return self.rows.agg(
            greatest(unix_micros(F.max("ingested_at")), previous_clock)
        ).first()[0]


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    every: TriggerInterval,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``handler`` with each micro-batch."""
    spark = stream.sparkSession
    fs = HadoopFileSystem(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        # Adaptive query execution (AQE) is disabled in a stateful stream's session. The union
        # rebinds the batch to the caller's session, where AQE splits skewed joins and writes.
        handler(
            Batch(
                empty_dataframe(spark, batch_df.schema).union(batch_df),
                stream_id,
                batch_id,
            )
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write to a table.

    Spark replays the last batch after a restart. The table records which batches it has committed,
    and those are skipped to keep writes idempotent.
    """

    output_mode = "append"
    has_large_state = False

    def __init__(self, table: VersionedTable, checkpoint: str):
        self.table = table
        self.checkpoint = checkpoint

    def changes(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation whose output is passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        """Commit one batch on top of ``snapshot``, together with ``batch.progress()``."""

    def start(
        self, stream: DataFrame, every: TriggerInterval = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query in the background, resuming from its checkpoint."""
        writer = for_each_batch(
            self.changes(stream), self._take, self.checkpoint, every
        )
        # A streaming query copies the session config when it starts.
        with defaults(
            stream.sparkSession, _ROCKSDB_STATE_SETTINGS if self.has_large_state else {}
        ):
            return writer.outputMode(self.output_mode).start()

    @contextmanager
    def running(
        self, stream: DataFrame, every: TriggerInterval = REFRESH_INTERVAL
    ) -> Iterator[StreamingQuery]:
        """Run the query in the background, then stop it and clean up when the context exits."""
        query = self.start(stream, every)
        try:
            yield query
        finally:
            query.stop()
            self.tidy_up()

    def run(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        with self.running(stream, every=None) as query:
            query.awaitTermination()

    def tidy_up(self) -> None:
        """Clean up data that was only needed during this run."""

    def _take(self, batch: Batch) -> None:
        snapshot = self.table.snapshot()
        if batch.is_in(snapshot):
            # Force evaluation: Spark only commits streaming state when the batch is computed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.apply(batch, snapshot)


class LiveTable(StreamJob):
    """A result table maintained incrementally by a stream, in its own warehouse directory."""

    name: str
    schema: str
    partition_by: Sequence[str] = ()
    # The expected input: topic messages, raw rows, or typed events.
    reads: Literal["messages", "raw", "events"] = "raw"

    # Version retention: readers have this many batches to finish before a version is deleted.
    versions_kept = 360
    batches_per_merge = COMMITS_PER_COMPACTION

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables: list[VersionedTable] = []
        result_table = self.own_table("result", self.schema, self.partition_by)
        super().__init__(result_table, warehouse.path(f"{self.name}/checkpoint"))

    def start(
        self, stream: DataFrame, every: TriggerInterval = REFRESH_INTERVAL
    ) -> StreamingQuery:
        if self.table.snapshot().version and not self.table.files.exists(
            self.checkpoint
        ):
            raise LostCheckpointError(
                f"{self.checkpoint} is gone, so every row would count twice. "
                "Rebuild the result in an empty folder."
            )
        return super().start(stream, every)

    def read(self) -> DataFrame:
        """Read the current result. Works from any process, whether or not the job is running."""
        return self.combined(self.table.read())

    def combined(self, df: DataFrame) -> DataFrame:
        """Merge per-batch partial results. Merging a subset first must not change the result."""
        return df

    def refreshed(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the updated result."""
        self.run(stream)
        return self.read()

    def own_table(
        self, name: str, schema: str, partition_by: Sequence[str]
    ) -> VersionedTable:
        """Register a table in this job's directory for automatic compaction and version cleanup."""
        path = self._warehouse.path(f"{self.name}/{name}")
        self._tables.append(
            VersionedTable(self._warehouse.spark, path, schema, partition_by)
        )
        return self._tables[-1]

    def tidy_up(self) -> None:
        """Delete all but the latest of this run's versions, since later runs will not do so."""
        for table in self._tables:
            table.discard_own_versions(keep=1)

    def _take(self, batch: Batch) -> None:
        super()._take(batch)
        compact_if_due(self.table, self.batches_per_merge, self.combined)
        for table in self._tables:
            if table is not self.table:
                compact_if_due(table, self.batches_per_merge)
            table.discard_own_versions(self.versions_kept)


def aggregate_with_first_seen(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, setting ``is_new`` in the first batch containing a key.

    ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation
    combines them map-side first. Each batch gets a single random marker, because a scalar subquery
    is evaluated once. A key is new while its state has seen only one marker, so the check does not
    depend on the clock.
    """
    random_hash = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
    batch_marker = (
        stream.sparkSession.range(1, numPartitions=1).select(random_hash).scalar()
    )
    is_new = F.min("mark") == F.max("mark")
    return (
        stream.withColumn("mark", batch_marker)
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
    )
