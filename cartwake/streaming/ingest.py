"""Streaming ingestion from a topic into the raw table and its quarantine."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwake.sources.merging import COMMITS_PER_COMPACTION, compact_if_due
from cartwake.sources.raw import LandingTable
from cartwake.sources.topics import (
    PartitionOffsets,
    Topic,
    is_at_or_after_offsets,
    is_before_offsets,
)
from cartwake.sources.versioned import Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import (
    REFRESH_INTERVAL,
    Batch,
    TriggerInterval,
    LostCheckpointError,
    StreamJob,
)
from cartwake.streaming.groups import INGEST_CONSUMER_GROUP, IngestCounts, ReaderGroup

log = logging.getLogger(__name__)


class Ingest(StreamJob):
    """Validates and ingests messages exactly once, from the consumer group's committed offsets.

    Invalid messages are quarantined and never fail the job. Multiple topics can be ingested into
    one warehouse concurrently, each with its own ``group``. If ``until`` is set, messages at or
    after those offsets are left for a later run. The job periodically compacts its own output.
    """

    table: LandingTable
    batches_per_merge = COMMITS_PER_COMPACTION

    def __init__(
        self,
        warehouse: Warehouse,
        group: str = INGEST_CONSUMER_GROUP,
        until: PartitionOffsets | None = None,
    ):
        self.group = ReaderGroup(warehouse.landing(), group)
        self.until = until or {}
        # A checkpoint also advances past filtered-out messages, so it is valid for one `until` only.
        end_offsets_hash = hashlib.sha256(
            repr(sorted(self.until.items())).encode()
        ).hexdigest()[:16]
        self._stream = (
            f"{self.group.state().handovers}-{end_offsets_hash if until else 'open'}"
        )
        super().__init__(
            self.group.landing, warehouse.path(f"ingest/{group}/{self._stream}")
        )

    def unread(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream. Broker-backed topics start at the group's offsets."""
        return topic.stream(
            self.table.spark, self.group.state().start_for(self._stream)
        )

    def start(
        self, stream: DataFrame, every: TriggerInterval = REFRESH_INTERVAL
    ) -> StreamingQuery:
        is_resuming = self.group.state().stream == self._stream
        if is_resuming and not self.table.files.exists(self.checkpoint):
            raise LostCheckpointError(
                f"{self.checkpoint} is gone. If the topic has offsets, resume it once. If not, "
                "replay it, and ingest new files from a new folder as a new group."
            )
        self.table.create_if_absent()
        return super().start(stream, every)

    def changes(self, stream: DataFrame) -> DataFrame:
        start_offsets = self.group.state().start_for(self._stream)
        return stream.filter(
            is_at_or_after_offsets(start_offsets) & is_before_offsets(self.until)
        )

    def apply(self, batch: Batch, snapshot: Snapshot) -> None:
        partition_stats = self.group.land(
            batch.rows, snapshot, self._stream, batch.progress()
        )
        stored, skipped = (
            sum(row[name] for row in partition_stats) for name in IngestCounts._fields
        )
        log.info(
            "Batch %d: stored %d messages and skipped %d", batch.number, stored, skipped
        )
        compact_if_due(self.table, self.batches_per_merge)

    def counts(self) -> IngestCounts:
        """Return the group's cumulative counts across all streaming and batch runs."""
        return self.group.state().counts
