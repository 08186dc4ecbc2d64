"""Consumer groups: topic offsets shared by streaming and batch ingestion.

Offsets are committed atomically with the ingested rows, so either kind of job can resume where the
other stopped or crashed. If both run concurrently, the later commit is rejected.
"""

from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from cartwake.operators.delivery import latest_committed_offsets
from cartwake.operators.validation import validate_events
from cartwake.plans.lineage import literal_dataframe
from cartwake.sources.raw import LandingTable, outcome_counts
from cartwake.sources.topics import PartitionOffsets, is_at_or_after_offsets
from cartwake.sources.versioned import ADDED, Progress, Snapshot
from cartwake.streaming.batches import LostCheckpointError

INGEST_CONSUMER_GROUP = "raw-writer"


class IngestCounts(NamedTuple):
    """Counts of accepted and rejected messages."""

    stored: int = 0
    skipped: int = 0


@dataclass(frozen=True)
class GroupState:
    """A consumer group's committed offsets and the stream, if any, that consumed last."""

    positions: PartitionOffsets = field(default_factory=dict)
    counts: IngestCounts = IngestCounts()
    stream: str | None = None
    stream_start: PartitionOffsets = field(default_factory=dict)
    # Counts offset updates made outside a stream. After each, the stream needs a new checkpoint.
    handovers: int = 0
    has_offsets: bool = True

    def start_for(self, stream_name: str | None) -> PartitionOffsets:
        """Return a consumer's starting offsets. A stream's checkpoint tracks its later progress."""
        return (
            self.stream_start
            if stream_name and stream_name == self.stream
            else self.positions
        )

    def taken_by(self, stream_name: str | None) -> "GroupState":
        """Return the state after assigning the group to a stream, or to a batch job if None."""
        if stream_name != self.stream and not self.has_offsets:
            raise LostCheckpointError(
                "This group reads messages without offsets, so only its own stream can go on. "
                "Give any other topic a group of its own."
            )
        start_offsets = self.start_for(stream_name)
        handovers = self.handovers + (stream_name is None)
        return replace(
            self, stream=stream_name, stream_start=start_offsets, handovers=handovers
        )


class ReaderGroup:
    """Coordinates ingestion from one topic into one raw table."""

    def __init__(self, landing: LandingTable, name: str = INGEST_CONSUMER_GROUP):
        self.landing = landing
        self.name = name
        self._key = f"group:{name}"

    def state(self, snapshot: Snapshot | None = None) -> GroupState:
        """Load the group's state from a raw table snapshot, defaulting to the latest."""
        saved_state = GroupState(
            **(snapshot or self.landing.snapshot()).progress.get(self._key, {})
        )
        committed_offsets, start_offsets = (
            {int(partition): offset for partition, offset in offsets.items()}
            for offsets in (saved_state.positions, saved_state.stream_start)
        )
        return replace(
            saved_state,
            positions=committed_offsets,
            stream_start=start_offsets,
            counts=IngestCounts(*saved_state.counts),
        )

    def adopt(self, commits: DataFrame) -> None:
        """Import the latest external ``commits`` for partitions that have no offset yet."""
        latest_commits = latest_committed_offsets(
            commits.filter(col("group_id") == self.name)
        )
        external_offsets = dict(
            latest_commits.select("partition_id", "next_offset").collect()
        )
        snapshot = self.landing.snapshot()
        state = self.state(snapshot)
        if external_offsets.keys() - state.positions.keys():
            state = replace(
                state.taken_by(None), positions=external_offsets | state.positions
            )
            snapshot.note({self._key: asdict(state)})

    def land(
        self,
        messages: DataFrame,
        snapshot: Snapshot,
        stream_name: str | None = None,
        progress: Progress | None = None,
    ) -> list[Row]:
        """Validate and write unread messages in a single pass, without a shuffle.

        Returns ``stored``, ``skipped`` and ``last_offset`` for each ``partition_id`` that had
        unread messages.
        """
        state = self.state(snapshot).taken_by(stream_name)
        unread_messages = messages.filter(
            is_at_or_after_offsets(state.start_for(stream_name))
        )
        landing_rows = self.landing.rows_for_messages(
            validate_events(unread_messages), lit(self.name)
        )
        with self.landing.draft(landing_rows, ADDED) as draft:
            last_offset = F.max("message_offset").alias("last_offset")
            by_partition = draft.read().groupBy("partition_id")
            partition_stats = by_partition.agg(*outcome_counts(), last_offset).collect()
            group_progress = {
                self._key: asdict(_advance_group_state(state, partition_stats))
            }
            self.landing.commit(
                draft, snapshot, progress=group_progress | dict(progress or {})
            )
        return partition_stats

    def lag(self, messages: DataFrame) -> DataFrame:
        """Return consumer lag per partition: ``next_offset``, ``unread``, ``oldest_unread_at``."""
        committed_offsets = self.state().positions
        is_unread = is_at_or_after_offsets(committed_offsets)
        backlog = messages.groupBy("partition_id").agg(
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("appended_at"))).alias("oldest_unread_at"),
        )
        schema = "partition_id BIGINT, next_offset BIGINT"
        offsets_df = literal_dataframe(
            messages.sparkSession, committed_offsets.items(), schema
        )
        return offsets_df.join(backlog, "partition_id", "right")

    def describe_since(self, base_snapshot: Snapshot, messages: DataFrame) -> DataFrame:
        """Report each partition's ``stored`` and ``skipped`` since a snapshot, and current lag."""
        new_rows = self.landing.snapshot().appended_after(base_snapshot.version).read()
        by_partition = new_rows.filter(col("origin") == self.name).groupBy(
            "partition_id"
        )
        report = by_partition.agg(*outcome_counts()).join(
            self.lag(messages), "partition_id", "right"
        )
        return report.fillna(0, list(IngestCounts._fields)).drop("oldest_unread_at")


def _advance_group_state(state: GroupState, partition_stats: list[Row]) -> GroupState:
    offsets, (stored, skipped) = dict(state.positions), state.counts
    for row in partition_stats:
        stored = stored + row.stored
        skipped = skipped + row.skipped
        if row.partition_id is None:
            state = replace(state, has_offsets=False)
        else:
            next_offset = row.last_offset + 1
            offsets[row.partition_id] = max(
                next_offset, offsets.get(row.partition_id, next_offset)
            )
    return replace(state, positions=offsets, counts=IngestCounts(stored, skipped))
