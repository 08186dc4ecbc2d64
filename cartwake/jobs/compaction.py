"""Compact the small files written by streaming ingestion into a few files per date partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    floor,
    input_file_name,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartwake.functions.payloads import digest
from cartwake.sources.raw import LandingTable
from cartwake.sources.versioned import RESTATED, Snapshot

PAYLOAD_BYTES_PER_FILE = 1024 * 2**20
_ROWS_PER_BLOCK = 1024


class CompactionError(RuntimeError):
    """Raised on a row count mismatch in the compacted files. The original files remain in use."""


def compact_raw_events(
    landing: LandingTable,
    bytes_per_file: int = PAYLOAD_BYTES_PER_FILE,
    until: date = date.max,
    describe_all: bool = False,
) -> DataFrame:
    """Compact each date partition before ``until`` that has new data since its last compaction.

    Each date gets one file per ``bytes_per_file`` of payload, rounded up. The new files are
    committed atomically after their row counts are verified, and ingestion can keep appending
    concurrently. Small quarantine files are also merged. Returns a summary of the compacted dates,
    or of all dates if ``describe_all`` is set, which requires a full scan.
    """

    def is_before_cutoff(partition: dict[str, str]) -> bool:
        return partition["ingest_date"] < until.isoformat()

    landing.rejected().only(is_before_cutoff).merge_small_files()
    before = landing.stored()
    eligible_partitions = before.only(is_before_cutoff).partitions()
    dates_to_compact = {
        part["ingest_date"] for part in eligible_partitions if part["kind"] != RESTATED
    }

    def is_selected(partition: dict[str, str]) -> bool:
        return partition["ingest_date"] in dates_to_compact

    after = landing.stored(
        _rewrite_partitions(before.only(is_selected), bytes_per_file)
        if dates_to_compact
        else before
    )
    if describe_all:
        return _summarize_compaction(before, after)
    return _summarize_compaction(before.only(is_selected), after.only(is_selected))


def _rewrite_partitions(snapshot: Snapshot, bytes_per_file: int) -> Snapshot:
    df = snapshot.read()
    partition_stats = df.groupBy("ingest_date").agg(
        count("*"), F.sum(octet_length("event_json"))
    )
    expected_counts = {}
    file_offsets = []
    file_counts = []
    total_files = 0
    for ingest_date, row_count, payload_bytes in partition_stats.collect():
        expected_counts[ingest_date] = row_count
        file_offsets.append(total_files)
        file_counts.append(max(1, -(-payload_bytes // bytes_per_file)))
        total_files += file_counts[-1]

    # Partition by source file and row position rather than content, so duplicate rows do not
    # cause skew and task retries are deterministic.
    date_index = (
        array_position(lit(list(expected_counts)), col("ingest_date")).cast("int") - 1
    )
    block_index = floor(col("_metadata.row_index") / _ROWS_PER_BLOCK)
    block_hash = xxhash64("_metadata.file_path", block_index)
    partition_id = lit(file_offsets)[date_index] + pmod(
        block_hash, lit(file_counts)[date_index]
    )
    repartitioned_df = df.repartitionById(total_files, partition_id.cast("int"))
    sorted_df = repartitioned_df.sortWithinPartitions(
        *snapshot.table.partition_by, "ingested_at"
    )

    with snapshot.table.draft(sorted_df, RESTATED) as draft:
        written_counts = dict(draft.read().groupBy("ingest_date").count().collect())
        if written_counts != expected_counts:
            raise CompactionError(
                f"Expected {expected_counts} rows per date, but wrote {written_counts}"
            )
        return snapshot.table.commit(draft, snapshot, replaces=snapshot.folders)


def _summarize_compaction(before: Snapshot, after: Snapshot) -> DataFrame:
    def count_files_per_date(snapshot: Snapshot, output_col: str) -> DataFrame:
        files = snapshot.read().select("ingest_date", input_file_name().alias("file"))
        return files.groupBy("ingest_date").agg(
            count_distinct("file").alias(output_col)
        )

    payload_size = octet_length("event_json").alias("size")
    payload_counts = (
        after.read().groupBy("ingest_date", digest("event_json"), payload_size).count()
    )
    partition_stats = payload_counts.groupBy("ingest_date").agg(
        F.sum("count").alias("events"),
        count("*").alias("distinct_payloads"),
        F.sum(col("count") * col("size")).alias("payload_bytes"),
    )
    return partition_stats.join(
        count_files_per_date(before, "files_before"), "ingest_date", "left"
    ).join(count_files_per_date(after, "files_after"), "ingest_date")
