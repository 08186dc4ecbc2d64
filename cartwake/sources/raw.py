"""The raw table, which stores each accepted payload in full with its ingestion timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwake.functions.times import timestamp_literal, utc_date
from cartwake.plans.lineage import empty_dataframe
from cartwake.schema import RAW_EVENTS_SCHEMA, TOPIC_MESSAGES_SCHEMA
from cartwake.sources import catalog
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.tables import stream_parquet
from cartwake.sources.versioned import (
    ADDED,
    MissingTableError,
    Progress,
    Snapshot,
    VersionedTable,
)

STORED = "stored"
REJECTED = "rejected"

_LANDING_SCHEMA = (
    f"{RAW_EVENTS_SCHEMA}, origin STRING, {TOPIC_MESSAGES_SCHEMA}, reject_reason STRING, "
    "missing_fields ARRAY<STRING>, outcome STRING, ingest_date DATE"
)


class LandingTable(VersionedTable):
    """The raw table and its quarantine, stored as two ``outcome`` partitions of one table.

    This lets both be written in a single pass and committed atomically. ``origin`` identifies the
    job or file that each row came from.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LANDING_SCHEMA, ("outcome", "ingest_date"))

    def stored(self, snapshot: Snapshot | None = None) -> Snapshot:
        """Return the raw table partitions of the given snapshot, defaulting to the latest."""
        return (snapshot or self.snapshot()).only(
            lambda partition: partition["outcome"] == STORED
        )

    def rejected(self) -> Snapshot:
        """Return the quarantine partitions of the latest snapshot."""
        return self.snapshot().only(lambda partition: partition["outcome"] == REJECTED)

    def raw_events(self) -> DataFrame:
        """Read the latest version of the raw table."""
        return self._existing().read().select("event_json", "ingested_at")

    def arrivals_after(self, progress: Progress) -> tuple[DataFrame, Progress]:
        """Return the raw rows appended since ``progress``, along with the updated progress.

        Progress is tracked by version because a long load can commit rows timestamped hours ago.
        """
        snapshot = self._existing()
        if "raw_version" in progress:
            snapshot = self.stored(snapshot.appended_after(progress["raw_version"]))
        return snapshot.read().select("event_json", "ingested_at"), {
            "raw_version": snapshot.version
        }

    def raw_stream(self, **options: str) -> DataFrame:
        """Read the raw table as a stream. Rows rewritten by compaction are not emitted again."""
        appends_glob = f"{self.path}/version=*/kind={ADDED}/outcome={STORED}"
        options = {"recursiveFileLookup": "true", **options}
        return stream_parquet(self.spark, appends_glob, RAW_EVENTS_SCHEMA, **options)

    def register(self, name: str) -> None:
        """Register the raw table as a catalog view that also reflects later commits."""
        catalog.register_table(name, self._existing().table, f"outcome = '{STORED}'")

    def quarantine(self) -> DataFrame:
        """Return rejected messages with their original bytes and rejection reasons."""
        return self.rejected().read().drop("event_json", "outcome", "ingest_date")

    def rows_for_messages(self, validated: DataFrame, origin: Column) -> DataFrame:
        """Convert validated messages to the landing schema, setting ``ingested_at`` to now."""
        is_accepted = col("reject_reason").isNull()
        return self._laid_out(
            validated.withColumns(
                {
                    "event_json": when(is_accepted, col("payload_text")),
                    "payload": when(~is_accepted, col("payload")),
                    "ingested_at": current_timestamp(),
                    "origin": origin,
                    "outcome": when(is_accepted, STORED).otherwise(REJECTED),
                }
            )
        )

    def rows_for_raw_events(self, raw: DataFrame, origin: Column) -> DataFrame:
        """Convert (``event_json``, ``ingested_at``) rows to the landing schema, unvalidated."""
        return self._laid_out(
            raw.withColumns({"origin": origin, "outcome": lit(STORED)})
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        empty_df = empty_dataframe(self.spark, _LANDING_SCHEMA)
        dated_df = df.withColumn("ingest_date", utc_date("ingested_at"))
        return empty_df.unionByName(dated_df, allowMissingColumns=True).select(
            empty_df.columns
        )

    def _existing(self) -> Snapshot:
        snapshot = self.stored()
        if not snapshot.version:
            raise _missing_table_error(self.path)
        return snapshot


class ParquetRawTable:
    """A read-only raw table that an external system maintains as plain Parquet.

    While that system is writing, set ``settled_until`` to a timestamp before which all rows are
    committed. Incremental reads stop at this watermark so they do not miss late-committed rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, settled_until: datetime | None = None
    ):
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(path):
            raise _missing_table_error(path)
        self.spark = spark
        self.path = fs.absolute(path)
        self.settled_until = settled_until

    def raw_events(self) -> DataFrame:
        return self.spark.read.schema(RAW_EVENTS_SCHEMA).parquet(self.path)

    def arrivals_after(self, progress: Progress) -> tuple[DataFrame, Progress]:
        events = self.raw_events()
        ingested_at = col("ingested_at")
        if "arrival_micros" in progress:
            events = events.filter(
                ingested_at > timestamp_micros(lit(progress["arrival_micros"]))
            )
        if self.settled_until is not None:
            events = events.filter(ingested_at < timestamp_literal(self.settled_until))
        latest_micros = events.agg(unix_micros(F.max(ingested_at))).first()[0]
        return events, (
            {} if latest_micros is None else {"arrival_micros": latest_micros}
        )

    def raw_stream(self, **options: str) -> DataFrame:
        return stream_parquet(self.spark, self.path, RAW_EVENTS_SCHEMA, **options)

    def register(self, name: str) -> None:
        catalog.register_parquet(self.spark, name, self.path, RAW_EVENTS_SCHEMA)


RawTable = LandingTable | ParquetRawTable


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count a landing table's ``stored`` and ``skipped`` rows."""
    return [
        count_if(col("outcome") == STORED).alias("stored"),
        count_if(col("outcome") == REJECTED).alias("skipped"),
    ]


def _missing_table_error(path: str) -> MissingTableError:
    return MissingTableError(f"There is no raw table at {path}. Run the ingest first.")
