"""The warehouse directory that holds all job output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartwake.schema import STAGED_EVENTS_SCHEMA
from cartwake.session import new_scratch_path
from cartwake.sources.raw import LandingTable
from cartwake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """Tables, streaming checkpoints and models, stored in named subdirectories of one root."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint directory for a one-off run."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def landing(self) -> LandingTable:
        return LandingTable(self.spark, self.path("landing"))

    def staged_events(self) -> VersionedTable:
        """Return the table of typed events that passed staging, partitioned by event date."""
        schema = f"{STAGED_EVENTS_SCHEMA}, event_date DATE"
        return VersionedTable(
            self.spark, self.path("staged_events"), schema, ["event_date"]
        )

    def event_history(self) -> VersionedTable:
        """Return the table of typed events predating the raw table, partitioned by ingest date."""
        schema = f"{STAGED_EVENTS_SCHEMA}, ingest_date DATE"
        return VersionedTable(
            self.spark, self.path("event_history"), schema, ["ingest_date"]
        )
