"""Shared query inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.staging import filter_valid_events
from cartwake.plans.skew import spread
from cartwake.sources.raw import ParquetRawTable
from cartwake.sources.tables import read_table, table_path
from cartwake.sources.topics import TopicArchive

# Default evaluation timestamps for the named queries, which callers can override. They are
# fixed so that results are reproducible regardless of when a query runs.
DASHBOARD_AS_OF = datetime(2025, 5, 7, 18, 30, tzinfo=UTC)
FIRST_LOAD_UNTIL = datetime(2025, 5, 5, tzinfo=UTC)
HANDOVERS = (datetime(2025, 5, 9, tzinfo=UTC), datetime(2025, 5, 10, tzinfo=UTC))
TRAINING_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)
FORECAST_START = datetime(2025, 4, 21, tzinfo=UTC)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history and apply the staging filter."""
    return filter_valid_events(read_table(spark, data_dir, "event_history"))


def payloads(
    spark: SparkSession, data_dir: str, table: str = "raw_events"
) -> DataFrame:
    """Read a table of JSON payloads, repartitioned if needed for queries that parse every row."""
    return spread(read_table(spark, data_dir, table))


def raw_table(
    spark: SparkSession, data_dir: str, settled_until: datetime | None = None
) -> ParquetRawTable:
    return ParquetRawTable(spark, table_path(data_dir, "raw_events"), settled_until)


def topic(data_dir: str) -> TopicArchive:
    return TopicArchive(table_path(data_dir, "topic_messages"))
