"""End-to-end pipelines: topic to validated funnel, and event producers to dashboard."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cartwake.jobs.dashboard import refresh_dashboard
from cartwake.jobs.models import build_and_check_models
from cartwake.jobs.publish import Publisher
from cartwake.sources.topics import Topic, WritableTopic
from cartwake.sources.versioned import Snapshot
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import REFRESH_INTERVAL
from cartwake.streaming.ingest import Ingest


def run_funnel_pipeline(warehouse: Warehouse, topic: Topic) -> DataFrame:
    """Ingest the available messages, build the models and write their data quality report.

    Returns the funnel with ``stored`` and ``skipped`` message counts. The counts are cumulative
    across runs, so an interrupted and restarted run returns the same row.
    """
    ingest = Ingest(warehouse)
    ingest.run(ingest.unread(topic))
    funnel = build_and_check_models(warehouse, ingest.table)
    counts = ingest.counts()._asdict()
    return funnel.select(
        *(lit(n).cast("long").alias(name) for name, n in counts.items()), "*"
    )


class StreamingPipeline:
    """Publishes a stream of typed storefront events, ingests them and refreshes the dashboard.

    Each of the three stages tracks its own progress, so the pipeline can be stopped at any point.
    """

    def __init__(self, warehouse: Warehouse, events: DataFrame, topic: WritableTopic):
        self._warehouse = warehouse
        self._events = events
        self._topic = topic
        self._publisher = Publisher(warehouse, topic)
        self._ingest = Ingest(warehouse)

    def catch_up(self) -> None:
        """Publish and ingest all currently available events."""
        self._publisher.run(self._events)
        self._ingest.run(self._ingest.unread(self._topic))

    @contextmanager
    def following(
        self, interval: timedelta = REFRESH_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run the publish and ingest queries in the background until the context exits."""
        with self._publisher.running(self._events, interval) as publish_query:
            with self._ingest.running(
                self._ingest.unread(self._topic), interval
            ) as ingest_query:
                yield [publish_query, ingest_query]

    def refresh(self, as_of: datetime | None = None) -> Snapshot:
        """Refresh the dashboard from the data ingested so far. Safe to call during ingestion."""
        return refresh_dashboard(self._warehouse, self._ingest.table, as_of)

    def summary(self) -> str:
        """Return a one-line summary of the message counts across all runs."""
        stored, skipped = self._ingest.counts()
        return f"Sent {self._publisher.sent()} messages, stored {stored} and skipped {skipped}"
