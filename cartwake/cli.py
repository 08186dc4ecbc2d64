"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if a data quality check failed or an erasure has files left to
remove, and 2 if the job could not run.
"""

import argparse
import logging
import signal
import sys
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.jobs import (
    backfill,
    compaction,
    dashboard,
    erasure,
    incremental,
    models,
    publish,
    recovery,
)
from cartwake.jobs.full_run import StreamingPipeline, run_funnel_pipeline
from cartwake.learning import forecast, propensity, recommendations, returning, segments
from cartwake.operators.staging import parse_raw_events, filter_valid_events
from cartwake.queries import discover_queries
from cartwake.schema import (
    OFFSET_COMMITS_SCHEMA,
    SENT_EVENTS_SCHEMA,
    STAGED_EVENTS_SCHEMA,
)
from cartwake.session import build_session
from cartwake.sources.raw import ParquetRawTable, RawTable
from cartwake.sources.tables import stream_parquet
from cartwake.sources.topics import (
    LineFolder,
    Topic,
    TopicArchive,
    WritableTopic,
    open_topic,
)
from cartwake.sources.versioned import ConcurrentChangeError, MissingTableError
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.batches import (
    REFRESH_INTERVAL,
    TriggerInterval,
    LostCheckpointError,
)
from cartwake.streaming.groups import INGEST_CONSUMER_GROUP, ReaderGroup
from cartwake.streaming.ingest import Ingest
from cartwake.streaming.registry import LIVE_TABLES

CHECKS_FAILED = 1
CANNOT_RUN = 2

# Each trainer takes a warehouse, typed events, and the cutoff at which the holdout period starts.
_MODEL_TRAINERS = {
    propensity.MODEL: propensity.session_order_propensity,
    returning.MODEL: returning.shopper_return_model,
    recommendations.MODEL: recommendations.recommend_skus,
    forecast.MODEL_NAME: forecast.hourly_traffic_forecast,
    segments.MODEL: lambda warehouse, events, _: segments.shopper_segments(
        warehouse, events
    ),
}


class UsageError(ValueError):
    """Raised for an invalid combination of otherwise valid options."""


# These errors have actionable messages, so they are reported without a traceback.
_EXPECTED_ERRORS = (
    UsageError,
    MissingTableError,
    ConcurrentChangeError,
    LostCheckpointError,
    backfill.ChangedFileError,
    erasure.ErasureError,
)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_TIMESTAMP_KWARGS = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds all tables and checkpoints",
    },
    "--topic": {
        "required": True,
        "help": "kafka://HOST:PORT/NAME, PATH.parquet or a text folder",
    },
    "--topic-option": {
        **_KEY_VALUE_KWARGS,
        "help": "an option for Spark's reader or writer of the topic",
    },
    "--raw": {"help": "read this Parquet raw table instead of the warehouse's"},
    "--follow": {"action": "store_true", "help": "keep running until interrupted"},
    "--every": {
        "type": float,
        "default": REFRESH_INTERVAL.total_seconds(),
        "help": "seconds between batches when following (default: %(default)s)",
    },
    "--events": {"required": True, "help": "typed events in Parquet"},
    "--checkpoint": {"help": "remember here which files were sent; needed to follow"},
    "--commits": {
        "help": "positions in Parquet, for partitions where the group has none yet"
    },
    "--group": {
        "default": INGEST_CONSUMER_GROUP,
        "help": "one for each topic (default: %(default)s)",
    },
    "--users": {"required": True, "help": "the user_id values to erase, in Parquet"},
    "--before": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "leave this arrival date and later ones to a running ingest",
    },
    "--files": {"required": True, "help": "a folder of file_date=YYYY-MM-DD folders"},
    "--until": {
        **_TIMESTAMP_KWARGS,
        "help": "take only earlier arrivals from a growing --raw table",
    },
    "--increment": {
        "required": True,
        "help": "a name for this delivery, such as its date",
    },
    "--as-of": {
        **_TIMESTAMP_KWARGS,
        "help": "the end of the trailing day (default: now)",
    },
    "--cutoff": {
        **_TIMESTAMP_KWARGS,
        "help": "learn only from events before this (default: this hour)",
    },
    "--data": {
        "required": True,
        "help": "a folder of input tables, each named TABLE.parquet",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "rows to print (default: %(default)s)",
    },
    "--conf": {**_KEY_VALUE_KWARGS, "help": "a Spark setting"},
    "statement": {"help": "a SQL query"},
    "table": {"help": "a table's folder name in the warehouse"},
    "result": {
        "choices": list(LIVE_TABLES),
        "metavar": "result",
        "help": "one of %(choices)s",
    },
    "model": {
        "choices": list(_MODEL_TRAINERS),
        "metavar": "model",
        "help": "one of %(choices)s",
    },
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "see: cartwake list",
    },
}
_TOPIC_ARGS = ("--topic", "--topic-option")
_FOLLOW_ARGS = ("--follow", "--every")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send typed events to the topic as JSON messages."""
    topic = _writable_topic(args)
    if args.checkpoint:
        events = stream_parquet(spark, args.events, SENT_EVENTS_SCHEMA)
        sent_count = _await_termination(
            publish.start_publishing(
                events, topic, args.checkpoint, _get_trigger_interval(args)
            )
        )
    elif args.follow:
        raise UsageError("--follow needs a --checkpoint")
    else:
        sent_count = publish.publish_events(
            spark.read.schema(SENT_EVENTS_SCHEMA).parquet(args.events), topic
        )
    print(f"Sent {sent_count} messages")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic's messages into the raw table, quarantining invalid ones."""
    job = Ingest(
        Warehouse(spark, args.warehouse), _get_consumer_group(spark, args).name
    )
    _await_termination(job.start(job.unread(_topic(args)), _get_trigger_interval(args)))
    stored_count, skipped_count = job.counts()
    print(f"Stored {stored_count} messages and skipped {skipped_count} so far")


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets in a single batch."""
    topic = _seekable_topic(args)
    group = _get_consumer_group(spark, args)
    unread_messages = topic.read(spark, group.state().positions)
    return recovery.resume_from_offsets(
        group.landing, unread_messages, group=group.name
    )


def _lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the consumer lag for each topic partition."""
    group = ReaderGroup(Warehouse(spark, args.warehouse).landing(), args.group)
    return group.lag(_seekable_topic(args).read(spark)).orderBy("partition_id")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and load date-partitioned JSON Lines files."""
    return backfill.load_event_files(
        Warehouse(spark, args.warehouse).landing(), args.files
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the entire topic and insert only payloads missing from the raw table."""
    landing = Warehouse(spark, args.warehouse).landing()
    merged = recovery.merge_replay(landing, _topic(args).read(spark))
    print(f"Inserted {merged.filter('inserted').count()} payloads")


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages and store those that pass validation."""
    recovered = recovery.redrive_quarantine(Warehouse(spark, args.warehouse).landing())
    print(f"Recovered {recovered.count()} messages")


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the raw table's small files within each date partition."""
    landing = Warehouse(spark, args.warehouse).landing()
    return compaction.compact_raw_events(landing, until=args.before)


def _erase(spark: SparkSession, args: Namespace) -> int:
    """Erase users from stored events; exit with 1 if superseded folders may still contain them."""
    warehouse = Warehouse(spark, args.warehouse)
    superseded_folders = []
    users = spark.read.parquet(args.users)
    for table in (
        warehouse.landing(),
        warehouse.staged_events(),
        warehouse.event_history(),
    ):
        if table.snapshot().version:
            print(table.path)
            erasure.erase_users(table, users).show(args.rows, truncate=False)
            superseded_folders += table.superseded()
    if superseded_folders:
        print(
            "To finish, remove these once all readers have caught up:",
            *superseded_folders,
            sep="\n",
        )
    return CHECKS_FAILED if superseded_folders else 0


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append newly ingested events to the staging table."""
    if args.until and not args.raw:
        raise UsageError("--until applies only to a --raw table")
    warehouse = Warehouse(spark, args.warehouse)
    raw_table = _get_raw_table(spark, args, args.until)
    written_snapshot = incremental.get_written_snapshot(
        incremental.stage_new_events(warehouse, raw_table)
    )
    return incremental.describe_staging(written_snapshot).drop("events")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently upsert a batch of typed events into user journeys and daily sales."""
    warehouse = Warehouse(spark, args.warehouse)
    events = _events(spark, args)
    incremental.upsert_user_journeys(warehouse, events)
    sales = incremental.upsert_daily_sku_sales(warehouse, events, args.increment)
    return (
        incremental.describe_sales(incremental.get_written_snapshot(sales))
        .groupBy("change")
        .count()
    )


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the staging view and rebuild the funnel table."""
    return models.build_models(
        Warehouse(spark, args.warehouse), _get_raw_table(spark, args)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query staging.raw_events, staging.stg_events and marts.fct_conversion_funnel by name."""
    models.attach_models(Warehouse(spark, args.warehouse), _get_raw_table(spark, args))
    return spark.sql(args.statement)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the built models; exit with 1 if any fail."""
    return _get_exit_code(
        models.check_models(
            Warehouse(spark, args.warehouse), _get_raw_table(spark, args)
        )
    )


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run the ingest, build and check steps; exit with 1 if a check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    run_funnel_pipeline(warehouse, _topic(args)).show(truncate=False)
    return _get_exit_code(warehouse.table(models.REPORT_TABLE).read())


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh and print the dashboard's tiles and its five panels."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = dashboard.refresh_dashboard(
        warehouse, _get_raw_table(spark, args), args.as_of
    )
    for name in (dashboard.TILES, *dashboard.PANELS):
        print(name)
        dashboard.read_panel(snapshot, name).show(args.rows, truncate=False)


def _storefront(spark: SparkSession, args: Namespace) -> None:
    """Publish typed events, ingest them, refresh the dashboard and print its tiles."""
    events = stream_parquet(spark, args.events, SENT_EVENTS_SCHEMA)
    pipeline = StreamingPipeline(
        Warehouse(spark, args.warehouse), events, _writable_topic(args)
    )

    def refresh_and_show() -> None:
        print(pipeline.summary())
        dashboard.read_panel(pipeline.refresh(args.as_of), dashboard.TILES).show(
            truncate=False
        )

    pipeline.catch_up()
    refresh_and_show()
    if args.follow:
        with _handle_stop_signals() as stop_event, pipeline.following(
            _get_trigger_interval(args)
        ) as queries:
            # awaitTermination raises if a streaming query has failed.
            while not (
                stop_event.wait(args.every)
                or any(q.awaitTermination(0.01) for q in queries)
            ):
                refresh_and_show()


def _live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a live table once, or continuously with --follow."""
    table = LIVE_TABLES[args.result](Warehouse(spark, args.warehouse))
    if table.reads == "messages":
        if not args.topic:
            raise UsageError(f"{args.result} needs a --topic")
        stream = _topic(args).stream(spark)
    else:
        raw_stream = _get_raw_table(spark, args).raw_stream()
        stream = parse_raw_events(raw_stream) if table.reads == "events" else raw_stream
    with table.running(stream, _get_trigger_interval(args)) as query:
        _await_termination(query)
    return table.read()


def _learn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on typed events and save it with its metrics and predictions."""
    warehouse = Warehouse(spark, args.warehouse)
    cutoff = args.cutoff or datetime.now(UTC).replace(minute=0, second=0, microsecond=0)
    predictions = _MODEL_TRAINERS[args.model](warehouse, _events(spark, args), cutoff)
    return warehouse.table(f"{args.model}_predictions").replace(predictions)


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a stored table or a live table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table == incremental.JOURNEYS_TABLE:
        return incremental.read_user_journeys(warehouse)
    live_table_factory = LIVE_TABLES.get(args.table)
    return (
        live_table_factory(warehouse)
        if live_table_factory
        else warehouse.table(args.table)
    ).read()


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses, for a retention policy to remove."""
    for folder in Warehouse(spark, args.warehouse).table(args.table).superseded():
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query over a folder of input tables."""
    result = discover_queries()[args.query](spark, args.data)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


# Each command returns a DataFrame to print, an exit code, or None.
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | int | None], Sequence[str]
] = {
    _publish: ("--events", *_TOPIC_ARGS, "--checkpoint", *_FOLLOW_ARGS),
    _ingest: ("--warehouse", *_TOPIC_ARGS, "--commits", "--group", *_FOLLOW_ARGS),
    _resume: ("--warehouse", *_TOPIC_ARGS, "--commits", "--group", "--rows"),
    _lag: ("--warehouse", *_TOPIC_ARGS, "--group", "--rows"),
    _backfill: ("--warehouse", "--files", "--rows"),
    _replay: ("--warehouse", *_TOPIC_ARGS),
    _redrive: ("--warehouse",),
    _compact: ("--warehouse", "--before", "--rows"),
    _erase: ("--warehouse", "--users", "--rows"),
    _stage: ("--warehouse", "--raw", "--until", "--rows"),
    _merge: ("--warehouse", "--events", "--increment", "--rows"),
    _build: ("--warehouse", "--raw", "--rows"),
    _sql: ("statement", "--warehouse", "--raw", "--rows"),
    _check: ("--warehouse", "--raw"),
    _run: ("--warehouse", *_TOPIC_ARGS),
    _dashboard: ("--warehouse", "--raw", "--as-of", "--rows"),
    _storefront: ("--warehouse", "--events", *_TOPIC_ARGS, "--as-of", *_FOLLOW_ARGS),
    _live: (
        "result",
        "--warehouse",
        "--raw",
        "--topic-option",
        *_FOLLOW_ARGS,
        "--rows",
    ),
    _learn: ("model", "--warehouse", "--events", "--cutoff", "--rows"),
    _show: ("table", "--warehouse", "--rows"),
    _superseded: ("table", "--warehouse"),
    _query: ("query", "--data", "--output", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    try:
        result = args.run(build_session(dict(args.conf)), args)
    except _EXPECTED_ERRORS as error:
        print(f"cartwake {args.command}: {error}", file=sys.stderr)
        return CANNOT_RUN
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
        return 0
    return result or 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartwake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in (*arg_names, "--conf"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.choices["live"].add_argument(
        "--topic", help="for a result that reads the topic"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _topic(args: Namespace) -> Topic:
    return open_topic(args.topic, dict(args.topic_option))


def _writable_topic(args: Namespace) -> WritableTopic:
    if isinstance(_topic(args), TopicArchive):
        raise UsageError("A Parquet archive of a topic is read-only")
    return _topic(args)


def _seekable_topic(args: Namespace) -> Topic:
    if isinstance(_topic(args), LineFolder):
        raise UsageError("Lines in a folder have no offsets")
    return _topic(args)


def _get_consumer_group(spark: SparkSession, args: Namespace) -> ReaderGroup:
    group = ReaderGroup(Warehouse(spark, args.warehouse).landing(), args.group)
    if args.commits:
        group.adopt(spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(args.commits))
    return group


def _get_raw_table(
    spark: SparkSession, args: Namespace, settled_until: datetime | None = None
) -> RawTable:
    if args.raw:
        return ParquetRawTable(spark, args.raw, settled_until)
    return Warehouse(spark, args.warehouse).landing()


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_valid_events(
        spark.read.schema(STAGED_EVENTS_SCHEMA).parquet(args.events)
    )


def _get_trigger_interval(args: Namespace) -> TriggerInterval:
    return timedelta(seconds=args.every) if args.follow else None


def _get_exit_code(report: DataFrame) -> int:
    report.orderBy("table_name", "column_name", "check_name").show(truncate=False)
    return 0 if report.filter("NOT passed").isEmpty() else CHECKS_FAILED


def _await_termination(query: StreamingQuery) -> int:
    """Block until the query terminates or is stopped by a signal; return its input row count."""
    rows_by_batch, terminated = {}, False
    with _handle_stop_signals() as stop_event:
        while not terminated:
            if stop_event.is_set():
                query.stop()
            terminated = query.awaitTermination(1)
            batches = (batch for batch in query.recentProgress if batch.numInputRows)
            rows_by_batch |= {batch.batchId: batch.numInputRows for batch in batches}
    return sum(rows_by_batch.values())


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, restoring the previous handlers on exit."""
    stop_event = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in stop_signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
