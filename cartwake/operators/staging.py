"""Parse raw JSON rows into typed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cartwake.functions.payloads import (
    parse_event_sql,
    parse_price_sql,
    parse_timestamp_sql,
)
from cartwake.schema import EVENT_FIELDS, EVENT_TYPES, PRICE_LIMIT

# Maps each typed column to its source payload key and the SQL expression that parses it.
_COLUMNS = {
    "user_id": ("user_id", "event.user_id"),
    "session_id": ("session_id", "event.session_id"),
    "event_type": ("event_type", "event.event_type"),
    "sku": ("sku", "event.sku"),
    "price": ("price", parse_price_sql("event.price")),
    "event_at": ("timestamp", parse_timestamp_sql("event.timestamp")),
}
EVENT_COLUMNS = tuple(_COLUMNS)

# No upper bound is needed: a price parsed from JSON is either below PRICE_LIMIT or null.
_STAGING_FILTER = f"event_type IN {EVENT_TYPES} AND price > 0"


def parse_raw_events(
    raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse every raw row into typed ``columns`` plus ``ingested_at``; malformed values are null.

    Selecting fewer columns reduces the parsing cost.
    """
    event_sql = parse_event_sql("event_json", [_COLUMNS[name][0] for name in columns])
    decoded = raw.selectExpr(f"{event_sql} AS event", "ingested_at")
    return decoded.selectExpr(*_projections(columns), "ingested_at")


def stage_events(raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Parse raw rows for downstream models, keeping events with a known type and positive price."""
    required_cols = [
        name for name in EVENT_COLUMNS if name in {*columns, "event_type", "price"}
    ]
    return (
        parse_raw_events(raw, required_cols)
        .filter(_STAGING_FILTER)
        .select(*columns, "ingested_at")
    )


def staging_view_sql(raw_table: str) -> str:
    """Return the SQL for a view equivalent to ``stage_events`` over a catalog table."""
    event_sql = parse_event_sql("event_json", EVENT_FIELDS)
    return f"""
        WITH decoded AS (SELECT {event_sql} AS event, ingested_at FROM {raw_table}),
        typed AS (SELECT {", ".join(_projections(EVENT_COLUMNS))}, ingested_at FROM decoded)
        SELECT * FROM typed WHERE {_STAGING_FILTER}
    """


def is_valid_event() -> Column:
    """Return a predicate for typed events that pass the staging filter and the price limit."""
    return expr(_STAGING_FILTER) & (col("price") < PRICE_LIMIT)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep typed events that pass the staging filter and the price limit."""
    return events.filter(is_valid_event())


def is_type(*event_types: str) -> Column:
    """Return a predicate that matches any of the given event types."""
    return col("event_type").isin(*event_types)


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return events.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def prefilter_by_event_type(raw: DataFrame, event_type: str) -> DataFrame:
    """Keep raw rows whose JSON may contain ``event_type``, to avoid parsing the rest."""
    payload = col("event_json")
    return raw.filter(payload.contains(event_type) | payload.contains("\\u"))


def _projections(columns: Sequence[str]) -> list[str]:
    return [f"{_COLUMNS[name][1]} AS {name}" for name in columns]
