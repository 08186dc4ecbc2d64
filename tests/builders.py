"""Builders for small synthetic test inputs. Timestamps are timezone-naive and represent UTC."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.schema import (
    INPUT_TABLE_SCHEMAS,
    RAW_EVENTS_SCHEMA,
    STAGED_EVENTS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
    VIEW,
)
from cartwake.sources.tables import table_path

ABSENT = object()


def at(text: str) -> datetime:
    """Parse an ISO datetime, defaulting to 1 May 2025 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-05-01 {text}")


class Event(NamedTuple):
    """A typed event matching the staging schema."""

    user_id: str | None = "u1"
    session_id: str | None = "s1"
    event_type: str | None = VIEW
    sku: str | None = "SKU-1"
    price: float | None = 10.0
    event_at: datetime | None = at("10:00")
    ingested_at: datetime = at("10:01")


def payload(**overrides: object) -> str:
    """Build a JSON payload from valid defaults and ``overrides``, omitting ``ABSENT`` fields."""
    fields = {
        "event_type": VIEW,
        "user_id": "u1",
        "session_id": "s1",
        "sku": "SKU-1",
        "price": 10.0,
        "timestamp": "2025-05-01T10:00:00+00:00",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_dataframe(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def events(rows: Iterable[Event]) -> DataFrame:
    return make_dataframe(STAGED_EVENTS_SCHEMA, rows)


def raw_rows(payloads: Iterable[str], ingested_at: datetime = at("10:01")) -> DataFrame:
    return make_dataframe(RAW_EVENTS_SCHEMA, [(text, ingested_at) for text in payloads])


def message_rows(
    payloads: Iterable[str | bytes | None], partition: int = 0, first: int = 0
):
    """Build topic message rows for one partition, with consecutive offsets from ``first``."""
    encoded = (text.encode() if isinstance(text, str) else text for text in payloads)
    return [
        (partition, offset, data, at("10:01"))
        for offset, data in enumerate(encoded, first)
    ]


def messages(payloads: Iterable[str | bytes | None]) -> DataFrame:
    return make_dataframe(TOPIC_MESSAGES_SCHEMA, message_rows(payloads))


def append_input_file(
    data_dir: str | Path, table_name: str, rows: Iterable[Sequence]
) -> str:
    """Append rows to an input table as a new Parquet file and return the table's path."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_unfinished"
    pyarrow.parquet.write_table(
        arrow_table(INPUT_TABLE_SCHEMAS[table_name], rows), temp_path
    )
    temp_path.rename(part_path)
    return str(table_dir)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables, leaving any not given in ``tables`` empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)
