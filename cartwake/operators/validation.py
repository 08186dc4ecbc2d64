"""Decode messages, validate them as events and classify the rejected ones."""

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    expr,
    inline,
    json_object_keys,
    lit,
    size,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from cartwake.functions.members import members_to_json, parse_json_members
from cartwake.functions.payloads import parse_event_sql, parse_price_sql
from cartwake.schema import EVENT_FIELDS, EVENT_TYPES

# Reject reasons, in the order the validation rules are evaluated.
MALFORMED_JSON = "malformed_json"
MISSING_FIELDS = "missing_fields"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
INVALID_PRICE = "invalid_price"
NON_POSITIVE_PRICE = "non_positive_price"


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string")).alias("payload_text")


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add ``payload_text`` and an ``event`` struct of string fields.

    ``event`` is null if the payload is not a JSON object.
    """
    with_text = messages.withColumn("payload_text", payload_text())
    return with_text.withColumn("event", expr(parse_event_sql("payload_text", fields)))


def validate_events(
    messages: DataFrame,
    required: Sequence[str] = EVENT_FIELDS,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Decode messages and add ``price``, ``missing_fields`` and ``reject_reason`` (null if valid).

    A key with a null value counts as present. Null ids and unparseable timestamps are accepted and
    reported later by the data quality checks. Supports batch and streaming, without a shuffle.
    """
    decoded = decode_messages(messages, sorted({*required, "event_type", "price"}))
    event = col("event")

    # Only list the JSON keys when a field is null, to distinguish missing keys from explicit nulls.
    has_null = reduce(or_, (event[name].isNull() for name in required), lit(False))
    absent_keys = array_except(lit(sorted(required)), json_object_keys("payload_text"))
    missing_fields = coalesce(when(event.isNotNull() & has_null, absent_keys), array())

    price = expr(parse_price_sql("event.price"))
    reason = (
        when(event.isNull(), MALFORMED_JSON)
        .when(size("missing_fields") > 0, MISSING_FIELDS)
        .when(
            ~event["event_type"].isin(*event_types).eqNullSafe(True), UNKNOWN_EVENT_TYPE
        )
        .when(col("price").isNull(), INVALID_PRICE)
        .when(col("price") <= 0, NON_POSITIVE_PRICE)
    )
    enriched = decoded.withColumns({"missing_fields": missing_fields, "price": price})
    return enriched.withColumn("reject_reason", reason)


def rejected_events(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.filter(col("reject_reason").isNotNull())


def ingest_summary(validated: DataFrame) -> DataFrame:
    """Count ``messages`` per ``outcome``, which is either "stored" or the reject reason."""
    outcome = coalesce("reject_reason", lit("stored")).alias("outcome")
    return validated.groupBy(outcome).agg(count("*").alias("messages"))


def is_repairable(reason_col: str) -> Column:
    """Return whether the reject reason in ``reason_col`` is one that a repair could fix."""
    return col(reason_col).isin(MISSING_FIELDS, UNKNOWN_EVENT_TYPE)


def repaired_payload() -> Column:
    """Fix two known producer errors in a rejected message's payload, preserving other keys.

    Some producers send ``product_id`` instead of ``sku``; some pad or capitalize the event type.
    """
    text = col("payload").cast("string")
    is_sku_missing = array_contains("missing_fields", "sku")

    def repair_member(member: Column) -> Column:
        name, value = member["name"], member["value"]
        is_sku = is_sku_missing & (name == "product_id")
        is_event_type = (name == "event_type") & (member["json_type"] == "string")
        normalized = translate(
            trim(value), string.ascii_uppercase, string.ascii_lowercase
        )
        renamed = member.withField("name", when(is_sku, "sku").otherwise(name))
        return renamed.withField(
            "value", when(is_event_type, normalized).otherwise(value)
        )

    repaired = members_to_json(transform(parse_json_members(text), repair_member)).cast(
        "binary"
    )
    return when(is_repairable("reject_reason"), repaired).otherwise(col("payload"))


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift: counts and first/last seen times per top-level key and JSON type."""
    objects = decode_messages(messages, ["event_type"]).filter(col("event").isNotNull())
    members = objects.select(
        "appended_at", inline(parse_json_members(col("payload_text")))
    )
    return (
        members.groupBy(col("name").alias("field_name"), "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("required", col("field_name").isin(*EVENT_FIELDS))
    )
