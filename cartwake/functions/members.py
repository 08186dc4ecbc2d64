"""Parse and serialize JSON objects with an unknown schema.

Parsing as a map of strings makes 1 and "1" indistinguishable, and Spark's variant type rejects
duplicate keys. Every string is therefore prefixed with a marker before parsing to preserve its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    concat,
    from_json,
    length,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from cartwake.functions.payloads import STRICT_JSON_OPTIONS

_MARKER = "s"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'


def parse_json_members(text: Column) -> Column:
    """Parse a valid JSON object's top-level members into an array of (name, json_type, value).

    ``value`` is the decoded text for strings and the JSON text for all other types. Duplicate keys
    keep only their last value.
    """
    marked_json = regexp_replace(text, f'"{_STRING_BODY_PATTERN}"', f'"{_MARKER}$1"')
    entries = map_entries(
        from_json(marked_json, "map<string,string>", STRICT_JSON_OPTIONS)
    )
    # Bind the entries to a lambda variable via a one-element array so they are parsed only once.
    return transform(transform(array(entries), _deduplicate_keys)[0], _parse_member)


def members_to_json(members: Column) -> Column:
    """Serialize members as a JSON object, preserving their order."""

    def serialize_member(member: Column) -> Column:
        value = when(
            member["json_type"] == "string", _quote_json_string(member["value"])
        )
        return concat(
            _quote_json_string(member["name"]),
            lit(":"),
            value.otherwise(member["value"]),
        )

    return concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _parse_member(entry: Column) -> Column:
    marked_value = entry["value"]
    json_type = (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    value = (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_MARKER), _strip_marker(marked_value))
        .otherwise(
            regexp_replace(marked_value, f'"{_MARKER}{_STRING_BODY_PATTERN}"', '"$1"')
        )
    )
    return struct(
        _strip_marker(entry["key"]).alias("name"),
        json_type.alias("json_type"),
        value.alias("value"),
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_MARKER) + 1))


def _quote_json_string(text: Column) -> Column:
    json_array = to_json(array(text))
    return substr(json_array, lit(2), length(json_array) - 2)
