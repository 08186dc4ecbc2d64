"""Parse and serialize JSON event payloads.

The parsers build SQL expressions so that DataFrames and the catalog's staging view share one
definition. They return null for malformed input instead of raising.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros, when

from cartwake.functions.times import SECOND, to_micros
from cartwake.schema import PRICE_LIMIT

# Spark's JSON reader enables these two non-standard extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Casts alone are too permissive: they accept "NaN" and "1d" as numbers and "10:00" as a time today.
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_COMMON_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:{_UTC_OFFSET_PATTERN})\z"
)
# Captures year, month, day, hour, minute, second, fraction and zone, with or without separators.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?"
    rf"({_UTC_OFFSET_PATTERN})?\z"
)

# Captures the text before the next unquoted number with a fraction or exponent, then that number.
_UNQUOTED_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?[\d.eE+-]++)'
)
# These fields are compared as strings, so they must not lose precision by conversion to double.
_ID_FIELDS = ("user_id", "session_id", "sku")

# ISO 8601 as producers write it: six fractional digits, omitted for whole seconds.
_TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"


def parse_event_sql(
    text: str, fields: Sequence[str], exact: Sequence[str] = _ID_FIELDS
) -> str:
    """Build SQL that parses the given top-level JSON fields into a struct of strings.

    The struct is null unless ``text`` is a single JSON object. Duplicate keys keep their last
    value. In ``exact`` fields, whole numbers are normalized to plain digits and other numbers are
    preserved verbatim. A single-row generator blocks predicate pushdown, which would otherwise
    reparse the JSON for every field reference in a filter.
    """
    parsed = _from_json_sql(_reject_trailing_content_sql(text), fields)
    cases = ["WHEN parsed._broken IS NOT NULL THEN NULL"]
    if exact := [name for name in fields if name in exact]:
        # ``from_json`` reads unquoted decimals as doubles. Reparse only the few candidate rows.
        values = (f"parsed.`{name}`" for name in exact)
        double_checks = (
            f"contains({v}, '.') AND try_cast({v} AS DOUBLE) IS NOT NULL"
            for v in values
        )
        cases.append(
            f"WHEN {' OR '.join(double_checks)} THEN {_preserve_number_precision_sql(text, fields, exact)}"
        )
    event = f"CASE {' '.join(cases)} ELSE parsed END"
    return f"explode_outer(transform(array({parsed}), parsed -> {event}))"


def _from_json_sql(text: str, fields: Sequence[str]) -> str:
    schema = ", ".join(f"`{name}` STRING" for name in (*fields, "_broken"))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_broken"}
    option_pairs = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{schema}', map({option_pairs}))"


def _preserve_number_precision_sql(
    text: str, fields: Sequence[str], exact: Sequence[str]
) -> str:
    """Build SQL that restores precision in ``parsed`` by reparsing decimals as marked strings."""
    quoted_json = (
        f"""regexp_replace({text}, r'{_UNQUOTED_DECIMAL_PATTERN}', '$1"#$2"')"""
    )
    parsed_fields, reparsed_fields = (
        ", ".join(f"{alias}.`{name}`" for name in exact)
        for alias in ("parsed", "again")
    )
    number_text = "substr(marked, 2)"
    as_integer, as_decimal = (
        f"try_cast({number_text} AS DECIMAL(38, {scale}))" for scale in (0, 18)
    )
    exact_values = f"""zip_with(array({parsed_fields}), array({reparsed_fields}), (plain, marked) -> CASE
        WHEN marked = plain OR NOT startswith(marked, '#') THEN plain
        WHEN {as_decimal} % 1 = 0 AND double({as_integer}) = double({number_text}) THEN string({as_integer})
        ELSE {number_text}
    END)"""
    exact_values = f"transform(array({_from_json_sql(quoted_json, exact)}), again -> {exact_values})"
    values = {name: f"parsed.`{name}`" for name in (*fields, "_broken")}
    values |= {name: f"mended[{index}]" for index, name in enumerate(exact)}
    struct_args = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return f"transform({exact_values}, mended -> named_struct({struct_args}))[0]"


def _reject_trailing_content_sql(text: str) -> str:
    """Build SQL that returns ``text``, or null if content follows its first JSON object.

    ``from_json`` silently ignores trailing content, which is present exactly when the object is
    still complete without the last character. The check requires a second parse, but only for the
    few payloads with a closing brace before their last character.
    """
    without_last_byte = (
        f"substring(CAST({text} AS BINARY), 1, octet_length({text}) - 1)"
    )
    trimmed = rf"trim(TRAILING ' \t\r\n' FROM {text})"
    return f"""CASE
        WHEN NOT contains({without_last_byte}, CAST('}}' AS BINARY)) THEN {text}
        WHEN json_object_keys(left({trimmed}, length({trimmed}) - 1)) IS NULL THEN {text}
    END"""


def parse_price_sql(text: str) -> str:
    """Build SQL that parses a price as a double, or returns null if malformed or out of range."""
    price = f"try_cast({text} AS DOUBLE)"
    is_valid = f"{text} RLIKE r'{_NUMBER_PATTERN}' AND abs({price}) < {PRICE_LIMIT:e}"
    return f"CASE WHEN {is_valid} THEN {price} END"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, assuming UTC if it has no offset."""
    normalized = f"regexp_replace({text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$70$8')"
    zero_filled = f"regexp_replace({normalized}, ':(?=[:.])', ':00')"
    with_zone = rf"regexp_replace({zero_filled}, r'\.\d++\z', '$0Z')"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN {text}
        WHEN concat({text}, 'Z') RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {with_zone}
    END AS TIMESTAMP)"""


def event_json() -> Column:
    """Serialize the current row's typed event as a JSON object, including null fields."""
    price = col("price")
    event = struct(
        "event_type",
        "user_id",
        "session_id",
        "sku",
        when(F.abs(price) < float("inf"), price).alias("price"),
        col("event_at").alias("timestamp"),
    )
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return when(
        unix_micros("event_at") % to_micros(SECOND) == 0,
        to_json(event, {**options, "timestampFormat": _TIMESTAMP_FORMAT_SECONDS}),
    ).otherwise(
        to_json(event, {**options, "timestampFormat": _TIMESTAMP_FORMAT_MICROS})
    )


def digest(payload: Column | str) -> Column:
    """Return a payload's 32-byte SHA-256 hash, used instead of the full text in comparisons."""
    return unhex(sha2(payload, 256))
