"""Tests for parsing raw JSON into typed events."""

from cartwake.operators.dashboard import recent_events
from cartwake.operators.staging import (
    prefilter_by_event_type,
    stage_events,
    parse_raw_events,
)
from cartwake.schema import ORDER, VIEW
from tests.builders import ABSENT, Event, at, payload, raw_rows
from tests.comparison import assert_rows_equal, collect_rows

TIMESTAMP_CASES = {
    "2025-05-01T10:00:00+00:00": at("10:00"),
    "2025-05-01T10:00:00.123456Z": at("10:00:00.123456"),
    "2025-05-01T10:00:00.123456789Z": at("10:00:00.123456"),
    "2025-05-01T10:00:00.5": at("10:00:00.5"),
    "2025-05-01 10:00:00": at("10:00"),
    "2025-05-01T10:00": at("10:00"),
    "2025-05-01T10:00+02": at("08:00"),
    "2025-05-01T15:30:00+05:30": at("10:00"),
    "2025-04-30T23:00:00-0700": at("06:00"),
    "2025-03-09T02:30:00": at("2025-03-09 02:30"),
    "20250501T100000Z": at("10:00"),
    "20250501T1530+0530": at("10:00"),
    "2025-05-01T10:00:00,5Z": at("10:00:00.5"),
    "2025-05-01T10Z": at("10:00"),
    "20250501": None,
    "2025-02-30T10:00:00Z": None,
    "2025-05-01T25:00:00Z": None,
    "2025-05-01T10:00:00 Europe/Paris": None,
    "01/05/2025 10:00": None,
    "10:00": None,
    "2025": None,
    "1746093600": None,
    "now": None,
    "": None,
}


def test_parses_iso_8601_timestamps_to_utc():
    staged_df = stage_events(
        raw_rows(payload(sku=text, timestamp=text) for text in TIMESTAMP_CASES)
    )
    assert dict(collect_rows(staged_df.select("sku", "event_at"))) == TIMESTAMP_CASES


def test_preserves_raw_ids_and_duplicates():
    payloads = [
        payload(user_id=user) for user in (" É\n", "", None, ABSENT, 1234, 1234)
    ]
    expected = [Event(user) for user in (" É\n", "", None, None, "1234", "1234")]
    assert_rows_equal(stage_events(raw_rows(payloads)), expected)


def test_normalizes_integral_numeric_ids_and_preserves_other_ids():
    ids = {
        "12345678.0": "12345678",
        "1e3": "1000",
        "-9007199254740993.00": "-9007199254740993",
        "0.10": "0.10",
        "2.6749999999999998": "2.6749999999999998",
        '"1e3"': "1e3",
        '"#1.0"': "#1.0",
        '"12345678.0"': "12345678.0",
    }
    # Quotes and numbers in other fields must not interfere with detecting unquoted numbers.
    base_payload = payload(
        user_id=ABSENT, session_id='a": 1.50, \\', sku="7.0", tags=[-1, 2.5e-3]
    )
    staged_df = stage_events(
        raw_rows(f'{base_payload[:-1]}, "user_id": {literal}}}' for literal in ids)
    )
    assert_rows_equal(
        staged_df, [Event(user, 'a": 1.50, \\', sku="7.0") for user in ids.values()]
    )


def test_recent_events_rounds_unquoted_prices_from_exact_literals():
    prices = ("2.6749999999999998", "2.675", "1.005e0")
    raw_df = raw_rows(
        payload(price=0).replace('"price": 0', f'"price": {price}') for price in prices
    )
    assert_rows_equal(
        recent_events(raw_df).select("price"), [(2.67,), (2.68,), (1.01,)]
    )


def test_stages_only_known_event_types_with_positive_prices():
    truncated = payload()[:-1]
    bad_price_payloads = [payload(price=price) for price in (0, -1, "NaN", None, 1e15)]
    raw_df = raw_rows(
        [
            payload(price="1.005e1"),
            payload(event_type="refund"),
            *bad_price_payloads,
            truncated,
        ]
    )
    assert_rows_equal(stage_events(raw_df), [Event(price=10.05)])
    assert_rows_equal(stage_events(raw_df, ["sku"]), [("SKU-1", at("10:01"))])
    type_counts_df = parse_raw_events(raw_df).groupBy("event_type").count()
    assert_rows_equal(type_counts_df, [(VIEW, 6), ("refund", 1), (None, 1)])


def test_prefilter_keeps_event_types_with_unicode_escapes():
    order_payload = payload(event_type=ORDER)
    raw_df = raw_rows(
        [order_payload, order_payload.replace("_placed", "\\u005fplaced"), payload()]
    )
    assert_rows_equal(
        stage_events(prefilter_by_event_type(raw_df, ORDER)),
        [Event(event_type=ORDER)] * 2,
    )
