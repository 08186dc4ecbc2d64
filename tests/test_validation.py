"""Tests for message validation and reject reasons. The invalid payloads are synthetic."""

import json
from random import Random

from pyspark.sql.functions import col

from cartwake.functions.members import members_to_json, parse_json_members
from cartwake.operators import validation
from cartwake.operators.validation import (
    INVALID_PRICE,
    MALFORMED_JSON,
    MISSING_FIELDS,
    NON_POSITIVE_PRICE,
    UNKNOWN_EVENT_TYPE,
)
from tests.builders import ABSENT, make_dataframe, messages, payload
from tests.comparison import assert_rows_equal, collect_rows


def payload_with_price(literal):
    return payload().replace("10.0", literal)


CASES = {
    None: [
        payload(),
        payload(coupon="X", cart={"sku": None, "price": -1}),
        payload(user_id=None, session_id=None, sku=None, timestamp=None),
        payload(timestamp="soon", user_id=7),
        payload(price="12.5"),
        payload(price=999999999999999),
        payload(sku='}"{', note="x" * 100_000),
        payload(_broken="an ordinary key"),
        payload_with_price("1.5E+2"),
        payload_with_price('-1, "price": 2'),
        f" \n{payload()}\r\n\t ",
        payload().replace("sku", "\\u0073ku"),
    ],
    MALFORMED_JSON: [
        None,
        "",
        " ",
        "null",
        "12",
        "[1, 2]",
        "[]",
        f"[{payload()}]",
        json.dumps(payload()),
        payload()[:-1],
        payload()[:-1] + ",}",
        payload() + payload(),
        payload() + " x",
        payload() + "}",
        payload(cart={}) + "é ",
        "\ufeff" + payload(),
        payload().replace('"', "'"),
        payload().replace("u1", "u\n1"),
        payload().encode().replace(b"u1", b"\xff"),
        payload().encode("utf-16-le"),
        payload_with_price("NaN"),
        payload_with_price("010"),
    ],
    MISSING_FIELDS: [
        "{}",
        '{"event_type": "refund"}',
        payload(sku=ABSENT, SKU=1, cart={"sku": 1}),
    ],
    UNKNOWN_EVENT_TYPE: [
        payload(event_type="PAGE_VIEW"),
        payload(event_type="page_view "),
        payload(event_type=None),
        payload(event_type=["page_view"]),
        payload(event_type="refund", price=-1),
    ],
    INVALID_PRICE: [
        payload(price=price)
        for price in (
            None,
            True,
            "",
            "abc",
            "NaN",
            "inf",
            "1d",
            "0x1p3",
            "1_0",
            [1],
            1e15,
            -1e15,
        )
    ]
    + [payload_with_price("1e999")],
    NON_POSITIVE_PRICE: [
        payload(price=0),
        payload(price="-4.5"),
        payload_with_price('2, "price": -0.0'),
    ],
}


def test_reject_reason_is_first_failed_rule():
    cases = [(text, reason) for reason, payloads in CASES.items() for text in payloads]
    validated_df = validation.validate_events(messages(text for text, _ in cases))
    reason_by_offset = dict(
        collect_rows(validated_df.select("message_offset", "reject_reason"))
    )
    assert [
        (text, reason_by_offset[offset]) for offset, (text, _) in enumerate(cases)
    ] == cases
    expected_counts = [
        (reason or "stored", len(payloads)) for reason, payloads in CASES.items()
    ]
    assert_rows_equal(validation.ingest_summary(validated_df), expected_counts)


def test_missing_fields_are_ordered_and_exclude_explicit_nulls():
    payloads = [
        payload(user_id=ABSENT, price=ABSENT, sku=None),
        payload(price=None),
        "{",
        payload(),
    ]
    rejected_df = validation.rejected_events(
        validation.validate_events(messages(payloads))
    )
    missing_fields_df = rejected_df.select("message_offset", "missing_fields")
    assert_rows_equal(missing_fields_df, [(0, ["price", "user_id"]), (1, []), (2, [])])


def test_required_fields_and_event_types_are_configurable():
    payloads = [
        payload(event_type="refund", shop=1, sku=ABSENT),
        payload(),
        payload(shop=1),
    ]
    validated_df = validation.validate_events(messages(payloads), ["shop"], ["refund"])
    reasons_df = validated_df.select("message_offset", "reject_reason")
    assert_rows_equal(
        reasons_df, [(0, None), (1, MISSING_FIELDS), (2, UNKNOWN_EVENT_TYPE)]
    )


def test_malformed_detection_matches_strict_parser_on_fuzzed_payloads():
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, payloads = Random(0), []
    for _ in range(3000):
        text = payload(cart={"items": [1, "a}", None]}, note="é\\")
        for _ in range(rng.randint(1, 2)):
            position = rng.choice(
                (rng.randrange(len(text)), len(text) - rng.randrange(3))
            )
            replacement = rng.choice(("", *'{}[]",:\\ \t\n0-e.é/'))
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        payloads.append(text)

    malformed_df = validation.validate_events(messages(payloads)).filter(
        col("event").isNull()
    )
    assert_rows_equal(
        malformed_df.select("payload_text"),
        [[p] for p in payloads if not is_json_object(p)],
    )


def test_json_members_round_trip():
    payloads = [
        "{}",
        '{"a": 1, "": "", "a": "1", "s": "s", "null": "null", "n": null}',
        json.dumps(
            {
                'q"\\': '"s\n\\',
                "nested": {"s": ["s", {"": 1.5}]},
                "yes": True,
                "é": "🛒",
            }
        ),
    ]
    round_trip_col = members_to_json(parse_json_members(col("text")))
    for original, serialized in collect_rows(
        make_dataframe("text STRING", zip(payloads)).select("text", round_trip_col)
    ):
        assert json.loads(serialized) == json.loads(original)
