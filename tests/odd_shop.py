"""Generate a small synthetic e-commerce dataset that covers edge cases.

Timestamps fall on a coarse grid, or one microsecond off it, so ties and boundary values are common.
Keys are skewed: one user, one session and one SKU each account for a third of the events.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from cartwake.functions.times import DAY, HOUR, MINUTE, SECOND
from cartwake.schema import ADD_TO_CART, ORDER, VIEW
from tests.builders import ABSENT, Event, at, payload

MICROSECOND = timedelta(microseconds=1)

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    None,
    "",
    " a",
    "A",
    "\u00e9",
    "e\u0301",
    'a"}\n\\',
    "\uff21",
    "\U0001f6d2",
)
PRICES = (9.99, 10.0, 25.0, 1.005, 0.125, 499.995, 500.0)
EDGE_CASE_PRICES = (
    None,
    0.0,
    -4.5,
    math.nan,
    math.inf,
    1e15,
    987654321098.765,
    0.0000005,
)
EDGE_CASE_TIMESTAMPS = (
    None,
    at("1969-12-31 23:59:59"),
    at("1970-01-01 00:00"),
    at("2026-01-01 00:00"),
)
DELAYS = (
    -MINUTE,
    SECOND,
    SECOND,
    SECOND,
    15 * MINUTE + SECOND,
    HOUR,
    3 * HOUR,
    2 * DAY,
)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    recent_events = _events(rng, 500, at("2025-05-03 17:00"), days=5)
    messages = [
        (
            rng.choice((0, 0, 1, 7)),
            2 * i,
            _generate_message(rng, event),
            event.ingested_at,
        )
        for i, event in enumerate(recent_events[200:])
    ]
    commits = [
        (group, partition, rng.randrange(700), at("10:00") + rng.randrange(2) * HOUR)
        for group, partitions in {
            "raw-writer": (0, 1, 9),
            "alerts": (0, 7),
            "": (9,),
        }.items()
        for partition in partitions * 4
    ]
    prices = [
        (
            f"SKU-{i}",
            rng.choice(PRICES),
            _generate_timestamp(rng, at("2025-04-08 22:00"), 20),
        )
        for i in (0, 0, 1, 2, 3, 99) * 4
    ]
    sent_events = [
        (e.event_type, e.user_id, e.session_id, e.sku, e.price, e.event_at)
        for e in recent_events
    ]
    raw_events = [
        (_generate_payload(rng, event), event.ingested_at)
        for event in recent_events[20:]
    ]
    return {
        "event_history": _events(rng, 1500, at("2025-04-08 22:00"), days=26),
        "raw_events": raw_events + raw_events[:30],
        "sent_events": sent_events[:300],
        "topic_messages": messages,
        "offset_commits": commits,
        "price_list": prices
        + [(sku, 7.0, valid_from) for sku, _, valid_from in prices[:3]]
        + prices[:3],
        "user_reviews": _generate_reviews(rng),
    }


def _generate_reviews(rng: Random) -> list[tuple]:
    users = (*EDGE_CASE_TEXTS, "1234", "no events", *(f"u{i}" for i in range(20)))
    verdicts = ("automated", "automated", "human", "unsure", "AUTOMATED", None)
    return [
        (review_id, user, rng.choice(verdicts), at("10:00") + rng.randrange(2) * MINUTE)
        for review_id, user in enumerate(users * 3)
    ]


def _generate_timestamp(rng: Random, start: datetime, days: int) -> datetime:
    jitter = rng.choice((-MICROSECOND, MICROSECOND, MINUTE, *[timedelta()] * 6))
    return start + rng.randrange(days) * DAY + rng.randrange(6) * 30 * MINUTE + jitter


def _events(rng: Random, count: int, start: datetime, days: int) -> list[Event]:
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def generate_skewed_key(prefix, cardinality):
        suffix = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        return maybe_edge_case(f"{prefix}{suffix}", EDGE_CASE_TEXTS)

    rows = [
        Event("hasty", f"h{n}", event_at=start + n // 2 * 12 * SECOND)
        for n in range(14)
    ]
    rows = [row._replace(ingested_at=start + HOUR) for row in rows]
    while len(rows) < count:
        base_event = Event(
            generate_skewed_key("u", 60),
            generate_skewed_key("s", 2000),
            VIEW,
            generate_skewed_key("SKU-", 8),
            rng.choice(PRICES),
        )
        event_time = _generate_timestamp(rng, start, days)
        for event_type in rng.choice(
            (
                [VIEW],
                [VIEW, ADD_TO_CART],
                [VIEW, ADD_TO_CART, ORDER],
                [ORDER, ADD_TO_CART, ADD_TO_CART],
            )
        ):
            event_time += rng.choice(
                (timedelta(), MINUTE, 30 * MINUTE, 30 * MINUTE + MICROSECOND)
            )
            event = base_event._replace(
                event_type=maybe_edge_case(
                    event_type, (None, "refund", " Page_View ", VIEW, ORDER)
                ),
                price=maybe_edge_case(base_event.price, EDGE_CASE_PRICES),
                event_at=maybe_edge_case(event_time, EDGE_CASE_TIMESTAMPS),
                ingested_at=event_time + rng.choice(DELAYS),
            )
            rows += [event] * maybe_edge_case(1, (2, 3))
    return rows


def _generate_payload(rng: Random, event: Event) -> str:
    """Serialize an event in a random producer format, sometimes deliberately malformed."""
    timestamp = event.event_at
    if timestamp:
        ist_timestamp = f"{(timestamp + 330 * MINUTE).isoformat()}+05:30"
        utc_timestamps = [
            f"{timestamp.isoformat()}{zone}" for zone in ("+00:00", "Z", "")
        ] * 4
        timestamp = rng.choice(
            (
                *utc_timestamps,
                ist_timestamp,
                "10:00",
                "2025-02-30T10:00:00Z",
                1746093600,
            )
        )
    price = event.price
    if price is not None and (not math.isfinite(price) or rng.random() < 0.1):
        price = str(price)
    fields = {**event._asdict(), "event_at": ABSENT, "ingested_at": ABSENT}
    fields |= {"price": price, "timestamp": timestamp}
    schema_variants = (
        {"sku": ABSENT, "product_id": event.sku},
        {"user_id": 1234},
        {"session_id": ABSENT, "price": ABSENT},
        {"cart": {"sku": "nested", "price": -1}, "tags": ["a", 1], "Price": True},
    )
    text = payload(**{**fields, **rng.choice((*schema_variants, *[{}] * 12))})
    json_variants = (
        json.dumps(json.loads(text), indent=1, sort_keys=True, ensure_ascii=False),
        '{"price": "first", ' + text[1:],
        text.replace("order_", "\\u006frder_"),
        text[:-9],
        text + text,
        text.replace('"', "'"),
        f"[{text}]",
    )
    return rng.choice((*json_variants, *[text] * 20))


def _generate_message(rng: Random, event: Event) -> bytes | None:
    data = _generate_payload(rng, event).encode()
    return rng.choice((None, b"", b"null", data.replace(b"SKU", b"\xff"), *[data] * 40))
