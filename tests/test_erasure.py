"""Test user data erasure with synthetic reviews and payloads."""

from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest

from cartwake.jobs.compaction import compact_raw_events
from cartwake.jobs.erasure import erase_users, get_confirmed_bots
from cartwake.jobs.recovery import import_raw_events
from cartwake.schema import USER_REVIEWS_SCHEMA
from tests.builders import at, make_dataframe, payload, raw_rows
from tests.comparison import assert_rows_equal

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)
ERASED_PAYLOADS = [
    payload(user_id="bot"),
    payload(user_id="bot").replace("bot", "\\u0062ot"),
]
RETAINED_PAYLOADS = [payload(user_id=user) for user in ("Bot", "bot ", None, None)] + [
    "{"
]


@pytest.fixture
def users():
    return make_dataframe("user_id STRING", [("bot",), ("bot",), (None,), ("nobody",)])


@pytest.fixture
def landing(warehouse):
    table = warehouse.landing()
    second_day_df = raw_rows([payload()], at("2025-05-02 10:00"))
    import_raw_events(
        table, raw_rows(ERASED_PAYLOADS + RETAINED_PAYLOADS).union(second_day_df), "old"
    )
    return table


def dump_parquet_files(warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    return str([pyarrow.parquet.ParquetFile(file).read().to_pylist() for file in files])


def test_confirmed_bots_use_latest_conclusive_review():
    reviews = [
        (1, "cleared", "automated", at("10:00")),
        (2, "cleared", "human", at("10:00")),
        (4, "listed", "human", at("09:00")),
        (3, "listed", "automated", at("10:00")),
        (5, "listed", "unsure", at("11:00")),
        (6, "shouted", "AUTOMATED", at("10:00")),
        (7, None, "automated", at("10:00")),
    ]
    assert_rows_equal(
        get_confirmed_bots(make_dataframe(USER_REVIEWS_SCHEMA, reviews)), [("listed",)]
    )


def test_files_from_another_run_are_reported_as_superseded_not_deleted(
    warehouse, landing, users
):
    erase_users(warehouse.landing(), users)
    assert landing.raw_events().count() == len(
        RETAINED_PAYLOADS
    ) + 1 and '"bot"' in dump_parquet_files(warehouse)
    assert [path.rpartition("/")[2] for path in landing.superseded()] == [
        f"ingest_date={MAY_1}"
    ]
