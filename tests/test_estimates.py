"""Compare approximate queries with exact counts on edge-case and high-cardinality data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from cartwake.functions.times import DAY, SECOND
from cartwake.queries import estimates
from cartwake.schema import EVENT_TYPES, VIEW
from tests import odd_shop
from tests.builders import Event, at, write_tables
from tests.comparison import collect_rows


def crowd():
    """Yield skewed events with enough distinct users to force the sketches into estimation mode."""
    rng = Random(0)
    for _ in range(120_000):
        ingested_at = at("2025-05-03 12:00") + rng.choice((0, 0, 0, 1, 2)) * DAY
        yield Event(
            user_id=rng.choice(("crawler", *[f"u{rng.randrange(200_000)}"] * 2)),
            session_id=f"s{int(rng.paretovariate(0.2))}",
            event_type=rng.choice((VIEW, VIEW, VIEW, *EVENT_TYPES)),
            sku=f"SKU-{int(rng.paretovariate(1))}",
            event_at=ingested_at - (rng.lognormvariate(0, 2) - 0.1) * SECOND,
            ingested_at=ingested_at,
        )


@pytest.fixture(scope="module", params=["odd", "crowd"])
def rows(request):
    return (
        odd_shop.tables()["event_history"] if request.param == "odd" else list(crowd())
    )


@pytest.fixture(scope="module")
def estimate(spark, tmp_path_factory, rows):
    data_dir = write_tables(tmp_path_factory.mktemp("estimates"), event_history=rows)
    return lambda query: collect_rows(query(spark, data_dir))


def filter_valid_rows(rows):
    return [
        row
        for row in rows
        if row.event_type in EVENT_TYPES and 0 < (row.price or 0) < 1e15
    ]


def views(rows):
    return [
        r
        for r in filter_valid_rows(rows)
        if r.event_type == VIEW and None not in (r.user_id, r.sku)
    ]


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        if row.event_at:
            groups[key_func(row)].append(row)
    return groups


def about(users):
    return pytest.approx(len(users), rel=0.05)


def test_daily_funnel(rows, estimate):
    def get_expected_counts(day_rows):
        users_per_step = (
            {row.user_id for row in day_rows if row.event_type == step}
            for step in EVENT_TYPES
        )
        return [len(day_rows), *map(about, users_per_step)]

    rows_by_date = group_rows(filter_valid_rows(rows), lambda row: row.event_at.date())
    actual = {date: counts for date, *counts in estimate(estimates.approx_daily_funnel)}
    assert actual == {
        date: get_expected_counts(day_rows) for date, day_rows in rows_by_date.items()
    }


def test_weekly_reach(rows, estimate):
    views_by_sku_week = group_rows(
        views(rows), lambda r: (r.sku, r.event_at.date() - r.event_at.weekday() * DAY)
    )
    actual = {
        (sku, week): counts
        for sku, week, *counts in estimate(estimates.approx_sku_reach)
    }
    assert actual == {
        key: [
            len({row.event_at.date() for row in week_rows}),
            about({row.user_id for row in week_rows}),
        ]
        for key, week_rows in views_by_sku_week.items()
    }


@pytest.mark.parametrize(
    "query", [estimates.approx_daily_funnel, estimates.approx_sku_reach]
)
def test_estimates_are_invariant_to_duplicates_and_row_order(
    spark, tmp_path, rows, query
):
    original_dir = write_tables(tmp_path / "once", event_history=rows)
    duplicated_dir = write_tables(tmp_path / "again", event_history=rows[::-3] + rows)
    expected, actual = (
        set(collect_rows(query(spark, path).drop("events")))
        for path in (original_dir, duplicated_dir)
    )
    assert expected == actual


def test_audience_overlap(rows, estimate):
    viewers = defaultdict(list)
    for row in views(rows):
        viewers[row.sku].append(row.user_id)
    top_skus = sorted(viewers, key=lambda sku: (-len(viewers[sku]), sku))[:20]
    actual = sorted(estimate(estimates.approx_audience_overlap))
    assert [row[:2] for row in actual] == list(combinations(sorted(top_skus), 2))
    for sku_a, sku_b, approx_union, approx_overlap in actual:
        union = {*viewers[sku_a], *viewers[sku_b]}
        overlap = set(viewers[sku_a]) & set(viewers[sku_b])
        assert approx_union == about(union)
        assert 0 <= approx_overlap <= approx_union and abs(
            approx_overlap - len(overlap)
        ) <= 0.05 * len(union)


def test_latency_quantiles(rows, estimate):
    rows_by_date = group_rows(rows, lambda row: row.ingested_at.date())
    actual = estimate(estimates.approx_latency_quantiles)
    assert Counter(row[0] for row in actual) == dict.fromkeys(rows_by_date, 4)
    for date, percentile, count, seconds in actual:
        latencies = sorted(row.ingested_at - row.event_at for row in rows_by_date[date])
        min_rank = max(1, math.floor(count * (percentile - 0.2) / 100))
        max_rank = math.ceil(count * (percentile + 0.2) / 100)
        assert count == len(latencies)
        assert (
            latencies[min_rank - 1]
            <= timedelta(seconds=seconds)
            <= latencies[max_rank - 1]
        )


def test_heavy_hitters(rows, estimate):
    keys = (
        (column, getattr(r, column))
        for r in rows
        for column in ("user_id", "session_id", "sku")
    )
    exact_counts = Counter(key for key in keys if key[1] is not None)
    approx_counts = {
        (column, value): count
        for column, value, count in estimate(estimates.heavy_hitter_keys)
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.005 * len(rows)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.004 * len(rows) and abs(
            count - exact_counts[key]
        ) <= 0.001 * len(rows)


def test_heavy_hitters_skips_all_null_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, event_history=[Event(None, "", sku=None)] * 2)
    assert collect_rows(estimates.heavy_hitter_keys(spark, data_dir)) == [
        ("session_id", "", 2)
    ]
