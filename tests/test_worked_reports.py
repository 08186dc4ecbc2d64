"""Check each report against hand-calculated results on a few synthetic rows.

The rows cover ties and values exactly on, or one microsecond past, each inclusive bound. Times
without a date default to Thursday, 1 May 2025.
"""

import math
from datetime import date

import pytest

from cartwake.functions.times import SECOND
from cartwake.queries import discover_queries
from cartwake.schema import ADD_TO_CART, ORDER, VIEW
from tests.builders import Event, at, message_rows, payload, write_tables
from tests.comparison import assert_rows_equal

APRIL_28 = date(2025, 4, 28)


def may_date(day):
    return date(2025, 5, day)


def step(event_type):
    def make_event(
        user="u1", time="10:00", session="s1", sku="A", price=10.0, arrived="10:01"
    ):
        return Event(
            user, session, event_type, sku, price, time and at(time), at(arrived)
        )

    return make_event


view, add, order = map(step, (VIEW, ADD_TO_CART, ORDER))


@pytest.fixture
def report(spark, tmp_path, request):
    """Provide a function that runs the query matching the test name, ``test_<query_name>``."""

    def run_query(*events, **tables):
        query = discover_queries()[request.node.name.removeprefix("test_")]
        return query(spark, write_tables(tmp_path, event_history=events, **tables))

    return run_query


def test_session_funnel(report):
    views = [view(), view("u2"), view(session=None)]
    adds = [add(session=session) for session in (None, "s2", "s3")]
    assert_rows_equal(
        report(*views, *adds, order(session="s3")), [(2, 3, 1, 150.0, 33.33, 50.0)]
    )


def test_daily_funnel(report):
    result_df = report(
        view(time="23:59:59.999999"), add(time="2025-05-02"), view(None, None)
    )
    view_only = (1, 0, 0, 0.0, None, 0.0)
    add_only = (0, 1, 0, None, 0.0, None)
    assert_rows_equal(
        result_df,
        [(may_date(1), *view_only), (may_date(2), *add_only), (None, *view_only)],
    )


def test_sku_funnel(report):
    price_list = [(sku, 10.0, at("09:00")) for sku in "AAB"]
    expected = [
        ("A", True, 1, 0, 1, 0.0, None, 100.0),
        ("B", True, 0, 0, 0, None, None, None),
        (None, False, 1, 0, 0, 0.0, None, 0.0),
    ]
    assert_rows_equal(
        report(view(), order(), view(sku=None), price_list=price_list), expected
    )


def test_price_band_funnel(report):
    result_df = report(
        view(price=9.999), view(price=10.0), add(price=24.999), view(price=500.0)
    )
    view_only = (1, 0, 0, 0.0, None, 0.0)
    assert_rows_equal(
        result_df, [(0, *view_only), (10, 1, 1, 0, 100.0, 0.0, 0.0), (500, *view_only)]
    )


def test_new_vs_returning_funnel(report):
    overnight_session = [
        view("u1", "23:59", "s2"),
        order("u1", "2025-05-02 00:01", "s2"),
    ]
    shared_session = [view("u1", "2025-05-02", "s3"), add("u2", "2025-05-02", "s3")]
    expected = [
        ("new", 3, 2, 1, 1, 50.0, 100.0, 50.0),
        ("returning", 1, 1, 0, 0, 0.0, None, 0.0),
    ]
    assert_rows_equal(report(view(), *overnight_session, *shared_session), expected)


def test_ordered_funnel(report):
    deadline = "2025-05-02 10:00"
    past_deadline = "2025-05-02 10:00:00.000001"
    result_df = report(
        *(view("at once"), add("at once"), order("at once")),
        *(view("in time"), add("in time", deadline), order("in time", deadline)),
        *(
            view("late order"),
            add("late order", "11:00"),
            order("late order", past_deadline),
        ),
        *(
            view("second view", "2025-04-01"),
            view("second view"),
            add("second view", "10:01"),
        ),
        *(view("late add"), add("late add", past_deadline)),
        *(view("backwards"), add("backwards", "09:59")),
        *(view("other product"), add("other product", sku="B")),
    )
    assert_rows_equal(result_df, [(7, 4, 2, 57.14, 50.0, 28.57)])


def test_deduplicate_events(report):
    first_arrival = view(None, arrived="10:02")
    result_df = report(
        view(None, arrived="10:05"), first_arrival, view(None, price=10.001)
    )
    assert_rows_equal(result_df, [(*first_arrival, 2), (*view(None, price=10.001), 1)])


def test_redelivery_inflation(report):
    result_df = report(
        *[order(price=1.005)] * 3, order("u2", price=2.0), view(), view()
    )
    assert_rows_equal(result_df, [(may_date(1), 2, 3.01, 2, 2.01)])


def test_daily_completeness(report):
    arrival_times = ("23:59:59.999999", "2025-05-02", "2025-05-02 06:00", "2025-05-03")
    assert_rows_equal(
        report(*(view(arrived=time) for time in arrival_times)),
        [(may_date(1), 4, 3, 2, 1)],
    )


def test_daily_visits(report):
    result_df = report(
        view(), view(time="10:30"), view(time="11:00:00.000001"), order("u2")
    )
    assert_rows_equal(result_df, [(may_date(1), 3, 1, 1, 600.0)])


def test_time_to_first_order(report):
    buyer_events = [order("a"), view("b"), order("b", arrived="2025-05-03")]
    result_df = report(*buyer_events, view("c", arrived="2025-05-02"), view("d"))
    expected_curve = [(0, 4, 1, 0.25), (1, 3, 0, 0.25), (2, 2, 1, 0.625)]
    assert_rows_equal(result_df, [(APRIL_28, *point) for point in expected_curve])


def test_price_change_impact(report):
    price_history = [
        (10.0, "04-01"),
        (12.0, "05-03"),
        (13.0, "05-03"),
        (12.0, "05-04"),
        (9.0, "05-20"),
    ]
    result_df = report(
        view(time="2025-04-30"),
        view(time="00:00", arrived="00:00"),
        view(time="2025-05-03"),
        order(time="2025-05-09 23:59:59.999999"),
        view(time="2025-05-10", arrived="2025-05-11"),
        price_list=[("A", price, at(f"2025-{day}")) for price, day in price_history],
    )
    expected = [
        ("A", at("2025-05-03"), 10.0, 12.0, 2.0, 1, 0, 7.0, 1, 1),
        ("A", at("2025-05-20"), 12.0, 9.0, 0.0, None, None, 0.0, None, None),
    ]
    assert_rows_equal(result_df, expected)


def test_session_facts(report):
    orders = [order("B", None, price=1.004), order(None, "10:05", price=0.001)]
    result_df = report(view("b"), *orders, view(session=None), add(None, None, "s2"))
    expected = [
        ("s1", "B", at("10:00"), at("10:05"), 1, 0, 2, 1.01),
        ("s2", None, None, None, 0, 1, 0, 0.0),
    ]
    assert_rows_equal(result_df, expected)


def test_sku_price_periods(report):
    prices_by_day = {1: (12.0, 10.0), 3: (10.0, 10.0, 9.0), 4: (12.0,), 5: (10.0,)}
    result_df = report(
        *(
            view(time=str(may_date(day)), price=price)
            for day in prices_by_day
            for price in prices_by_day[day]
        )
    )
    expected_periods = [
        (may_date(1), may_date(4), 10.0, 2),
        (may_date(4), may_date(5), 12.0, 1),
        (may_date(5), None, 10.0, 1),
    ]
    assert_rows_equal(result_df, [("A", *period) for period in expected_periods])


def test_delivery_reconciliation(report):
    sent_events = [
        (VIEW, user, "s1", "SKU-1", 10.0, at("10:00"))
        for user in ("u1", "u1", None, "lost")
    ]
    modified_payload = payload(price=1, timestamp="2025-05-01T12:00:00+02:00")
    payloads = [
        modified_payload,
        payload(user_id=None),
        payload(user_id=None),
        payload(user_id="stranger"),
    ]
    result_df = report(
        sent_events=[*sent_events, (None,) * 6],
        raw_events=[(p, at("10:01")) for p in payloads],
    )
    assert_rows_equal(result_df, [(may_date(1), 3, 1, 1, 1)])


def test_consumer_lag(report):
    messages = (
        message_rows([None])
        + message_rows([None] * 2, first=5)
        + message_rows([None], 1)
    )
    rewound_commits = [
        ("g", 0, 9, at("09:00")),
        ("g", 0, 5, at("10:00")),
        ("g", 0, 0, at("10:00")),
    ]
    result_df = report(topic_messages=messages, offset_commits=rewound_commits)
    assert_rows_equal(
        result_df, [("g", 0, 5, 2, at("10:01")), ("g", 1, None, 1, at("10:01"))]
    )


def test_ingest_latency(report):
    event_times = [
        *(str(at(time)) for time in ("12:00:01", "12:00", "11:00", "10:59:59.5")),
        "soon",
    ]
    result_df = report(
        raw_events=[(payload(timestamp=time), at("12:00")) for time in event_times]
    )
    assert_rows_equal(result_df, [(at("12:00"), 4, 0.0, 3600.5, 3600.5, 3600.5, 1, 1)])


def test_arrival_disorder(report):
    out_of_order_events = [view(time="09:59:58.5", arrived="2025-05-02")] * 2
    result_df = report(
        view(), view(time="09:00"), view(arrived="10:02"), *out_of_order_events
    )
    assert_rows_equal(result_df, [(may_date(1), 3, 0, None), (may_date(2), 2, 2, 1.5)])


def test_ingest_outages(report):
    outage_end = "10:30:00.5"
    backlog = [
        view(time=time, arrived=outage_end, price=None)
        for time in ("10:20", "10:15", outage_end, None)
    ]
    result_df = report(
        view(arrived="10:00"), view(time="10:20", arrived="10:15"), *backlog
    )
    assert_rows_equal(result_df, [(at("10:15"), at(outage_end), 900.5, 1)])


def test_hourly_anomalies(report):
    event_times = [f"{may_date(day)} 10:30" for day in [*range(1, 8)] * 2 + [15] * 3]
    result_df = report(*(view(time=time, arrived=time) for time in event_times))
    expected_spike = (at("2025-05-15 10:00"), VIEW, 3, 1.0, 2 / math.sqrt(14 / 13))
    assert_rows_equal(result_df.filter("z_score IS NOT NULL"), [expected_spike])
    assert result_df.filter("event_count = 0 AND expected = 0").count() == 24 * 3 - 1


def test_session_integrity_audit(report):
    result_df = report(
        *(view(), add(None), order(sku=None)),
        *(view(session="mixed"), view("u2", session="mixed", sku="B", price=10.001)),
        *(view(session="no add"), order(session="no add", time=None)),
        *(view(session="backwards"), add(session="backwards", time="09:59:59.999999")),
    )
    expected = [
        ("mixed", True, True, True, False, False),
        ("no add", False, False, False, True, False),
        ("backwards", False, False, False, False, True),
    ]
    assert_rows_equal(result_df, expected)


def test_step_durations(report):
    result_df = report(
        *(view(), view(time="10:00:05"), add(time="10:00:10"), order(time="10:00:10")),
        *(view(session="s2"), add(session="s2", time="10:00:30.5")),
        *(view(session="s3"), add(session="s3", time="09:00")),
    )
    expected = [
        ("view_to_cart", 2, 20.25, 10.0, 30.5),
        ("cart_to_order", 1, 0.0, 0.0, 0.0),
        ("view_to_order", 1, 10.0, 10.0, 10.0),
    ]
    assert_rows_equal(result_df, expected)


def test_session_paths(report):
    steps = ((add, "09:00"), (view, "10:00"), (add, "11:00"))
    cart_first_events = [
        make_event("u1", time, session)
        for make_event, time in steps
        for session in ("s2", "s3")
    ]
    expected = [
        (f"{VIEW}>{ADD_TO_CART}>{ORDER}", 1, 33.33),
        (f"{ADD_TO_CART}>{VIEW}", 2, 66.67),
    ]
    assert_rows_equal(report(order(), add(), view(), *cart_first_events), expected)


def test_weekly_retention(report):
    week_boundary_events = [
        view("u1", "2025-05-04 23:59:59.999999"),
        order("u1", "2025-05-05"),
    ]
    returning_user_events = [view("u3"), view("u3", "2025-05-19")]
    result_df = report(
        *week_boundary_events, view("u2", "2025-04-28"), *returning_user_events
    )
    expected_weeks = [(0, 3, 0, 3, 100.0), (1, 1, 1, 3, 33.33), (3, 1, 0, 3, 33.33)]
    assert_rows_equal(result_df, [(APRIL_28, *week) for week in expected_weeks])


def test_rolling_active_users(report):
    user_days = [("u1", 1), ("u2", 7), ("u3", 8), ("u2", 28), ("u2", 29)]
    result_df = report(*(view(user, str(may_date(day))) for user, day in user_days))
    expected_counts = {
        1: (1, 1, 1, 1),
        7: (1, 1, 2, 2),
        8: (1, 1, 2, 3),
        28: (0, 1, 1, 3),
        29: (0, 1, 1, 2),
    }
    assert_rows_equal(
        result_df, [(may_date(day), *counts) for day, counts in expected_counts.items()]
    )


def test_buyer_rfm(report):
    duplicate_orders = [order("c", "11:00", price=1.0)] * 2
    result_df = report(
        order("a", price=5.004), order("b", price=5.0), *duplicate_orders
    )
    tied_metrics = (at("10:00"), 1, 5.0, 1, 1, 2)
    assert_rows_equal(
        result_df,
        [
            ("a", *tied_metrics),
            ("b", *tied_metrics),
            ("c", at("11:00"), 2, 2.0, 4, 4, 1),
        ],
    )


def test_burst_users(report):
    burst_events = [view("fast", str(at("10:00") + n * 6 * SECOND)) for n in range(12)]
    boundary_events = [
        view("edge"),
        *(view("edge", "10:01", f"s{n}") for n in range(9)),
    ]
    result_df = report(
        *burst_events, *burst_events, *boundary_events, *[view("copies")] * 20
    )
    assert_rows_equal(result_df, [("fast", 12, 10, at("10:00:54"))])


def test_revenue_rollup(report):
    null_key_order = order(None, None, sku=None, price=2.0)
    result_df = report(
        order(price=1.005), order(time="2025-05-05", price=1.005), null_key_order
    )
    expected = [
        *(("week_sku", week, "A", 1, 1, 1.01) for week in (APRIL_28, may_date(5))),
        *(("week", week, None, 1, 1, 1.01) for week in (APRIL_28, may_date(5))),
        *((grain, None, None, 1, 1, 2.0) for grain in ("week_sku", "week", "sku")),
        ("sku", None, "A", 2, 1, 2.01),
        ("total", None, None, 3, 2, 4.01),
    ]
    assert_rows_equal(result_df, expected)


def test_daily_top_skus(report):
    later_orders = [order(sku="k", time=str(may_date(day))) for day in (2, 4)]
    result_df = report(*(order(sku=sku) for sku in "kjihgfedcba"), *later_orders)
    tied_rows = [
        (may_date(1), rank, sku, 1, 10.0, None)
        for rank, sku in enumerate("abcdefghij", 1)
    ]
    assert_rows_equal(
        result_df,
        [
            *tied_rows,
            (may_date(2), 1, "k", 1, 10.0, 11),
            (may_date(4), 1, "k", 1, 10.0, None),
        ],
    )


def test_sku_revenue_concentration(report):
    sales = [("b", 3.004), ("a", 3.0), ("c", 2.0), ("c", 2.0), (None, 99.0)]
    result_df = report(*(order(sku=sku, price=price) for sku, price in sales))
    assert_rows_equal(
        result_df,
        [("c", 1, 4.0, 0.4, 0.4), ("a", 2, 3.0, 0.3, 0.7), ("b", 3, 3.0, 0.3, 1.0)],
    )


def test_order_attribution(report):
    view_before_window = view(time="2025-04-30 09:59:59.999999")
    tied_views = [view(time="2025-04-30 10:00", sku=sku) for sku in "CB"]
    result_df = report(
        *(view_before_window, *tied_views, order(sku="B"), order(sku="B")),
        *(view("at once", sku="D"), order("at once", sku="E")),
        *(order("view after"), view("view after", "10:00:00.000001")),
    )
    assert_rows_equal(
        result_df, [("B", 2, 2, 20.0), ("D", 1, 0, 10.0), (None, 1, 0, 10.0)]
    )


def test_cart_recovery(report):
    result_df = report(
        *(add(price=3.0), add(price=2.0), order("u1", "2025-05-08 10:00", "s2")),
        *(add("at once", price=4.0), order("at once", session="s2")),
        *(
            add("too late", price=1.005),
            order("too late", "2025-05-08 10:00:00.000001", "s2"),
        ),
        *(add("ordered"), order("ordered", "09:00")),
    )
    assert_rows_equal(result_df, [("A", 4, 3, 2, 7.01)])


def test_order_price_audit(report):
    price_list = [
        ("A", 10.0, at("09:00")),
        ("A", 13.0, at("10:00")),
        ("A", 12.0, at("10:00")),
    ]
    orders = [
        order(time="08:59"),
        order(time="09:00"),
        order(),
        order(),
        order(price=12.001),
    ]
    expected_findings = [
        (at("08:59"), 10.0, None, "unlisted"),
        *[(at("10:00"), 10.0, 12.0, "undercharged")] * 2,
        (at("10:00"), 12.001, 12.0, "overcharged"),
    ]
    assert_rows_equal(
        report(*orders, price_list=price_list),
        [("s1", "u1", "A", *row) for row in expected_findings],
    )


def test_sku_price_response(report):
    prices_by_sku = {
        "A": [1.0] * 10 + [math.e] * 10,
        "too few": [1.0] + [2.0] * 18,
        "flat": [5.0] * 20,
    }
    views = [
        view(session=f"s{index}", sku=sku, price=price)
        for sku, prices in prices_by_sku.items()
        for index, price in enumerate(prices)
    ]
    result_df = report(
        *views, view(price=99.0), *(add(session=f"s{index}") for index in range(10))
    )
    assert_rows_equal(result_df, [("A", 20, 0.5, -1.0)])


def test_identity_clusters(report):
    user_sessions = [
        ("c", "s2"),
        ("b", "s2"),
        ("b", "s1"),
        ("a", "s1"),
        ("", "s1"),
        ("d", ""),
        ("e", ""),
    ]
    result_df = report(
        *(view(user, session=session) for user, session in user_sessions)
    )
    assert_rows_equal(
        result_df,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)],
    )
