"""Test funnels, panels, models and quality checks against hand-computed results for 12 events."""

import pytest

from cartwake.functions.labels import format_count, format_dollars, format_percent
from cartwake.functions.rates import percent
from cartwake.jobs import models
from cartwake.jobs.compaction import compact_raw_events
from cartwake.jobs.dashboard import read_panel, refresh_dashboard
from cartwake.jobs.recovery import import_raw_events
from cartwake.operators import dashboard, funnels, quality
from cartwake.operators.staging import stage_events
from cartwake.schema import ADD_TO_CART, ORDER, RAW_EVENTS_SCHEMA, VIEW
from cartwake.sources.warehouse import Warehouse
from tests.builders import Event, at, events, make_dataframe, payload, raw_rows
from tests.comparison import assert_rows_equal, collect_rows

AS_OF = at("2024-03-02 12:30")
EXPECTED_FUNNEL = (3, 2, 4, 66.67, 200.0, 133.33)

# Fields: user, session, event type, SKU, price, event time, ingestion time (both in March 2024).
SHOP_EVENTS = [
    ("u1", "a1", VIEW, "SKU-10", 19.99, "01T12:29:59.999999", "01T12:30:01"),
    ("u1", "a1", ADD_TO_CART, "SKU-10", 19.99, "01T12:30:00", "01T12:30:02"),
    ("u1", "a1", ORDER, "SKU-10", 19.99, "01T12:31:00", "01T12:31:01"),
    ("u1", "a2", VIEW, "SKU-10", 19.99, "02T09:00:00", "02T09:00:01"),
    ("u1", "a2", ORDER, "SKU-10", 19.99, "02T09:05:00", "02T09:05:01"),
    ("u2", "a3", VIEW, "SKU-11", 250.0, "02T09:59:59", "02T12:20:00"),
    ("u2", "a3", ADD_TO_CART, "SKU-11", 250.0, "02T10:00:00", "02T10:00:01"),
    ("u3", "a4", VIEW, "SKU-12", 39.98, "02T10:15:00", "02T10:15:01"),
    ("u3", "a4", VIEW, "SKU-12", 39.98, "02T10:15:00", "02T10:15:02"),
    ("u4", "a5", ORDER, "SKU-12", 39.98, "02T12:00:00", "02T12:00:01"),
    ("u5", "a6", ORDER, "SKU-13", "100.50", "02T14:00:00", "02T12:10:00"),
    ("u6", "a7", ORDER, "SKU-13", 100.5, "02T12:15:00", "02T12:15:01"),
]


@pytest.fixture
def raw():
    def make_row(user_id, session_id, event_type, sku, price, event_time, ingest_time):
        ids = {"user_id": user_id, "session_id": session_id, "sku": sku}
        text = payload(
            event_type=event_type,
            price=price,
            timestamp=f"2024-03-{event_time}+00:00",
            **ids,
        )
        return text, at(f"2024-03-{ingest_time}")

    return make_dataframe(
        RAW_EVENTS_SCHEMA, (make_row(*event) for event in SHOP_EVENTS)
    )


@pytest.fixture
def landing(warehouse, raw):
    import_raw_events(warehouse.landing(), raw, "shop")
    return warehouse.landing()


def test_funnel_steps_are_counted_independently_and_rates_can_exceed_100(raw):
    funnel_df = funnels.conversion_funnel(stage_events(raw))
    assert_rows_equal(funnel_df, [EXPECTED_FUNNEL])
    session_funnel_df = funnels.conversion_funnel(stage_events(raw), key="session_id")
    assert_rows_equal(session_funnel_df, [(4, 2, 5, 50.0, 250.0, 125.0)])
    assert collect_rows(funnels.funnel_stages(funnel_df)) == [
        (1, "Page View", 3, 100.0),
        (2, "Add to Cart", 2, 66.67),
        (3, "Order Placed", 4, 133.33),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (None,) * 6),
        ([Event()], (1, 0, 0, 0.0, None, 0.0)),
        ([Event(event_type=ORDER)], (0, 0, 1, None, None, None)),
        (
            [Event(None), Event(None, event_type=ADD_TO_CART), Event("")] * 2,
            (2, 1, 0, 50.0, 0.0, 0.0),
        ),
    ],
)
def test_funnels_with_missing_steps_and_users(rows, expected):
    assert_rows_equal(funnels.conversion_funnel(events(rows)), [expected])


def test_kpi_summary(raw):
    expected = (12, 3, 2, 4, 133.33, 66.67, 200.0, True, "12", "133.33%")
    assert_rows_equal(dashboard.kpi_summary(raw), [expected])
    assert_rows_equal(
        dashboard.kpi_summary(raw.limit(0)), [(0, *[None] * 6, False, "0", None)]
    )


def test_hourly_counts_include_window_start_and_future_events(raw):
    series = collect_rows(dashboard.hourly_event_counts(raw, AS_OF))
    assert [
        (hour.day, hour.hour, event_type, count) for hour, event_type, count in series
    ] == [
        (1, 12, ADD_TO_CART, 1),
        (1, 12, ORDER, 1),
        (2, 9, ORDER, 1),
        (2, 9, VIEW, 2),
        (2, 10, ADD_TO_CART, 1),
        (2, 10, VIEW, 2),
        (2, 12, ORDER, 2),
        (2, 14, ORDER, 1),
    ]
    assert dashboard.hourly_event_counts(raw).isEmpty()


def test_top_skus_require_an_order_and_break_ties_by_sku(raw):
    assert collect_rows(dashboard.top_skus(raw)) == [
        ("SKU-13", 2, 201.0, "$201.00"),
        ("SKU-10", 2, 39.98, "$39.98"),
        ("SKU-12", 1, 39.98, "$39.98"),
    ]


def test_recent_events_sort_by_ingestion_time_and_round_decimal_prices_half_up(raw):
    assert [row.user_id for row in dashboard.recent_events(raw, 3).collect()] == [
        "u2",
        "u6",
        "u5",
    ]
    tied_df = raw_rows(
        payload(price=price) for price in ("abc", 1.005, "-2.675", "1e2", 1.005)
    )
    recent_rows = dashboard.recent_events(tied_df, 4).collect()
    assert [row.price for row in recent_rows] == [-2.68, 1.01, 1.01, 100]


def test_rates_round_half_up_and_labels_are_formatted():
    counts_df = make_dataframe(
        "part LONG, whole LONG", [(201, 20_000), (2, 5), (1_234_567, 0)]
    )
    rate = percent(counts_df.part, counts_df.whole)
    amount = counts_df.part / 2
    labels_df = counts_df.select(
        format_percent(rate), format_count(counts_df.part), format_dollars(amount)
    )
    assert collect_rows(labels_df) == [
        ("1.01%", "201", "$100.50"),
        ("40.0%", "2", "$1.00"),
        (None, "1,234,567", "$617,283.50"),
    ]


def test_refreshed_panels_match_standalone_queries(warehouse, landing, raw):
    snapshot = refresh_dashboard(warehouse, landing, AS_OF)
    expected = {
        "funnel": dashboard.raw_funnel(raw),
        "hourly": dashboard.hourly_event_counts(raw, AS_OF),
        "top_skus": dashboard.top_skus(raw),
        "recent": dashboard.latest_arrivals(raw),
        "total_events": dashboard.total_events(raw),
    }
    for name, panel_df in expected.items():
        assert collect_rows(read_panel(snapshot, name)) == collect_rows(panel_df)


def test_models_are_registered_by_name_and_fully_refreshed(
    spark, warehouse, landing, raw
):
    assert_rows_equal(models.build_models(warehouse, landing), [EXPECTED_FUNNEL])
    assert_rows_equal(
        spark.table("staging.stg_events"), collect_rows(stage_events(raw))
    )
    assert [
        row.passed for row in models.check_models(warehouse, landing).collect()
    ] == [True] * 11

    import_raw_events(landing, raw_rows([payload(user_id="u7")]), "more")
    models.build_models(warehouse, landing)
    assert_rows_equal(
        spark.table("marts.fct_conversion_funnel"), [(4, 2, 4, 50.0, 200.0, 100.0)]
    )


def test_new_session_attaches_models_and_only_staging_view_reflects_new_data(
    spark, warehouse, landing
):
    models.build_models(warehouse, landing)
    initial_stats = models.describe_models(spark)
    for name in (models.STAGING_NAME, models.RAW_NAME, models.FUNNEL_NAME):
        spark.sql(f"DROP VIEW {name}")
    new_session = spark.newSession()
    models.attach_models(Warehouse(new_session, warehouse.root))
    assert models.describe_models(new_session) == initial_stats

    import_raw_events(landing, raw_rows([payload(user_id="u7"), "{"]), "more")
    expected = (
        initial_stats.raw_rows + 2,
        initial_stats.staged_rows + 1,
        *EXPECTED_FUNNEL[:3],
    )
    assert models.describe_models(new_session) == expected
    compact_raw_events(landing)
    assert models.describe_models(new_session) == expected


def test_all_quality_checks_report_failures_independently():
    staged_df = events(
        [Event(*[None] * 6), Event(*[None] * 6), Event("", event_type="refund")]
    )
    tables = {
        "stg_events": staged_df,
        "fct_conversion_funnel": funnels.conversion_funnel(events([])),
    }
    report_df = quality.quality_report(tables)
    assert_rows_equal(
        report_df.groupBy("table_name", "check_name", "failures", "passed").count(),
        [
            ("stg_events", "not_null", 2, False, 6),
            ("stg_events", "accepted_values", 1, False, 1),
            ("fct_conversion_funnel", "not_null", 1, False, 4),
        ],
    )
