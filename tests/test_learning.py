"""Evaluate the models on held-out events from a synthetic dataset with known patterns."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cartwake.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from cartwake.learning import (
    bots,
    embeddings,
    forecast,
    propensity,
    recommendations,
    returning,
    segments,
)
from cartwake.learning.reports import read_metrics
from cartwake.queries.funnels import session_funnel
from cartwake.queries.predictions import human_funnel
from cartwake.schema import ADD_TO_CART, EVENT_TYPES, ORDER, VIEW
from cartwake.session import HOT_KEY_ROWS, TASK_ROWS
from tests.builders import Event, at, events, write_tables
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_shop import EDGE_CASE_TEXTS, EDGE_CASE_TIMESTAMPS

START_TIME = at("2025-03-03 00:00")
CUTOFF = START_TIME + 6 * WEEK


@pytest.fixture(scope="module")
def shop():
    """Return synthetic events for shoppers who prefer evenings and low prices.

    Each shopper has a product category, a visit count and an order propensity.
    """
    rng, rows = Random(0), []
    for user in (*EDGE_CASE_TEXTS, *(f"u{i}" for i in range(900))):
        category = rng.randrange(6)
        order_propensity = rng.choice((0.1, 0.8))
        for visit in range(rng.choice((1, 1, 1, 8))):
            event_at = START_TIME + rng.randrange(56) * DAY + rng.gauss(19, 1.5) * HOUR
            for sku_index in rng.sample(range(20), 3):
                event_at += 3 * MINUTE
                has_order = rng.random() < order_propensity * (1 - sku_index / 20)
                view = Event(
                    user,
                    f"{user}/{visit}/{sku_index}",
                    VIEW,
                    f"{category}-{sku_index}",
                    sku_index + 1.0,
                )
                for i, event_type in enumerate(EVENT_TYPES if has_order else [VIEW]):
                    rows.append(
                        view._replace(
                            event_type=event_type, event_at=event_at + i * MINUTE
                        )
                    )
    edge_cases = [
        Event("odd", text, sku=text, event_at=ts)
        for text in EDGE_CASE_TEXTS
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    return rows + edge_cases + rows[:50]


def area_under_curve(predictions):
    positive_scores, negative_scores = (
        np.array([s for _, label, s in predictions if label == y])
        for y in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_order_propensity_ranks_held_out_sessions(warehouse, shop):
    predictions = collect_rows(
        propensity.session_order_propensity(warehouse, events(shop), CUTOFF)
    )
    view_times = defaultdict(list)
    for row in shop:
        if row.event_type == VIEW and None not in (row.session_id, row.event_at):
            view_times[row.session_id].append(row.event_at)
    converted_sessions = {row.session_id for row in shop if row.event_type == ORDER}
    held_out = [
        (session, session in converted_sessions)
        for session, times in view_times.items()
        if min(times) >= CUTOFF
    ]
    assert_rows_equal([row[:2] for row in predictions], held_out)

    metrics = read_metrics(warehouse, propensity.MODEL)
    assert (
        0.7 < area_under_curve(predictions) == pytest.approx(metrics["auc"], abs=0.01)
    )
    assert metrics["mean_score"] == pytest.approx(metrics["share_true"], abs=0.03)


def test_session_features_use_earlier_sessions_without_label_leakage():
    rows = [
        Event(session_id="first"),
        Event(session_id="first", event_type=ADD_TO_CART, event_at=at("10:05")),
        Event(session_id="first", event_type=ORDER, event_at=at("11:30")),
        Event(session_id="second", event_at=at("11:00")),
        Event(session_id="second", event_type=ORDER, event_at=at("09:00")),
    ]
    columns = ("session_id", "earlier_sessions", "earlier_carts", "earlier_orders")
    features_df = propensity.build_session_examples(events(rows)).select(*columns)
    assert_rows_equal(features_df, [("first", 0, 0, 0), ("second", 1, 1, 0)])


def test_return_model_ranks_shoppers_without_temporal_leakage(warehouse, shop):
    valid_rows = [row for row in shop if None not in (row.user_id, row.event_at)]
    past_rows = [row for row in valid_rows if row.event_at < CUTOFF]
    returning_users = {
        row.user_id for row in valid_rows if CUTOFF <= row.event_at < CUTOFF + 2 * WEEK
    }
    predictions, past_only_predictions = (
        sorted(
            collect_rows(
                returning.shopper_return_model(warehouse, events(rows), CUTOFF)
            )
        )
        for rows in (shop, past_rows)
    )
    assert_rows_equal(
        [row[:2] for row in predictions],
        {(r.user_id, r.user_id in returning_users) for r in past_rows},
    )
    assert area_under_curve(predictions) > 0.85
    assert [row[2] for row in past_only_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-9
    )


def test_recommendations_exclude_seen_skus_and_beat_popularity_baseline(
    warehouse, shop
):
    seen_skus = defaultdict(set)
    held_out_skus = defaultdict(set)
    for row in shop:
        if None not in (row.user_id, row.sku, row.event_at):
            (seen_skus if row.event_at < CUTOFF else held_out_skus)[row.user_id].add(
                row.sku
            )
    user_counts = Counter(sku for skus in seen_skus.values() for sku in skus)
    popular_skus = sorted(user_counts, key=lambda sku: (-user_counts[sku], sku))

    recommendations_by_user = defaultdict(list)
    recommendations_df = recommendations.recommend_skus(warehouse, events(shop), CUTOFF)
    for user, *entry in sorted(collect_rows(recommendations_df)):
        recommendations_by_user[user].append(entry)
    assert set(recommendations_by_user) == set(seen_skus)

    hits, baseline_hits = [], []
    for user, entries in recommendations_by_user.items():
        ranks, skus, scores = zip(*entries, strict=True)
        unseen_skus = [sku for sku in popular_skus if sku not in seen_skus[user]]
        assert ranks == tuple(range(1, 11)) and len(set(skus) & set(unseen_skus)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        if relevant_skus := held_out_skus[user].intersection(unseen_skus):
            hits.append(not relevant_skus.isdisjoint(skus))
            baseline_hits.append(not relevant_skus.isdisjoint(unseen_skus[:10]))
    hit_rates = {"hit_rate": np.mean(hits), "popular_hit_rate": np.mean(baseline_hits)}
    metrics = read_metrics(warehouse, recommendations.MODEL)
    assert metrics == pytest.approx({"users": len(hits), **hit_rates})
    assert sum(hits) > 2 * sum(baseline_hits)


def test_recommends_all_unseen_skus_when_few_remain(warehouse, as_if_large):
    seen_skus = {"all": "abc", "most": "ab", "one": "a"}
    rows = [
        Event(user, sku=sku, event_at=START_TIME)
        for user, skus in seen_skus.items()
        for sku in skus
    ]
    recommendations_df = recommendations.recommend_skus(warehouse, events(rows), CUTOFF)
    assert_rows_equal(
        recommendations_df.drop("score"),
        [("most", 1, "c"), ("one", 1, "b"), ("one", 2, "c")],
    )


def test_segments_explain_most_of_the_variance(warehouse, shop):
    actual = collect_rows(segments.shopper_segments(warehouse, events(shop)))
    counts = Counter(
        (row.user_id, row.event_type) for row in shop if row.user_id is not None
    )
    expected = {
        (user, *(counts[user, event_type] for event_type in EVENT_TYPES))
        for user, _ in counts
    }
    assert_rows_equal([row[:4] for row in actual], expected)

    log_features = np.log1p([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() < 0.15 * (
        scaled_features**2
    ).sum()
    for profile in warehouse.table(segments.MODEL).read().collect():
        assert profile.users == (labels == profile.segment).sum()
        assert profile.centre == pytest.approx(centroids[profile.segment])


@pytest.mark.parametrize("views", [(1,), (3, 3, 3), (1, 1, 9)])
def test_segmentation_handles_fewer_distinct_points_than_clusters(warehouse, views):
    rows = [Event(f"u{user}") for user, count in enumerate(views) for _ in range(count)]
    segments_df = segments.shopper_segments(warehouse, events(rows)).select(
        "views", "segment"
    )
    assert_rows_equal(
        segments_df, [(count, sorted(set(views)).index(count)) for count in views]
    )


def test_forecast_beats_flat_baseline_without_temporal_leakage(warehouse, shop):
    forecast_start = START_TIME + 7 * WEEK
    valid_rows = [row for row in shop if row.event_at]
    past_only_predictions, predictions = (
        sorted(
            collect_rows(
                forecast.hourly_traffic_forecast(
                    warehouse, events(rows), forecast_start
                )
            )
        )
        for rows in ([row for row in valid_rows if row.event_at < forecast_start], shop)
    )
    counts = Counter(
        ((row.event_at - forecast_start) // HOUR, row.event_type) for row in valid_rows
    )
    expected_keys = [
        (hour, event_type) for hour in range(168) for event_type in sorted(EVENT_TYPES)
    ]
    assert [row[:3] for row in predictions] == [
        (forecast_start + h * HOUR, t, counts[h, t]) for h, t in expected_keys
    ]
    assert [row[3] for row in past_only_predictions] == [row[3] for row in predictions]

    metrics = read_metrics(warehouse, forecast.MODEL_NAME)
    mae = np.mean([abs(actual - predicted) for *_, actual, predicted in predictions])
    assert metrics["mean_error"] == pytest.approx(mae)
    assert mae < 0.7 * metrics["flat_mean_error"]


def test_embeddings_cluster_skus_by_category(shop):
    embeddings_df = embeddings.sku_embeddings(events(shop))
    vectors = {
        sku: np.array(vector)
        for sku, _, vector in collect_rows(embeddings_df)
        if "-" in sku
    }
    assert len(vectors) == 120
    for sku, vector in vectors.items():
        nearest_sku = max(
            vectors.keys() - {sku}, key=lambda other: vector @ vectors[other]
        )
        assert (
            math.isclose(vector @ vector, 1, rel_tol=1e-5) and nearest_sku[0] == sku[0]
        )
    assert {
        row.sku[0]
        for row in embeddings.find_nearest_skus(embeddings_df, "3-7").collect()
    } == {"3"}
    assert embeddings.find_nearest_skus(embeddings_df, "unknown").isEmpty()


def test_bots_are_flagged_and_excluded_from_funnel(spark, tmp_path, shop):
    bot_intervals = {"scraper": SECOND, "tireless": 10 * MINUTE}
    bot_events = [
        Event(user, f"{user}{n}", sku=f"SKU-{n}", event_at=START_TIME + n * interval)
        for user, interval in bot_intervals.items()
        for n in range(300)
    ]
    scores = bots.score_bot_likelihood(events(shop + bot_events)).collect()
    # The fixture's "odd" user views nine products at the same timestamp, so it is also flagged.
    expected_bots = {"odd", *bot_intervals}
    assert {row.user_id for row in scores if row.is_bot} == expected_bots
    assert all(0 <= row.score <= 1 for row in scores)

    funnel = human_funnel(
        spark, write_tables(tmp_path, event_history=shop + bot_events)
    ).first()
    assert funnel.total_visitors == len(
        {r.session_id for r in shop if r.user_id not in expected_bots}
    )


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count across the stages this test has run."""
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def make_events_with_scraper():
    scraper_events = [
        Event("scraper", f"s{n}", event_at=START_TIME + n * SECOND) for n in range(2000)
    ]
    return [*scraper_events, *(Event(f"u{n}", f"own{n}") for n in range(500))]


def test_scraper_event_rate_is_computed_with_bounded_task_size(configure, widest_stage):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "50"})
    bots_df = bots.score_bot_likelihood(events(make_events_with_scraper())).filter(
        "is_bot"
    )
    assert_rows_equal(
        bots_df.select("user_id", "events", "events_per_minute"),
        [("scraper", 2000, 60)],
    )
    assert widest_stage() >= 2500 / 50


def test_funnel_excludes_scraper_with_bounded_task_size(
    spark, tmp_path, configure, widest_stage
):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "50"})
    funnel = human_funnel(
        spark, write_tables(tmp_path, event_history=make_events_with_scraper())
    ).first()
    assert funnel.total_visitors == 500
    assert widest_stage() >= 2500 / 50


def test_users_are_scored_with_bounded_task_size(configure):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "100"})
    scores_df = bots.score_bot_likelihood(events(make_events_with_scraper()))
    partition_sizes = [
        size for _, size in scores_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 501 and max(partition_sizes) <= 100


@pytest.mark.parametrize("hot_key_rows", ["5", "100", "10000"])
def test_daily_sku_and_hour_counts_match_brute_force_across_hot_key_thresholds(
    configure, hot_key_rows
):
    configure({HOT_KEY_ROWS.setting: hot_key_rows, TASK_ROWS.setting: "200"})
    rng = Random(0)
    rows = [
        Event(
            rng.choice(("busy", f"u{rng.randrange(30)}")),
            sku=rng.choice((None, "SKU-0", f"SKU-{rng.randrange(40)}")),
            event_at=START_TIME + rng.randrange(2000) * MINUTE,
        )
        for _ in range(1200)
    ]
    expected = []
    for user in {row.user_id for row in rows}:
        user_rows = [row for row in rows if row.user_id == user]
        dates = {row.event_at.date() for row in user_rows}
        daily_groups = [
            [row for row in user_rows if row.event_at.date() == date] for date in dates
        ]
        max_skus = max(len({row.sku for row in group}) for group in daily_groups)
        expected.append(
            (
                user,
                max_skus,
                max(
                    len({row.event_at.hour for row in group}) for group in daily_groups
                ),
            )
        )
    scores_df = bots.score_bot_likelihood(
        events([*rows, *rows[:100], Event(None), Event(event_at=None)])
    )
    assert_rows_equal(
        scores_df.select("user_id", "skus_per_day", "hours_per_day"), expected
    )


@pytest.mark.parametrize("query", [human_funnel, session_funnel])
def test_sessions_are_counted_with_bounded_task_size(
    spark, tmp_path, configure, request, query
):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "50"})
    unique_session_rows = [Event(f"u{n}", f"own{n}") for n in range(1000)]
    shared_session_rows = [
        Event(f"u{n}", session, EVENT_TYPES[n % 3])
        for session in (None, "0")
        for n in range(200)
    ]
    funnel_df = query(
        spark,
        write_tables(tmp_path, event_history=unique_session_rows + shared_session_rows),
    )
    # User scoring has already run, so only the funnel's own stages are tracked.
    widest_stage = request.getfixturevalue("widest_stage")
    assert funnel_df.first()[:3] == (1002, 2, 2)
    assert widest_stage() >= 1000 / 50
