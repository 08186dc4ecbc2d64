"""Compare graph algorithms with dense linear algebra and brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cartwake.functions.times import MINUTE
from cartwake.operators import browsing
from cartwake.plans.communities import find_communities
from cartwake.plans.components import connected_components
from cartwake.plans.fixed_point import NotConvergedError, solve_fixed_point
from cartwake.schema import ORDER, VIEW
from tests.builders import Event, at, events, make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_shop import EDGE_CASE_TEXTS, MICROSECOND

EDGE_SCHEMA = "node INT, neighbour INT, weight DOUBLE"


@pytest.fixture(scope="module")
def clicks():
    """Return events for users who mostly browse one of four product categories.

    Includes tied timestamps, duplicates and edge-case values.
    """
    rng, rows = Random(0), []
    for user in (*EDGE_CASE_TEXTS, *map(str, range(30))):
        category, event_at = rng.randrange(4), at("09:00")
        for _ in range(30):
            event_at += rng.choice(
                (0 * MINUTE, MINUTE, MINUTE, 30 * MINUTE, 30 * MINUTE + MICROSECOND)
            )
            sku = rng.choice((f"{category}-{rng.randrange(6)}",) * 60 + EDGE_CASE_TEXTS)
            event_type = rng.choice((VIEW,) * 8 + (ORDER,))
            rows += [
                Event(user, event_type=event_type, sku=sku, event_at=event_at)
            ] * rng.randint(1, 2)
    dangling_node_rows = [
        Event("last", sku="0-0"),
        Event("last", sku="dead end"),
        Event(event_at=None),
    ]
    return rows + dangling_node_rows


def get_view_outcomes(rows, event_types):
    """Yield each distinct view's SKU with the user's next (is_order, sku) within 30 minutes, or None."""
    timelines = defaultdict(set)
    for row in rows:
        if row.event_type in event_types and None not in (
            row.user_id,
            row.event_at,
            row.sku,
        ):
            timelines[row.user_id].add((row.event_at, row.event_type == ORDER, row.sku))
    for timeline in timelines.values():
        for (event_at, is_order, sku), next_event in pairwise(
            [*sorted(timeline), None]
        ):
            if not is_order:
                yield sku, (
                    next_event[1:]
                    if next_event and next_event[0] - event_at <= 30 * MINUTE
                    else None
                )


def build_transition_matrix(rows):
    transitions = [
        (sku, outcome[1])
        for sku, outcome in get_view_outcomes(rows, [VIEW])
        if outcome and outcome[1] != sku
    ]
    skus = sorted({sku for transition in transitions for sku in transition})
    matrix = np.zeros((len(skus), len(skus)))
    for source, target in transitions:
        matrix[skus.index(source), skus.index(target)] += 1
    return skus, matrix


def assert_close(result_df, skus, expected_counts, expected_values):
    rows = sorted(collect_rows(result_df))
    assert [row[:2] for row in rows] == list(zip(skus, expected_counts, strict=True))
    assert [row[2] for row in rows] == pytest.approx(list(expected_values), abs=1e-9)


def test_browse_rank_matches_stationary_distribution(clicks):
    skus, transition_counts = build_transition_matrix(clicks)
    weights = np.where(
        transition_counts.any(axis=1, keepdims=True), transition_counts, 1.0
    )
    transition_probs = weights / weights.sum(axis=1, keepdims=True)
    num_skus = len(skus)
    scores = np.linalg.solve(
        np.eye(num_skus) - 0.85 * transition_probs.T, np.full(num_skus, 0.15 / num_skus)
    )
    assert_close(
        browsing.sku_browse_rank(events(clicks)),
        skus,
        transition_counts.sum(axis=0),
        scores,
    )


def test_order_absorption_matches_dense_solution_with_large_table_plans(
    clicks, as_if_large
):
    views = list(get_view_outcomes(clicks, [VIEW, ORDER]))
    skus, counts = zip(*sorted(Counter(sku for sku, _ in views).items()), strict=True)
    coefficients = np.diag(counts)
    order_counts = np.zeros(len(skus))
    for sku, (is_order, next_sku) in (view for view in views if view[1]):
        if is_order:
            order_counts[skus.index(sku)] += 1
        else:
            coefficients[skus.index(sku), skus.index(next_sku)] -= 1
    probabilities = np.linalg.solve(coefficients, order_counts)
    assert_close(
        browsing.sku_order_absorption(events(clicks)), skus, counts, probabilities
    )


def test_fixed_point_converges_on_long_chain():
    constants_df = make_dataframe(
        "node INT, constant DOUBLE", [(n, float(n == 200)) for n in range(201)]
    )
    edges_df = make_dataframe(EDGE_SCHEMA, [(n, n + 1, 1.0) for n in range(200)])
    solution_df = solve_fixed_point(constants_df, edges_df, max_cycles=12)
    assert [value for _, value in collect_rows(solution_df)] == pytest.approx(
        [1.0] * 201, abs=1e-9
    )


def test_fixed_point_raises_when_no_solution_exists():
    constants_df = make_dataframe("node INT, constant DOUBLE", [(0, 1.0)])
    with pytest.raises(NotConvergedError):
        solve_fixed_point(
            constants_df, make_dataframe(EDGE_SCHEMA, [(0, 0, 1.0)]), max_cycles=2
        )


def test_communities_match_or_exceed_ground_truth_modularity(clicks):
    skus, transition_counts = build_transition_matrix(clicks)
    adjacency = transition_counts + transition_counts.T
    degrees = adjacency.sum(axis=0)

    def compute_modularity(labels):
        same_community = np.array([[a == b for a in labels] for b in labels])
        return (adjacency - np.outer(degrees, degrees) / adjacency.sum())[
            same_community
        ].sum() / adjacency.sum()

    actual = sorted(collect_rows(browsing.sku_communities(events(clicks))))
    assert [row[:2] for row in actual] == list(zip(skus, degrees, strict=True))
    labels = [community for *_, community in actual]
    assert all(label == skus[labels.index(label)] for label in labels)
    assert compute_modularity(labels) >= compute_modularity([sku[:1] for sku in skus])


def test_each_connected_pair_forms_one_community():
    edges_df = make_dataframe(EDGE_SCHEMA, [(2 * n, 2 * n + 1, 1.0) for n in range(2)])
    community_by_node = dict(collect_rows(find_communities(edges_df)))
    assert [
        (a, b)
        for a, b in combinations(range(4), 2)
        if community_by_node[a] == community_by_node[b]
    ] == [
        (0, 1),
        (2, 3),
    ]


def test_connected_components_handles_long_chain_and_star_graph(as_if_large):
    chain_nodes = Random(0).sample(range(100), 100)
    star_edges = [(1999, n) for n in range(1000, 2000)]
    edges_df = make_dataframe(
        "a INT, b INT", [*pairwise(chain_nodes), *star_edges, *star_edges, (5000, 5000)]
    )
    expected = [(n, 0) for n in range(1, 100)] + [(n, 1000) for n in range(1001, 2000)]
    assert_rows_equal(connected_components(edges_df), expected)
