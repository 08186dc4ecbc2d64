"""Test that product affinity and shopper similarity are exact regardless of basket size limits."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartwake.operators import affinity
from cartwake.operators.staging import is_type, filter_valid_events
from cartwake.plans import set_groups, set_similarity
from cartwake.plans.baskets import Baskets
from cartwake.plans.set_similarity import find_similar_sets
from cartwake.queries.sql import load_statements
from cartwake.schema import ORDER, VIEW
from cartwake.sources.tables import read_table
from tests.builders import Event, events, make_dataframe, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_shop import EDGE_CASE_TEXTS

SKUS = [*EDGE_CASE_TEXTS, *(f"SKU-{i}" for i in range(40))]


def make_baskets(num_users, event_type):
    """Generate events for baskets of varying sizes, plus two crawler baskets with every SKU."""
    rng = Random(0)
    basket_sizes = [
        len(SKUS),
        len(SKUS),
        *(rng.choice((1, 2, 3, 3, 4, 6, 12)) for _ in range(num_users)),
    ]
    return [
        Event(f"u{i}", event_type=event_type, sku=sku)
        for i, size in enumerate(basket_sizes)
        for sku in rng.sample(SKUS, size) * rng.randint(1, 2)
    ]


@pytest.mark.parametrize(("users", "narrow_limit"), [(200, 0), (200, 3), (12, 20)])
def test_related_skus_are_exact_with_wide_baskets(tmp_path, users, narrow_limit):
    rows = make_baskets(users, VIEW)
    pairs_df = affinity.distinct_user_skus(events(rows))
    related_df = affinity.related_skus(
        pairs_df, 5, affinity.jaccard, narrow_limit=narrow_limit
    )
    data_dir = write_tables(tmp_path, event_history=rows)
    assert_matches_sql(related_df, load_statements()["also_viewed_skus"], data_dir)


def test_crawler_only_long_tail_avoids_pair_explosion(spark):
    skus_df = spark.range(100_000).selectExpr("format_string('%05d', id) AS item")
    pairs_df = skus_df.selectExpr(
        "explode(array('crawler', 'spider')) AS owner", "item"
    )
    related_df = affinity.related_skus(pairs_df, 2, affinity.jaccard)
    counts_df = related_df.groupBy("other_sku", "shared_users", "similarity").count()
    expected = [
        ("00000", 2, 1.0, 99_999),
        ("00001", 2, 1.0, 99_999),
        ("00002", 2, 1.0, 2),
    ]
    assert sorted(collect_rows(counts_df)) == expected


def test_long_tail_candidate_pairs_are_pruned_with_many_crawlers(monkeypatch):
    incidence = np.random.default_rng(0).random((3000, 20)) < 0.5
    pairs_df = make_dataframe("item LONG, owner LONG", np.argwhere(incidence).tolist())
    candidate_counts = []
    with_wide_count = Baskets.with_wide_count

    def with_wide_count_spy(self, sets, members):
        candidate_counts.append(sets.count())
        return with_wide_count(self, sets, members)

    monkeypatch.setattr(Baskets, "with_wide_count", with_wide_count_spy)
    related_df = affinity.related_skus(pairs_df, 5, affinity.jaccard)
    assert sum(candidate_counts) < len(incidence) ** 2 / 5

    overlaps = incidence.astype(int) @ incidence.T
    sizes = incidence.sum(axis=1)
    scores = np.where(overlaps >= 2, overlaps / (sizes[:, None] + sizes - overlaps), 0)
    np.fill_diagonal(scores, 0)
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = [
        (sku, rank + 1, int(other)) for (sku, rank), other in np.ndenumerate(nearest)
    ]
    assert_rows_equal(related_df.select("sku", "place", "other_sku"), expected)


@pytest.mark.parametrize("narrow_limit", [0, 3])
def test_frequent_itemsets_are_exact_with_many_wide_baskets(tmp_path, narrow_limit):
    rows = [row for row in make_baskets(200, ORDER) if row.user_id != "u0"]
    result_df = affinity.bought_together_sets(events(rows), narrow_limit=narrow_limit)
    data_dir = write_tables(tmp_path, event_history=rows)
    assert_matches_sql(result_df, load_statements()["bought_together_sets"], data_dir)


def assert_similar_owners_are_matched(result_df, pairs):
    sets = defaultdict(set)
    for owner, item in pairs:
        sets[owner].add(item)
    sets = {owner: items for owner, items in sets.items() if len(items) >= 3}
    actual = collect_rows(result_df)
    assert sorted(row[:2] for row in actual) == sorted(
        (o, len(s)) for o, s in sets.items()
    )
    for owner, _, match, similarity in actual:
        owner_items = sets[owner]
        scores = {
            o: len(owner_items & s) / len(owner_items | s)
            for o, s in sets.items()
            if o != owner
        }
        valid_matches = {
            (other, score) for other, score in scores.items() if score >= 0.4
        }
        assert (match, similarity) in (valid_matches or {(None, None)})


@pytest.mark.parametrize("pair_limit", [5, 128])
def test_similar_sets_match_brute_force(as_if_large, pair_limit):
    pairs = {
        (row.user_id, row.sku) for row in make_baskets(150, VIEW) if row.sku is not None
    }
    pairs |= {(f"twin{i}", item) for i in range(70) for item in "xyz"}
    pairs_df = make_dataframe("owner STRING, item STRING", pairs)
    assert_similar_owners_are_matched(
        find_similar_sets(pairs_df, 0.4, 3, pair_limit), pairs
    )


def test_items_are_not_collected_for_set_too_large_to_match(monkeypatch):
    sizes = {
        "crawler": 50_000,
        "busy": 250,
        "just alike": 100,
        "small": 5,
        "smaller": 4,
    }
    pairs = [(owner, item) for owner, size in sizes.items() for item in range(size)]
    materialized_dfs = []
    materialize = set_similarity.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(set_similarity, "materialize", materialize_spy)
    result_df = find_similar_sets(
        make_dataframe("owner STRING, item LONG", pairs), 0.4, 3
    )
    assert_similar_owners_are_matched(result_df, pairs)
    assert_rows_equal(
        materialized_dfs[0].filter("size(items) = 0").select("owner"), [("crawler",)]
    )


def test_large_group_sharing_rarest_items_is_split_by_longer_keys():
    rng = Random(0)
    baskets = [rng.sample(range(60), rng.choice((6, 7, 8))) for _ in range(1500)]
    pairs = {(f"u{i}", str(item)) for i, items in enumerate(baskets) for item in items}
    pairs_df = make_dataframe("owner STRING, item STRING", pairs)
    assert_similar_owners_are_matched(find_similar_sets(pairs_df, 0.4, 3), pairs)


def test_spark_job_count_is_bounded_with_oversized_buckets(spark):
    def count_jobs(num_owners):
        rng = Random(0)
        job_group = f"look-alikes of {num_owners} owners"
        pairs = [
            (owner, item)
            for owner in range(num_owners)
            for item in rng.sample(range(60), 8)
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        result_df = find_similar_sets(
            make_dataframe("owner LONG, item LONG", pairs), 0.4, 3
        )
        assert_similar_owners_are_matched(result_df, pairs)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(1500) <= count_jobs(100) + 5


@pytest.mark.parametrize("shards", [1, 3])
@pytest.mark.parametrize(
    ("core", "catalog", "sizes"),
    [(1, 90, (2, 14)), (1, 50, (8, 10)), (20, 200, (24, 26))],
)
def test_match_group_matches_all_eligible_sets_regardless_of_sharding(
    monkeypatch, core, catalog, sizes, shards
):
    monkeypatch.setattr(set_groups, "_AT_ONCE", 500)
    monkeypatch.setattr(set_groups, "_COMPARISONS_PER_ENTRY", 0)
    rng = Random(0)
    samples = (
        rng.sample(range(core, catalog), rng.randint(*sizes)) for _ in range(400)
    )
    sets = [{*range(core), *items} for items in samples]
    rows = [
        {"id": n, "owner": n, "size": len(s), "items": sorted(s)}
        for n, s in enumerate(sets)
    ]
    actual = set()
    for shard in range(shards):
        group = pa.Table.from_pylist(
            [{**row, "shard": shard, "shards": shards} for row in rows]
        )
        matches = set_groups.match_group(group, 0.4 - 1e-9)
        actual.update(collect_rows(matches.select(["id", "match", "similarity"])))
    scores = (
        (m, n, len(a & b) / len(a | b))
        for m, a in enumerate(sets)
        for n, b in enumerate(sets)
    )
    valid_matches = {(m, n, score) for m, n, score in scores if m != n and score >= 0.4}
    assert (
        actual
        and actual <= valid_matches
        and {row[0] for row in actual} == {row[0] for row in valid_matches}
    )


def test_similar_shoppers_match_brute_force_on_sample_tables(spark, sample_dir):
    history_df = filter_valid_events(read_table(spark, sample_dir, "event_history"))
    pairs = collect_rows(
        history_df.filter(is_type(VIEW)).select("user_id", "sku").dropna()
    )
    assert_similar_owners_are_matched(affinity.similar_shoppers(history_df), pairs)
