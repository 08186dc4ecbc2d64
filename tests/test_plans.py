"""Tests for the large-table plan helpers and the physical plans of key queries."""

import math
import re
from collections import Counter
from decimal import Decimal
from itertools import accumulate
from operator import ge, gt, le, lt
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from cartwake.functions.times import MINUTE
from cartwake.operators.staging import stage_events
from cartwake.operators.validation import validate_events
from cartwake.plans.lineage import broadcast_if_small, materialize_to_parquet
from cartwake.plans.quantiles import exact_quantiles
from cartwake.plans.ranking import rank_globally
from cartwake.plans.sieve import selective_join, anti_join_keys, bloom_prefilter
from cartwake.plans.skew import split_hot_keys, spread
from cartwake.plans.timelines import Following, Running, with_timeline_values
from cartwake.queries import discover_queries
from cartwake.session import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS
from cartwake.sources.tables import read_table
from tests.builders import at, make_dataframe
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_only_keys_above_row_threshold_are_hot(configure):
    df = make_dataframe("key INT", [(0,)] * 500 + [(n,) for n in range(1, 1000)])
    assert split_hot_keys(df, ["key"]) == (df, None)
    configure({HOT_KEY_ROWS.setting: "100"})
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert (regular_df.count(), hot_df.count()) == (999, 500)


def test_running_aggregates_match_brute_force_and_split_hot_key_across_partitions(
    configure,
):
    configure({HOT_KEY_ROWS.setting: "100", **NO_COALESCE_CONF})
    rng = Random(0)
    rows = [
        (
            rng.choice((0, rng.randrange(40))),
            at("10:00") + rng.randrange(500) * MINUTE,
            n,
        )
        for n in rng.choices((None, -1, 2, 3), k=900)
    ]
    value_col = col("value")
    result_df = with_timeline_values(
        make_dataframe("key INT, at TIMESTAMP, value INT", rows),
        ["key"],
        "at",
        before=Running("sum", value_col * col("copies"), strict=True),
        ahead=Running("max", value_col, ahead=True),
    )
    actual = collect_rows(result_df.withColumn("task", spark_partition_id()))
    assert_rows_equal([row[:3] for row in actual for _ in range(row[3])], rows)
    for key, timestamp, _, _, before, ahead, _ in actual:
        timeline = [(t, n) for k, t, n in rows if k == key and n is not None]
        preceding = [n for t, n in timeline if t < timestamp]
        assert before == (sum(preceding) if preceding else None)
        assert ahead == max((n for t, n in timeline if t >= timestamp), default=None)
    assert len({partition_id for key, *_, partition_id in actual if key == 0}) >= 6


def test_hot_key_with_identical_timestamps_is_split_across_partitions(configure):
    configure({HOT_KEY_ROWS.setting: "100", **NO_COALESCE_CONF})
    df = make_dataframe(
        "key INT, at TIMESTAMP, value INT", [(0, at("10:00"), n) for n in range(800)]
    )
    for spec, output_col, expected in (
        (Running("sum", col("value")), "found", [sum(range(800))] * 800),
        (Following(("at", "value")), "found.value", [*range(1, 800), None]),
    ):
        result_df = with_timeline_values(df, ["key"], "at", found=spec)
        actual = sorted(
            collect_rows(result_df.select("value", output_col, spark_partition_id()))
        )
        assert [row[1] for row in actual] == expected
        assert len({partition_id for *_, partition_id in actual}) >= 4


@pytest.mark.parametrize("keys", [1, 1000], ids=["hot", "ordinary"])
def test_timeline_partitions_are_sized_by_row_count_not_compressed_size(
    spark, configure, keys
):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "1000"})
    df = spark.range(24_000).selectExpr(
        f"id % {keys} AS key", "timestamp_seconds(id) AS at"
    )
    result_df = with_timeline_values(
        df, ["key"], "at", seen=Running("sum", col("copies"))
    )
    actual = collect_rows(result_df.select("seen", spark_partition_id()))
    assert Counter(count for count, _ in actual) == dict.fromkeys(
        range(1, 24_000 // keys + 1), keys
    )
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 2000


def test_running_aggregates_handle_timestamp_ties_across_chunks(configure):
    configure({HOT_KEY_ROWS.setting: "100", TASK_ROWS.setting: "40"})
    rng = Random(0)
    minutes = (rng.choice((0, 50, 51, rng.randrange(100))) for _ in range(600))
    rows = [
        (n % 2, at("10:00") + minute * MINUTE, n) for n, minute in enumerate(minutes)
    ]
    frames = {
        le: (False, False),
        lt: (False, True),
        ge: (True, False),
        gt: (True, True),
    }
    aggregates = {
        op.__name__: Running("sum", col("value"), *flags)
        for op, flags in frames.items()
    }
    df = make_dataframe("key INT, at TIMESTAMP, value INT", rows)
    actual = collect_rows(with_timeline_values(df, ["key"], "at", **aggregates))
    assert_rows_equal([row[:3] for row in actual], rows)
    for key, timestamp, _, _, *sums in actual:
        frame_values = (
            [n for k, t, n in rows if k == key and op(t, timestamp)] for op in frames
        )
        assert sums == [sum(values) if values else None for values in frame_values]


def test_materialize_deletes_only_its_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = materialize_to_parquet(source_df.filter("id > 0"), replacing=source_df)
    second_df = materialize_to_parquet(first_df.filter("id > 1"), replacing=first_df)
    assert (source_df.count(), second_df.count()) == (3, 1)
    assert not any(Path(urlsplit(file).path).exists() for file in first_df.inputFiles())


def test_bloom_prefilter_broadcasts_and_keeps_all_matches_with_few_false_positives(
    spark,
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 300_000, 100)
    filtered_df = bloom_prefilter(df, keys_df, "id")
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(filtered_df)
    values = {value for (value,) in collect_rows(filtered_df)}
    assert values >= set(range(0, 100_000, 100)) and len(values) < 1010


@pytest.mark.parametrize(
    ("limit", "useful_keys", "is_sieved"),
    [("1000000", 10_000, False), ("-1", 10_000, True), ("-1", 10, False)],
    ids=["broadcast", "sieved", "shuffled"],
)
def test_selective_and_anti_joins_are_exact(
    spark, configure, monkeypatch, limit, useful_keys, is_sieved
):
    configure(
        {BROADCAST_BYTES.setting: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    # Undersize the Bloom filter to force many false positives.
    monkeypatch.setattr("cartwake.plans.sieve._WORDS", 8)
    monkeypatch.setattr("cartwake.plans.sieve._USEFUL_KEYS", useful_keys)
    values = [None, 0, 1, *range(600)]
    join_keys = range(0, 900, 3)
    df = make_dataframe("word LONG, bits STRING", [(value, "own") for value in values])
    keys_df = make_dataframe("word LONG", [(value,) for value in (None, *join_keys)])
    unmatched_df = anti_join_keys(df, df["word"], keys_df)
    assert ("Union" in get_physical_plan(unmatched_df)) == is_sieved
    assert_rows_equal(
        unmatched_df, [(value, "own") for value in values if value not in join_keys]
    )
    joined_df = selective_join(df, keys_df, "word")
    assert_rows_equal(
        joined_df, [(value, "own") for value in values if value in join_keys]
    )


def test_quantiles_are_exact_for_clustered_and_duplicate_values(as_if_large):
    rng, percentiles = Random(0), (1, 50, 95, 100)
    groups = {
        "single": [7],
        "copies": [3] * 500 + [4],
        "close": [10**15 + rng.randrange(10**3) for _ in range(999)]
        + [10**15 + 10**12],
        "wide": [
            rng.randint(-(10**digits), 10**digits) for digits in list(range(17)) * 40
        ],
    }
    df = make_dataframe(
        "key STRING, value LONG", [(key, n) for key in groups for n in groups[key]]
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, "key", "value", percentiles), expected)


def test_global_ranking_is_continuous_across_range_partitions(configure):
    configure(NO_COALESCE_CONF)
    rows = [(n, Decimal(n * 37 % 50) / 4) for n in range(300)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(weight for _, weight in sorted_rows))
    df = make_dataframe("id INT, weight DECIMAL(9, 2)", rows)
    ranked_df = rank_globally(df, [desc("weight"), "id"], "weight")
    expected = [
        (*row, n + 1, running_totals[n], running_totals[-1])
        for n, row in enumerate(sorted_rows)
    ]
    assert sorted(collect_rows(ranked_df)) == sorted(expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("2000", True), ("1000", False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    configure, limit, is_broadcast
):
    configure(
        {BROADCAST_BYTES.setting: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = make_dataframe("key STRING", [("a",)]).join(
        broadcast_if_small(make_dataframe("key STRING", [("é" * 600,)])), "key"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, sample_dir))


def count_shuffles(physical_plan):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE))


def test_funnel_uses_column_pruning_filter_pushdown_and_partial_aggregation(plan):
    funnel_plan = plan("conversion_funnel")
    assert (
        "ReadSchema: struct<user_id:string,event_type:string,price:double>"
        in funnel_plan
    )
    assert re.search(
        r"PushedFilters: .*In\(event_type.*GreaterThan\(price", funnel_plan
    )
    assert (
        "partial_max" in funnel_plan
        and "Expand" not in funnel_plan
        and count_shuffles(funnel_plan) == 2
    )


@pytest.mark.parametrize(
    ("operator", "table"),
    [(validate_events, "topic_messages"), (stage_events, "raw_events")],
)
def test_payload_is_parsed_once_without_shuffle(spark, sample_dir, operator, table):
    physical_plan = get_physical_plan(operator(read_table(spark, sample_dir, table)))
    # The second from_json call only runs for the rare IDs sent as unquoted decimals.
    assert physical_plan.count("THEN transform(transform(array(from_json(") == 1
    assert physical_plan.count("from_json(") == 2 and count_shuffles(physical_plan) == 0


def test_spread_skips_repartition_when_parallelism_is_sufficient(spark):
    df = spark.range(1000)
    assert spread(df) is df
    assert_rows_equal(spread(df.coalesce(1)), collect_rows(df))


@pytest.mark.parametrize("name", ["top_skus", "recent_events"])
def test_top_n_query_avoids_full_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and ") Sort" not in plan(name)
