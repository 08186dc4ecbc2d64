"""Check each named query against its reference SQL and the plan constraints for large tables."""

import re

import pytest

from cartwake.queries import discover_queries
from cartwake.queries.sql import load_statements
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
STATEMENTS = load_statements()

# Queries that switch plans when keys are hot or a join side is too large to broadcast.
SIZE_AWARE = (
    "also_viewed_skus",
    "arrival_disorder",
    "bought_together_sets",
    "burst_users",
    "buyer_rfm",
    "cart_recovery",
    "consumer_lag",
    "erase_users",
    "identity_clusters",
    "ingest_latency",
    "ingest_outages",
    "order_attribution",
    "order_price_audit",
    "ordered_funnel",
    "resume_ingest_from_offsets",
    "step_durations",
)


def test_every_query_has_a_docstring_and_every_statement_has_a_query():
    assert all(query.__doc__ for query in QUERIES.values())
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", SIZE_AWARE)
def test_large_table_plan_matches_reference_sql(spark, odd_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)
