"""Erase user data from stored tables and reconcile the row counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    max_by,
    struct,
    zeroifnull,
)

from cartwake.functions.payloads import parse_event_sql
from cartwake.functions.times import utc_date
from cartwake.operators.staging import filter_not_null
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.sources.raw import LandingTable
from cartwake.sources.versioned import RESTATED, Snapshot, VersionedTable

log = logging.getLogger(__name__)

AUTOMATED = "automated"
HUMAN = "human"


class ErasureError(RuntimeError):
    """Raised when an erasure fails verification and should be rerun."""


def get_confirmed_bots(reviews: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose latest conclusive review has an automated verdict.

    Ties are broken by the highest ``review_id``.
    """
    conclusive_reviews = filter_not_null(reviews, "user_id").filter(
        col("verdict").isin(AUTOMATED, HUMAN)
    )
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
    verdicts = conclusive_reviews.groupBy("user_id").agg(
        latest_verdict.alias("verdict")
    )
    return verdicts.filter(col("verdict") == AUTOMATED).select("user_id")


def erase_users(table: VersionedTable, users: DataFrame) -> DataFrame:
    """Delete all rows for the given ``user_id`` values from a raw or typed events table.

    For raw tables, the users' quarantined messages are also deleted. Only affected partitions are
    rewritten, and they are committed atomically after the row count is verified. Returns the
    ``erased`` count and the post-erasure ``kept`` and ``kept_users`` counts per partition and
    ``ingest_date``.

    Superseded files are deleted only if they were written through this ``table`` instance. Files
    from other runs are left in place, so the erasure is complete only once ``table.superseded()``
    is empty.
    """
    users_to_erase = broadcast_if_small(
        filter_not_null(users, "user_id")
        .selectExpr("user_id", "true AS is_listed")
        .distinct()
    )
    snapshot = table.snapshot()
    group_keys = list(dict.fromkeys([*table.partition_by, "ingest_date"]))
    grouped = _flag_rows_to_erase(snapshot, users_to_erase).groupBy(group_keys)
    counts_before = materialize(grouped.agg(count("is_listed").alias("erased")))
    affected_snapshot = snapshot.touched_by(counts_before.filter("erased > 0"))
    if affected_snapshot.folders:
        erased_count = counts_before.agg(F.sum("erased")).first()[0]
        _rewrite_without_users(
            affected_snapshot,
            users_to_erase,
            affected_snapshot.read().count() - erased_count,
        )

    grouped = _flag_rows_to_erase(table.snapshot(), users_to_erase).groupBy(group_keys)
    counts_after = materialize(
        grouped.agg(
            count("*").alias("kept"),
            count_distinct("user_id").alias("kept_users"),
            count("is_listed").alias("remaining"),
        )
    )
    if not counts_after.filter("remaining > 0").isEmpty():
        raise ErasureError(
            f"Rows of listed users have reached {table.path} during the erasure"
        )
    table.discard_own_folders()
    if superseded_folders := table.superseded():
        log.warning(
            "%d superseded folders of %s may still hold erased rows",
            len(superseded_folders),
            table.path,
        )
    report = counts_before.join(
        counts_after,
        [counts_before[key].eqNullSafe(counts_after[key]) for key in group_keys],
        "left",
    )
    count_cols = (
        zeroifnull(name).alias(name) for name in ("erased", "kept", "kept_users")
    )
    return report.select(*(counts_before[key] for key in group_keys), *count_cols)


def _flag_rows_to_erase(snapshot: Snapshot, users_to_erase: DataFrame) -> DataFrame:
    """Return all rows with ``user_id``, ``ingest_date`` and an ``is_listed`` deletion flag."""
    df = snapshot.read().withColumn("ingest_date", utc_date("ingested_at"))
    if isinstance(snapshot.table, LandingTable):
        event = expr(
            parse_event_sql("coalesce(event_json, string(payload))", ["user_id"])
        )
        df = df.withColumn("event", event).select("*", "event.user_id")
    return df.join(users_to_erase, "user_id", "left")


def _rewrite_without_users(
    snapshot: Snapshot, users_to_erase: DataFrame, expected_count: int
) -> None:
    table = snapshot.table
    retained_df = (
        _flag_rows_to_erase(snapshot, users_to_erase)
        .filter("is_listed IS NULL")
        .select(snapshot.read().columns)
    )
    with table.draft(retained_df, RESTATED) as draft:
        if (written_count := draft.read().count()) != expected_count:
            raise ErasureError(
                f"Expected to keep {expected_count} rows, but wrote {written_count}"
            )
        table.commit(draft, snapshot, replaces=snapshot.folders)
