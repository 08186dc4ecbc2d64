"""Incremental loads that append or upsert new data instead of rebuilding tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, when

from cartwake.functions.money import TOTAL_TYPE, to_dollars
from cartwake.functions.times import utc_date
from cartwake.operators.funnels import STEP_FLAGS, user_journeys
from cartwake.operators.sales import daily_sku_sales
from cartwake.operators.staging import stage_events
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.sources.merging import compact_if_due
from cartwake.sources.raw import RawTable
from cartwake.sources.versioned import Snapshot, VersionedTable
from cartwake.sources.warehouse import Warehouse

JOURNEYS_TABLE = "user_journeys"

# Users are hashed to this many partitions, so that a small increment reads only a few of them.
_USER_BUCKETS = 16


def stage_new_events(warehouse: Warehouse, raw: RawTable) -> Snapshot:
    """Append raw rows ingested since the last run to ``staged_events``, partitioned by event date.

    Late-arriving events go to the partition for their event date. No existing file is rewritten.
    """
    table = warehouse.staged_events()
    snapshot = table.snapshot()
    new_rows, progress = raw.arrivals_after(snapshot.progress)
    staged = stage_events(new_rows).withColumn("event_date", utc_date("event_at"))
    return snapshot.append(table.clustered(staged), progress)


def describe_staging(snapshot: Snapshot) -> DataFrame:
    """Return the row count, rows added by this run and latest ingestion time per event date."""
    return (
        snapshot.read(with_version=True)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(col("version") == snapshot.version).alias("added"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def get_written_snapshot(snapshot: Snapshot) -> Snapshot:
    """Restrict a snapshot to the folders its run wrote, so summarizing it avoids a full scan."""
    return snapshot.only(
        lambda partition: int(partition["version"]) == snapshot.version
    )


def upsert_user_journeys(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert staged events into ``user_journeys`` and return it with this merge's ``change``.

    Only new users and users with a newly set flag are written. Flags never decrease, so a user's
    rows are aggregated with ``max`` on read and on merge, which makes the upsert idempotent.
    """
    table = _get_journeys_table(warehouse)
    compact_if_due(table, combine=_aggregate_journeys)
    snapshot = table.snapshot()
    bucket = pmod(F.hash("user_id"), lit(_USER_BUCKETS))
    incoming = materialize(user_journeys(events).withColumn("bucket", bucket))
    users = broadcast_if_small(incoming.select(col("user_id").alias("active")))
    existing = (
        snapshot.touched_by(incoming)
        .read()
        .join(users, expr("user_id <=> active"), "semi")
    )

    has_new_flag = reduce(
        or_, (F.max(f) > F.max(when(col("is_stored"), col(f))) for f in STEP_FLAGS)
    )
    change = when(~F.max("is_stored"), "inserted").when(has_new_flag, "updated")
    changed_rows = (
        _union_for_merge(existing, incoming)
        .groupBy("user_id", "bucket")
        .agg(*(F.max(flag).alias(flag) for flag in STEP_FLAGS), change.alias("change"))
        .filter("change IS NOT NULL")
    )
    merged = snapshot.append(table.clustered(changed_rows))
    latest_change = when(col("version") == merged.version, col("change"))
    journeys = _aggregate_journeys(
        merged.read(with_version=True).withColumn("change", latest_change)
    )
    return journeys.drop("bucket").fillna("unchanged", ["change"])


def read_user_journeys(warehouse: Warehouse) -> DataFrame:
    """Return each user's current funnel step flags."""
    return _aggregate_journeys(_get_journeys_table(warehouse).read()).drop(
        "bucket", "change"
    )


def _get_journeys_table(warehouse: Warehouse) -> VersionedTable:
    flags = ", ".join(f"{flag} INT" for flag in STEP_FLAGS)
    schema = f"user_id STRING, {flags}, change STRING, bucket INT"
    return VersionedTable(
        warehouse.spark, warehouse.path(JOURNEYS_TABLE), schema, ["bucket"]
    )


def _aggregate_journeys(journeys: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in (*STEP_FLAGS, "change"))
    return journeys.groupBy("user_id", "bucket").agg(*max_exprs)


def upsert_daily_sku_sales(
    warehouse: Warehouse, events: DataFrame, batch_id: str
) -> Snapshot:
    """Upsert staged events into ``daily_sku_sales``, restating past days for late orders.

    Only date partitions with new orders are read and rewritten. ``batch_id`` is the idempotency
    key: a batch that has already been merged is skipped. Totals are stored unrounded, so any
    number of incremental merges gives the same result as a full rebuild.
    """
    schema = (
        f"sale_date DATE, sku STRING, orders BIGINT, total {TOTAL_TYPE}, change STRING"
    )
    path = warehouse.path("daily_sku_sales")
    table = VersionedTable(warehouse.spark, path, schema, ["sale_date"])
    snapshot = table.snapshot()
    progress_key = f"merged:{batch_id}"
    if progress_key in snapshot.progress:
        return snapshot

    sales = materialize(daily_sku_sales(events))
    affected = snapshot.touched_by(sales)
    is_new = ~F.max("is_stored")
    is_unchanged = F.min("is_stored")
    change = (
        when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    merged = (
        _union_for_merge(affected.read(), sales)
        .groupBy("sale_date", "sku")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("total").alias("total"),
            change.alias("change"),
        )
    )
    return affected.replace(table.clustered(merged), {progress_key: True})


def describe_sales(snapshot: Snapshot) -> DataFrame:
    """Return the merged sales table with rounded revenue and that merge's ``change`` per row."""
    change = when(col("version") == snapshot.version, col("change")).otherwise(
        "unchanged"
    )
    revenue = to_dollars(col("total"))
    return snapshot.read(with_version=True).select(
        "sale_date", "sku", "orders", revenue.alias("revenue"), change.alias("change")
    )


def _union_for_merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union existing and incoming rows for a ``groupBy``, which is null-safe, unlike a join."""
    flagged = existing.drop("change").withColumn("is_stored", lit(True))
    return flagged.unionByName(incoming.withColumn("is_stored", lit(False)))
