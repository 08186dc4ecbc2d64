"""Queries that build, validate and update the warehouse's derived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.functions.times import timestamp_literal
from cartwake.jobs import compaction, erasure, incremental, models, recovery
from cartwake.operators import delivery, prices, quality, sessions, staging
from cartwake.plans.lineage import literal_dataframe
from cartwake.queries._inputs import FIRST_LOAD_UNTIL, history, payloads, raw_table
from cartwake.schema import ORDER
from cartwake.sources.raw import STORED
from cartwake.sources.tables import read_table
from cartwake.sources.warehouse import Warehouse


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and filter raw rows into typed events, registered as the temp view ``stg_events``."""
    staged = staging.stage_events(payloads(spark, data_dir))
    staged.createOrReplaceTempView(quality.STAGING_VIEW)
    return spark.table(quality.STAGING_VIEW)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``staging.stg_events``, rebuild the funnel table from it and return that table."""
    return models.build_models(Warehouse.scratch(spark), raw_table(spark, data_dir))


def models_between_builds(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Query both models through the catalog after a build, append, compaction and rebuild."""
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "raw_events")
    landing = warehouse.landing()
    is_first_load = col("ingested_at") < timestamp_literal(cutoff)
    recovery.import_raw_events(landing, raw.filter(is_first_load), "first")
    models.build_models(warehouse, landing)
    phases = {"built": models.describe_models(spark)}
    recovery.import_raw_events(landing, raw.filter(~is_first_load), "second")
    phases["appended"] = models.describe_models(spark)
    compaction.compact_raw_events(landing)
    phases["compacted"] = models.describe_models(spark)

    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    models.attach_models(reopened_warehouse)
    models.build_models(reopened_warehouse, reopened_warehouse.landing())
    phases["rebuilt"] = models.describe_models(reopened_warehouse.spark)
    schema = ", ".join(
        ["phase STRING", *(f"{name} BIGINT" for name in phases["built"].asDict())]
    )
    return literal_dataframe(
        spark, [(phase, *row) for phase, row in phases.items()], schema
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table and event history, then erase users confirmed as bots from both."""
    warehouse = Warehouse.scratch(spark)
    landing = warehouse.landing()
    history_table = warehouse.event_history()
    recovery.import_raw_events(
        landing, read_table(spark, data_dir, "raw_events"), "raw_events"
    )
    recovery.import_event_history(
        history_table, read_table(spark, data_dir, "event_history"), "history"
    )
    bots = erasure.get_confirmed_bots(read_table(spark, data_dir, "user_reviews"))
    raw_report = (
        erasure.erase_users(landing, bots)
        .filter(col("outcome") == STORED)
        .drop("outcome")
    )
    history_report = erasure.erase_users(history_table, bots).select(
        lit("event_history"), "*"
    )
    return raw_report.select(lit("raw_events").alias("table_name"), "*").union(
        history_report
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check on the staged events and their funnel."""
    return quality.model_quality_report(staging.stage_events(payloads(spark, data_dir)))


def incremental_staging(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Stage raw rows in two incremental runs and report what the second added per event date."""
    warehouse = Warehouse.scratch(spark)
    incremental.stage_new_events(warehouse, raw_table(spark, data_dir, cutoff))
    second_run = incremental.stage_new_events(warehouse, raw_table(spark, data_dir))
    return incremental.describe_staging(second_run)


def upsert_user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's funnel flags from the history, then upsert from the raw events."""
    warehouse = Warehouse.scratch(spark)
    raw = payloads(spark, data_dir)
    incremental.upsert_user_journeys(warehouse, history(spark, data_dir))
    new_events = staging.stage_events(raw, ["user_id", "event_type"])
    return incremental.upsert_user_journeys(warehouse, new_events)


def upsert_daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily sales per SKU from the history, then upsert from the raw table's orders."""
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "raw_events")
    incremental.upsert_daily_sku_sales(
        warehouse, history(spark, data_dir), "event_history"
    )
    new_orders = staging.stage_events(staging.prefilter_by_event_type(raw, ORDER))
    merged = incremental.upsert_daily_sku_sales(warehouse, new_orders, "raw_events")
    return incremental.describe_sales(merged)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event history and store each event with its delivery count."""
    table = Warehouse.scratch(spark).table("distinct_events")
    return table.replace(delivery.deduplicate_events(history(spark, data_dir)))


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the session fact table with each session's time span, funnel steps and revenue."""
    table = Warehouse.scratch(spark).table("fct_sessions")
    return table.replace(sessions.session_facts(history(spark, data_dir)))


def sku_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SKU price history dimension table from the prices observed in events."""
    table = Warehouse.scratch(spark).table("dim_sku_prices")
    return table.replace(prices.sku_price_periods(history(spark, data_dir)))
