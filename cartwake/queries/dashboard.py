"""Dashboard metrics computed directly from the raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.jobs.dashboard import describe_refresh, refresh_dashboard
from cartwake.operators import dashboard, funnels
from cartwake.queries._inputs import DASHBOARD_AS_OF, payloads, raw_table
from cartwake.sources.tables import read_table
from cartwake.sources.warehouse import Warehouse


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return dashboard.total_events(read_table(spark, data_dir, "raw_events"))


def raw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel over all raw rows, without the staging filter."""
    return dashboard.raw_funnel(payloads(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw funnel to one row per stage for charting, each as a share of the first."""
    return funnels.funnel_stages(raw_funnel(spark, data_dir))


def hourly_event_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_AS_OF
) -> DataFrame:
    """Count events by hour and type, starting 24 hours before ``as_of``."""
    return dashboard.hourly_event_counts(payloads(spark, data_dir), as_of)


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by order revenue."""
    return dashboard.top_skus(read_table(spark, data_dir, "raw_events"))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recently ingested events."""
    return dashboard.recent_events(read_table(spark, data_dir, "raw_events"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one KPI row: event count, funnel, display labels and whether any data exists."""
    return dashboard.kpi_summary(payloads(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_AS_OF
) -> DataFrame:
    """Write all five panels in one step and return each panel's row count and control total."""
    refresh = refresh_dashboard(
        Warehouse.scratch(spark), raw_table(spark, data_dir), as_of
    )
    return describe_refresh(refresh)
