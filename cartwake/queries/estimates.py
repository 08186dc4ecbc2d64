"""Approximate queries over the event history that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import sketches
from cartwake.queries._inputs import history
from cartwake.sources.tables import read_table
from cartwake.sources.warehouse import Warehouse


def approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily funnel totals from user sketches."""
    return sketches.approx_daily_funnel(history(spark, data_dir))


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audience sketch per SKU and day, then estimate weekly viewers from those alone."""
    table = Warehouse.scratch(spark).table("daily_audiences")
    return sketches.weekly_reach(
        table.replace(sketches.daily_audiences(history(spark, data_dir)))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise viewer overlap of the twenty most viewed products."""
    return sketches.approx_audience_overlap(history(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion latency quantiles to help choose streaming watermark delays."""
    return sketches.approx_latency_quantiles(
        read_table(spark, data_dir, "event_history")
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, sessions and SKUs in over 0.5% of all rows without counting every value."""
    return sketches.heavy_hitter_keys(read_table(spark, data_dir, "event_history"))
