"""Conversion funnels over the event history."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import funnels
from cartwake.queries._inputs import history
from cartwake.sources.tables import read_table


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stages each user has ever reached."""
    return funnels.user_journeys(history(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-to-cart and purchase rates across visitors."""
    return funnels.conversion_funnel(history(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel over sessions instead of users."""
    return funnels.conversion_funnel(
        history(spark, data_dir), key="session_id", many_keys=True
    )


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel per day to track conversion over time."""
    return funnels.daily_funnel(history(spark, data_dir))


def sku_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel per product, including listed products with no views."""
    return funnels.sku_funnel(
        history(spark, data_dir), read_table(spark, data_dir, "price_list")
    )


def price_band_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel per price band."""
    return funnels.price_band_funnel(history(spark, data_dir))


def new_vs_returning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion in users' first-day sessions with their later sessions."""
    return funnels.new_vs_returning_funnel(history(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who view, add to cart and order one product, in sequence, within 24 hours."""
    return funnels.ordered_funnel(history(spark, data_dir))
