"""Models trained on the event history. Evaluation metrics are logged and saved with each model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.learning import (
    bots,
    embeddings,
    forecast,
    propensity,
    recommendations,
    returning,
    segments,
)
from cartwake.operators import funnels
from cartwake.queries._inputs import FORECAST_START, TRAINING_CUTOFF, history
from cartwake.sources.warehouse import Warehouse


def session_order_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the order probability at first view for each session from the cutoff onward."""
    events = history(spark, data_dir)
    return propensity.session_order_propensity(Warehouse.scratch(spark), events, cutoff)


def shopper_return_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each shopper known at the cutoff returns within two weeks."""
    events = history(spark, data_dir)
    return returning.shopper_return_model(Warehouse.scratch(spark), events, cutoff)


def sku_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per shopper, excluding those they had seen by the cutoff."""
    events = history(spark, data_dir)
    return recommendations.recommend_skus(Warehouse.scratch(spark), events, cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by views, cart adds, orders and spend."""
    return segments.shopper_segments(Warehouse.scratch(spark), history(spark, data_dir))


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly event counts per type from prior weeks, alongside the actuals."""
    events = history(spark, data_dir)
    return forecast.hourly_traffic_forecast(Warehouse.scratch(spark), events, start)


def sku_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on browsing sequences and store them for similarity search."""
    table = Warehouse.scratch(spark).table("sku_embeddings")
    return table.replace(embeddings.sku_embeddings(history(spark, data_dir)))


def bot_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's bot likelihood from event rate, browsing breadth and active hours."""
    return bots.score_bot_likelihood(history(spark, data_dir))


def human_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel excluding likely bots, whose sessions rarely convert."""
    events = history(spark, data_dir)
    human_events = bots.drop_bot_events(events, bots.score_bot_likelihood(events))
    return funnels.conversion_funnel(human_events, key="session_id", many_keys=True)
