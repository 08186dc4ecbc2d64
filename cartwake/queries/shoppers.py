"""Reports on sessions and users."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import affinity, identity, sessions, users, visits
from cartwake.queries._inputs import history


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with multiple users, SKUs or prices, or with missing or out-of-order steps."""
    return sessions.session_integrity_audit(history(spark, data_dir))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long sessions take from view to cart to order."""
    return sessions.step_durations(history(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session paths through the funnel to show drop-offs and skipped steps."""
    return sessions.session_paths(history(spark, data_dir))


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits per day, including bounces, conversions and duration."""
    return visits.daily_visits(history(spark, data_dir))


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to first order for each weekly cohort of new users."""
    return users.time_to_first_order(history(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained users and buyers for each weekly cohort of new users."""
    return users.weekly_retention(history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new users and daily, 7-day and 28-day active users for each day."""
    return users.rolling_active_users(history(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return users.buyer_rfm(history(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with ten or more events in a minute. These bursts distort counts and revenue."""
    return users.burst_users(history(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs linked by shared sessions so each person or household is counted once."""
    return identity.identity_clusters(history(spark, data_dir))


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shopper to a lookalike with a similar set of viewed products, if one exists."""
    return affinity.similar_shoppers(history(spark, data_dir))
