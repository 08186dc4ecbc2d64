"""Retention model: predict which existing shoppers will return."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, log1p, when

from cartwake.functions.times import (
    DAY,
    WEEK,
    timestamp_literal,
    to_micros,
    micros_between,
)
from cartwake.learning.classifier import Classifier
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import materialize
from cartwake.schema import ORDER
from cartwake.sources.warehouse import Warehouse

MODEL = "shopper_return"


def shopper_return_model(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: datetime,
    horizon: timedelta = 2 * WEEK,
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within ``horizon``.

    The horizon is counted in whole days. Training uses a window one horizon earlier, so its labels
    are known at the cutoff. Later events only determine the ``returned`` label for evaluation.
    """
    day = floor(
        micros_between(timestamp_literal(cutoff), "event_at") / to_micros(DAY)
    ).alias("day")
    user_days = materialize(
        filter_not_null(events, "user_id", "event_at")
        .groupBy("user_id", day)
        .agg(count("*").alias("events"), count_if(is_type(ORDER)).alias("orders"))
    )
    model = Classifier(warehouse, MODEL, _build_features(), "returned")
    model.fit(
        _build_user_examples(
            user_days.withColumn("day", col("day") + horizon.days), horizon.days
        )
    )
    users = materialize(_build_user_examples(user_days, horizon.days))
    scored = model.score(users).select("user_id", "returned", "score")
    model.report(scored)
    return scored


def _build_user_examples(user_days: DataFrame, horizon_days: int) -> DataFrame:
    """Build user features from before day 0 and the ``returned`` label from the horizon window."""
    day = col("day")
    before_cutoff = day < 0
    examples = user_days.groupBy("user_id").agg(
        count_if(before_cutoff).alias("active_days"),
        count_if(before_cutoff & (day >= -horizon_days)).alias("recent_days"),
        (-F.max(when(before_cutoff, day))).alias("days_since_last"),
        (-F.min(day)).alias("days_since_first"),
        F.sum(when(before_cutoff, col("events"))).alias("events"),
        F.sum(when(before_cutoff, col("orders"))).alias("orders"),
        F.max(day.between(0, horizon_days - 1)).alias("returned"),
    )
    return examples.filter("active_days > 0")


def _build_features() -> list[Column]:
    day_columns = ("active_days", "recent_days", "days_since_last", "days_since_first")
    return [log1p(name) for name in (*day_columns, "events", "orders")]
