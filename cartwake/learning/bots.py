"""Bot detection: score users for automated behaviour so that funnels can exclude them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    count,
    dense_rank,
    exp,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    stddev_pop,
    struct,
)

from cartwake.functions.times import DAY, HOUR, slot
from cartwake.operators.staging import filter_not_null
from cartwake.operators.users import peak_pace
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.skew import SizedDataFrame, aggregate_by, split_hot_keys_with_counts

# Automation signals: event rate, distinct SKUs and active hours.
BOT_SIGNALS = ("events_per_minute", "skus_per_day", "hours_per_day")

# Lower bound on the standard deviation, in log units, so that small differences do not produce
# large z-scores in a low-variance population.
_MIN_DEVIATION = 0.35


def score_bot_likelihood(events: DataFrame, threshold: float = 5.5) -> DataFrame:
    """Return each user's peak signal values, a ``score`` from 0 to 1, and ``is_bot``.

    Scoring is unsupervised. The score is a sigmoid of the Euclidean norm of the user's positive
    z-scores on the log-transformed signals, and is 0.5 when that norm equals ``threshold``. It
    ranks users but is not a calibrated probability.
    """
    users = materialize(_compute_signals(events))
    log_signals = [log(name) for name in BOT_SIGNALS]
    moments = users.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_signals)
    ).first()
    clipped_z_scores = (
        greatest((col - (mean or 0.0)) / max(stddev or 0.0, _MIN_DEVIATION), lit(0.0))
        for col, (mean, stddev) in zip(log_signals, moments, strict=True)
    )
    distance = sqrt(sum(z**2 for z in clipped_z_scores))
    scored = users.withColumn("score", 1 / (1 + exp(2 * (threshold - distance))))
    return scored.withColumn("is_bot", F.col("score") >= 0.5)


def drop_bot_events(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop events from users flagged by ``score_bot_likelihood``. Anonymous events are kept."""
    return events.join(
        broadcast_if_small(scores.filter("is_bot").select("user_id")),
        "user_id",
        "left_anti",
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    """Compute the bot signals, one row per user.

    Partitions are sized by row count because a user's events rarely share a day and SKU.
    """
    hour_of_day = pmod(slot("event_at", HOUR), lit(DAY // HOUR)).cast("int")
    activity = filter_not_null(events, "user_id", "event_at").select(
        "user_id",
        slot("event_at", DAY).alias("day"),
        "sku",
        call_function("shiftleft", lit(1), hour_of_day).alias("hours"),
    )
    regular, hot = split_hot_keys_with_counts(activity, ["user_id"])
    peaks = SizedDataFrame(
        _compute_daily_peaks(_daily_activity_by_sort(regular.by_hash("user_id"))),
        regular.size,
    )
    if hot:
        hot_peaks = _compute_daily_peaks(_daily_activity_by_aggregation(hot.rows))
        peaks = SizedDataFrame(
            peaks.rows.unionByName(hot_peaks), regular.size + hot.size
        )
    rates = peak_pace(events).selectExpr(
        "user_id", "events", "peak_events AS events_per_minute"
    )
    return (
        SizedDataFrame(rates, peaks.size)
        .by_hash("user_id")
        .join(peaks.by_hash("user_id"), "user_id")
    )


def _daily_activity_by_sort(activity: DataFrame) -> DataFrame:
    """Compute running distinct ``skus`` and the ``hours`` bitmask per user and day in one sort."""
    window = Window.partitionBy("user_id", "day").orderBy("sku")
    return activity.select(
        "user_id",
        dense_rank().over(window).cast("long").alias("skus"),
        bit_or("hours").over(window).alias("hours"),
    )


def _daily_activity_by_aggregation(activity: DataFrame) -> DataFrame:
    """Aggregate daily distinct ``skus`` and ``hours`` for hot keys that could overload one task."""
    hours_mask = bit_or("hours").alias("hours")
    by_sku = aggregate_by(activity, ["user_id", "day", "sku"], hours_mask)
    return by_sku.groupBy("user_id", "day").agg(count("*").alias("skus"), hours_mask)


def _compute_daily_peaks(daily_activity: DataFrame) -> DataFrame:
    return daily_activity.groupBy("user_id").agg(
        F.max("skus").alias("skus_per_day"),
        F.max(bit_count("hours")).alias("hours_per_day"),
    )
