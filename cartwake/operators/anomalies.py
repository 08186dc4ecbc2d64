"""Anomaly detection for spikes and drops in hourly traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from cartwake.functions.times import DAY, HOUR, slot, time_bucket_start
from cartwake.operators.staging import is_valid_event
from cartwake.plans.lineage import materialize
from cartwake.schema import EVENT_TYPES

_HOURS_PER_DAY = DAY // HOUR


def hourly_anomalies(history: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Return hourly counts per event type, with z-scores against the same hour on previous days.

    ``history`` is unfiltered. The ingestion times of all its rows set the date range, so that clock
    skew cannot extend the report, but only valid events are counted. Hours without events are
    filled with 0, since a drop to zero is the most important anomaly.
    """
    counts = materialize(
        history.groupBy(
            when(is_valid_event(), slot("event_at", HOUR)).alias("hour_number"),
            when(is_valid_event(), col("event_type")).alias("event_type"),
        ).agg(
            F.count("*").alias("event_count"),
            F.min("ingested_at").alias("first_arrival"),
            F.max("ingested_at").alias("last_arrival"),
        )
    )
    bounds = counts.agg(
        (slot(F.min("first_arrival"), DAY) * _HOURS_PER_DAY).alias("first_hour"),
        ((slot(F.max("last_arrival"), DAY) + 1) * _HOURS_PER_DAY - 1).alias(
            "last_hour"
        ),
    )
    series = (
        bounds.withColumn("hour_number", explode(sequence("first_hour", "last_hour")))
        .withColumn("event_type", explode(lit(list(EVENT_TYPES))))
        .join(counts, ["hour_number", "event_type"], "left")
        .fillna(0, ["event_count"])
    )
    hour = col("hour_number")
    count = col("event_count")
    same_hour_window = Window.partitionBy(
        "event_type", pmod(hour, lit(_HOURS_PER_DAY))
    ).orderBy(hour)
    baseline_window = same_hour_window.rowsBetween(-baseline_days, -1)
    expected = avg(count).over(baseline_window)
    scored = series.select(
        time_bucket_start(hour, HOUR).alias("hour"),
        "event_type",
        count,
        expected.alias("expected"),
        try_divide(count - expected, stddev_samp(count).over(baseline_window)).alias(
            "z_score"
        ),
        F.count(count).over(baseline_window).alias("days_before"),
    )
    return scored.filter(col("days_before") == baseline_days).drop("days_before")
