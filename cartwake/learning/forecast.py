"""Forecast a week of hourly traffic for capacity planning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from cartwake.functions.times import (
    HOUR,
    WEEK,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_timestamp,
)
from cartwake.learning.reports import report_metrics
from cartwake.plans.lineage import materialize
from cartwake.schema import EVENT_TYPES
from cartwake.sources.warehouse import Warehouse

MODEL_NAME = "traffic_forecast"
_HOURS_PER_WEEK = WEEK // HOUR


def hourly_traffic_forecast(
    warehouse: Warehouse, events: DataFrame, start: datetime, weeks: int = 7
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts by event type for the week from ``start``.

    Traffic has daily and weekly seasonality shared by all event types. Each forecast is the mean
    traffic for that hour of the week over the preceding ``weeks``, multiplied by the type's share
    of all traffic. Mean absolute error is reported for both the forecast and a baseline that
    predicts each type's overall hourly mean.
    """
    event_at = col("event_at")
    offset = col("offset")
    count = col("count")
    start_ts = timestamp_literal(start)
    in_range = (event_at >= shift_timestamp(start_ts, -weeks * WEEK)) & (
        event_at < shift_timestamp(start_ts, WEEK)
    )
    hours_from_start = floor(
        micros_between(start_ts, event_at) / to_micros(HOUR)
    ).alias("offset")
    counts = materialize(
        events.filter(in_range).groupBy(hours_from_start, "event_type").count()
    )

    history = counts.filter(offset < 0)
    per_hour = history.groupBy(pmod(offset, lit(_HOURS_PER_WEEK)).alias("offset"))
    per_type = history.groupBy("event_type")
    total, min_offset = history.agg(F.sum(count), F.min(offset)).first()
    # With a short history, an hour of the week may have fewer than ``weeks`` observations.
    weeks_observed = greatest(
        floor((offset - (min_offset or 0)) / _HOURS_PER_WEEK), lit(1)
    )
    forecast = col("hour_total") / weeks_observed * col("type_total") / (total or 1)

    predictions = materialize(
        events.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .toDF("offset")
        .withColumn("event_type", explode(lit(list(EVENT_TYPES))))
        .join(per_hour.agg(F.sum(count).alias("hour_total")), "offset", "left")
        .join(per_type.agg(F.sum(count).alias("type_total")), "event_type", "left")
        .join(counts, ["offset", "event_type"], "left")
        .fillna(0)
        .select(
            timestamp_micros(unix_micros(start_ts) + offset * to_micros(HOUR)).alias(
                "hour"
            ),
            "event_type",
            count.alias("actual"),
            forecast.alias("forecast"),
            (col("type_total") / (weeks * _HOURS_PER_WEEK)).alias("flat"),
        )
    )
    errors = predictions.selectExpr(
        "avg(abs(forecast - actual)) AS mean_error",
        "avg(abs(flat - actual)) AS flat_mean_error",
    )
    report_metrics(warehouse, MODEL_NAME, **errors.first().asDict())
    return predictions.drop("flat")
