"""Exact quantiles of groups of any size, without sorting or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from cartwake.plans.lineage import broadcast_if_small
from cartwake.session import HOT_KEY_ROWS

_BINS_PER_LOG_UNIT = 32
_BINS_PER_RANGE = 4096


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per key, with each nearest-rank percentile in a ``p<percent>`` column.

    A histogram locates the value range containing each target rank. Ranges are refined until each
    has one distinct value or few enough rows for a task, and only those ranges are sorted.
    ``df`` is scanned once per pass, so it should be materialized. Keys and values must not be null,
    and values must be integers or decimals.
    """
    value = col(value_col)
    low = col("low")
    high = col("high")
    log_bin = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    total_rows = F.sum("rows").over(Window.partitionBy(key))
    bins = (
        _histogram(df, [key], log_bin, value)
        .withColumn("total", total_rows)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", expr("(total * percent + 99) div 100"))
    )
    needs_split = True
    sort_limit = HOT_KEY_ROWS.of(df.sparkSession)
    while needs_split:
        ranges = broadcast_if_small(_find_rank_bin(bins, key))
        needs_split = not ranges.filter(
            (col("rows") > sort_limit) & (low < high)
        ).isEmpty()
        fraction = try_divide((value - low).cast("double"), (high - low).cast("double"))
        bin_expr = floor(fraction * _BINS_PER_RANGE) if needs_split else value
        in_range = (
            df.select(key, value_col).join(ranges, key).filter(value.between(low, high))
        )
        bins = _histogram(in_range, [key, "percent", "rank"], bin_expr, value)

    quantile_exprs = [
        F.min(when(col("percent") == p, low)).alias(f"p{p}") for p in percents
    ]
    return _find_rank_bin(bins, key).groupBy(key).agg(*quantile_exprs)


def _histogram(
    df: DataFrame, keys: list[str], bin_expr: Column, value: Column
) -> DataFrame:
    return df.groupBy(*keys, bin_expr.alias("bin")).agg(
        count("*").alias("rows"), F.min(value).alias("low"), F.max(value).alias("high")
    )


def _find_rank_bin(bins: DataFrame, key: str) -> DataFrame:
    """Return the bin containing ``rank``, and the rank within it, for each key and percent."""
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(key, "percent").orderBy("bin")
    )
    rank_in_bin = col("rank") - cumulative_rows + col("rows")
    ranked = bins.select(
        key, "percent", "low", "high", "rows", rank_in_bin.alias("rank")
    )
    return ranked.filter(col("rank").between(1, col("rows")))
