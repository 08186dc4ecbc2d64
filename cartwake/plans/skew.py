"""Mitigate data skew from hot keys and low parallelism from inputs with very few files."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when, xxhash64

from cartwake.session import HOT_KEY_ROWS, TASK_ROWS

_BUCKETS = 2**16
_SKEW_FACTOR = 4
_SPREAD = 4


class SizedDataFrame(NamedTuple):
    """A DataFrame with an approximate row count that sets its number of shuffle partitions.

    AQE sizes partitions by compressed bytes, so one can hold many millions of similar rows, and it
    never adds partitions. The count is left to AQE only when all rows fit in one task.
    """

    rows: DataFrame
    size: int

    def by_hash(self, *keys: Column | str) -> DataFrame:
        return self.rows.repartition(*self._tasks(), *keys)

    def by_range(self, *sort_cols: Column | str) -> DataFrame:
        return self.rows.repartitionByRange(*self._tasks(), *sort_cols)

    def _tasks(self) -> list[int]:
        spark = self.rows.sparkSession
        min_tasks = self.size / TASK_ROWS.of(spark)
        cores = spark.sparkContext.defaultParallelism
        return [cores * math.ceil(min_tasks / cores)] if min_tasks > 1 else []


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (``None`` if there are no hot keys)."""
    regular, hot = split_hot_keys_with_counts(df, keys)
    return regular.rows, hot.rows if hot else None


def split_hot_keys_with_counts(
    df: DataFrame, keys: Sequence[str]
) -> tuple[SizedDataFrame, SizedDataFrame | None]:
    """Split like ``split_hot_keys`` and include the row count of each part.

    One pass over the key columns counts rows per hash bucket instead of per key, which bounds the
    shuffle and result sizes. A key is hot if its bucket is both large and well above average.
    """
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    is_large = col("count") > HOT_KEY_ROWS.of(df.sparkSession)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    total, large_buckets = bucket_counts.agg(
        F.sum("count"), collect_list(when(is_large, struct("bucket", "count")))
    ).first()
    hot_buckets = {
        bucket_id: count
        for bucket_id, count in large_buckets
        if count > _SKEW_FACTOR * total / _BUCKETS
    }
    if not hot_buckets:
        return SizedDataFrame(df, total or 0), None
    is_hot = bucket.isin(*hot_buckets)
    hot_count = sum(hot_buckets.values())
    return SizedDataFrame(df.filter(~is_hot), total - hot_count), SizedDataFrame(
        df.filter(is_hot), hot_count
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by high-cardinality keys without overloading any single task.

    Row count sets the partitions for regular keys. Hot keys are pre-aggregated before the shuffle.
    """
    regular, hot = split_hot_keys_with_counts(df, keys)
    result = regular.by_hash(*keys).groupBy(*keys).agg(*aggregates)
    return result.union(hot.rows.groupBy(*keys).agg(*aggregates)) if hot else result


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that leaves most cores idle, ahead of expensive per-row work.

    Spark reads a few megabytes in one task, even if they decompress to JSON that takes seconds to
    parse. A table that already has enough partitions is not shuffled.
    """
    num_partitions = df.rdd.getNumPartitions() * _SPREAD
    return (
        df.repartition(num_partitions)
        if 0 < num_partitions <= df.rdd.context.defaultParallelism
        else df
    )
