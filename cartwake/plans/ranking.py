"""Per-group and global row ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    row_number,
    spark_partition_id,
)

from cartwake.plans.lineage import materialize


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank in ``place``.

    Spark pushes the per-group limit below the shuffle.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def rank_globally(
    df: DataFrame, order_by: Sequence[Column | str], weight: str = "1"
) -> DataFrame:
    """Add each row's global rank (``place``), ``running_weight`` and ``total_weight``.

    ``weight`` is a column name or SQL expression. An unpartitioned window would run in one task,
    so the data is range-partitioned and each partition is offset by the totals of the preceding
    ones. One row per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    weight_sum = F.sum(expr(weight))
    totals = sorted(
        with_partition_id.groupBy("_range").agg(count("*"), weight_sum).collect()
    )
    partition_ids, counts, weights = zip(*totals or [(0, 0, 0)], strict=True)

    def partition_offset(partition_totals: Sequence) -> Column:
        offsets = list(accumulate(partition_totals[:-1], initial=0))
        return map_from_arrays(lit(list(partition_ids)), lit(offsets))[col("_range")]

    window = Window.partitionBy("_range").orderBy(*order_by)
    return with_partition_id.select(
        *df.columns,
        (partition_offset(counts) + row_number().over(window)).alias("place"),
        (partition_offset(weights) + weight_sum.over(window)).alias("running_weight"),
        lit(sum(weights)).alias("total_weight"),
    )
