"""Skew-resistant window functions over each key's rows in time order.

A window partitioned only by user sorts all of a crawler's rows in one task. Here only regular keys
use that plain window, with a single shuffle. A hot key's timeline is split into equal chunks,
whose results are combined using one summary row per chunk. Keys and timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cartwake.functions.times import slot
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.skew import SizedDataFrame, split_hot_keys_with_counts


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Per kind of running aggregate: (aggregate function, function that merges two partial results).
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, _null_safe_add),
}


@dataclass(frozen=True)
class Running:
    """A running min, max or sum per key up to the current row's timestamp; null if no values apply.

    ``ahead`` aggregates from that timestamp onward instead. ``strict`` makes the bound exclusive.
    """

    kind: str
    value: Column
    ahead: bool = False
    strict: bool = False

    def summary(self) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind][0](self.value)

    def over(self, keys: Sequence[str], sort_col: Column) -> Column:
        # Reverse the sort to look ahead, because Spark recomputes a shrinking frame for every row.
        window = Window.partitionBy(*keys).orderBy(
            sort_col.desc() if self.ahead else sort_col
        )
        frame_end = -1 if self.strict else Window.currentRow
        return self.summary().over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    def carried(self, summary: Column, keys: Sequence[str], chunk: Column) -> Column:
        return replace(self, value=summary, strict=True).over(keys, chunk)

    def merged(self, local_value: Column, carry: Column) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind][1](local_value, carry)


@dataclass(frozen=True)
class Following:
    """A key's next row sorted by the ``order`` columns (timestamp first), as a struct of them."""

    order: Sequence[str]

    def summary(self) -> Column:
        return F.min(struct(*self.order))

    def over(self, keys: Sequence[str], sort_col: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(sort_col, *self.order[1:])
        return lead(struct(*self.order)).over(window)

    def carried(self, summary: Column, keys: Sequence[str], chunk: Column) -> Column:
        return lead(summary).over(Window.partitionBy(*keys).orderBy(chunk))

    def merged(self, local_value: Column, carry: Column) -> Column:
        return coalesce(local_value, carry)


_WindowValues = Mapping[str, Running | Following]


def with_timeline_values(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    summarize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **specs: Running | Following,
) -> DataFrame:
    """Add the named window columns over each key's full timeline, plus a ``copies`` count.

    Hot-key rows are deduplicated before sorting, so weight counts by ``copies``.
    ``prepare`` runs just before the windows and ``summarize`` just after them.
    Both can group within a key without an extra shuffle.
    """
    regular, hot = split_hot_keys_with_counts(rows, keys)
    regular_df = prepare(
        regular.by_hash(*keys).withColumn("copies", lit(1).cast("long"))
    )
    window_exprs = {
        name: spec.over(keys, col("_micros")) for name, spec in specs.items()
    }
    result = (
        regular_df.withColumn("_micros", unix_micros(time_col))
        .withColumns(window_exprs)
        .drop("_micros")
    )
    if hot is None:
        return summarize(result)
    hot_df = prepare(hot.rows.groupBy(rows.columns).agg(count("*").alias("copies")))
    running_specs = {
        name: spec for name, spec in specs.items() if isinstance(spec, Running)
    }
    if running_specs:
        hot_df = _with_running_values_by_range(
            SizedDataFrame(hot_df, hot.size), keys, time_col, running_specs
        )
    for name in specs.keys() - running_specs.keys():
        spec = specs[name]
        hot_df = _with_window_values_by_range(
            SizedDataFrame(hot_df, hot.size), keys, spec.order, {name: spec}
        )
    return summarize(result).unionByName(summarize(hot_df))


def with_chunked_window_values(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    **specs: Running | Following,
) -> DataFrame:
    """Add the named window columns, sorting each key's rows in time chunks of at most ``width``.

    Chunks are combined by a window over their summaries, whose size per key is bounded by the
    time range. Without keys, the whole table is treated as one timeline.
    """
    return _combine_across_chunks(
        rows.withColumn("_chunk", slot(time_col, width)), keys, time_col, specs
    )


def _with_running_values_by_range(
    hot: SizedDataFrame,
    keys: Sequence[str],
    time_col: str,
    specs: Mapping[str, Running],
) -> DataFrame:
    """Add running aggregates using equal chunks that may split tied timestamps (a stuck clock).

    Only a chunk's first and last timestamps can span chunks. Each forms its own segment, computed
    from segment summaries alone. All rows between them form one inner segment.
    """
    chunks = _assign_range_chunks(hot, *keys, time_col, xxhash64(*hot.rows.columns))
    chunk_key = [*keys, "_chunk"]
    segment_key = [*keys, "_piece", "_inner"]
    micros = col("_micros")
    segment = col("_piece")
    is_inner = col("_inner")
    with_micros = chunks.withColumn("_micros", unix_micros(time_col))
    bounds = with_micros.groupBy(chunk_key).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last")
    )
    segments = (
        with_micros.join(broadcast_if_small(bounds), chunk_key)
        .withColumn("_inner", (micros > col("_first")) & (micros < col("_last")))
        .withColumn("_piece", when(is_inner, col("_first") + 1).otherwise(micros))
    )
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, spec in specs.items():
        carry_col = f"_carried_{name}"
        local_value = replace(spec, value=when(is_inner, spec.value)).over(
            chunk_key, micros
        )
        exclusive = spec.carried(col(carry_col), keys, segment)
        boundary_value = replace(spec, value=col(carry_col)).over(keys, segment)
        summary_exprs.append(spec.summary().alias(carry_col))
        carry_exprs.append(
            when(is_inner, exclusive).otherwise(boundary_value).alias(carry_col)
        )
        result_exprs.append(
            spec.merged(when(is_inner, local_value), col(carry_col)).alias(name)
        )

    carry_df = (
        segments.groupBy(segment_key)
        .agg(*summary_exprs)
        .select(*segment_key, *carry_exprs)
    )
    joined = segments.join(broadcast_if_small(carry_df), segment_key)
    num_partitions = max(chunks.rdd.getNumPartitions(), 1)
    return joined.repartitionById(num_partitions, "_chunk").select(
        *hot.rows.columns, *result_exprs
    )


def _with_window_values_by_range(
    hot: SizedDataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    specs: _WindowValues,
) -> DataFrame:
    """Add window columns using equal chunks range-partitioned on ``sort_cols``, timestamp first."""
    chunks = SizedDataFrame(_assign_range_chunks(hot, *keys, *sort_cols), hot.size)
    return _combine_across_chunks(
        chunks.by_hash(*keys, "_chunk"), keys, sort_cols[0], specs
    )


def _assign_range_chunks(hot: SizedDataFrame, *sort_cols: Column | str) -> DataFrame:
    return materialize(
        hot.by_range(*sort_cols).withColumn("_chunk", spark_partition_id())
    )


def _combine_across_chunks(
    rows: DataFrame, keys: Sequence[str], time_col: str, specs: _WindowValues
) -> DataFrame:
    chunk_key = [*keys, "_chunk"]
    chunked = rows.withColumn("_micros", unix_micros(time_col))
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, spec in specs.items():
        carry_col = f"_carried_{name}"
        local_value = spec.over(chunk_key, col("_micros"))
        summary_exprs.append(spec.summary().alias(carry_col))
        carry_exprs.append(
            spec.carried(col(carry_col), keys, col("_chunk")).alias(carry_col)
        )
        result_exprs.append(spec.merged(local_value, col(carry_col)).alias(name))

    carry_df = (
        chunked.groupBy(chunk_key).agg(*summary_exprs).select(*chunk_key, *carry_exprs)
    )
    return (
        chunked.join(carry_df, chunk_key)
        .select(*rows.columns, *result_exprs)
        .drop("_chunk")
    )
