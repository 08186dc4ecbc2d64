"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cartwake.llm.arrays import flatten_binary_column
from cartwake.plans.lineage import materialize_to_parquet
from cartwake.session import defaults, ship_library

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2**21
_SMALL_BATCHES = {
    _BATCH_BYTES_SETTING: str(_SMALL_BATCH_BYTES),
    "parquet.block.size": str(_SMALL_BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping the library so executors do not need it installed."""
    step = uuid.uuid4().hex

    def run(batches: Batches) -> Batches:
        _release_memory_once(step)
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits batches to a few megabytes, unless already configured.

    Spark's default batches are much larger, and both the JVM and the Python worker hold copies.
    Parquet row groups get the same limit, since reading large rows loads a whole group at a time.
    """
    return defaults(spark, _SMALL_BATCHES)


def map_and_write_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Eagerly run ``map_batches`` over small batches of ``text`` and write to shared storage."""

    def apply_in_small_batches(batches: Batches) -> Batches:
        return func(split_batches_by_size(batches, 2 * _SMALL_BATCH_BYTES))

    with use_small_batches(df.sparkSession):
        return materialize_to_parquet(map_batches(df, apply_in_small_batches, schema))


def map_column(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply an Arrow UDF to a column, shipping the library so executors do not need it installed.

    Large batches bring no benefit here and use off-heap memory. Because the UDF is evaluated
    lazily, a small batch size is set for the whole session, unless one is already configured.
    """
    spark = SparkSession.active()
    step = uuid.uuid4().hex

    def run(column: pa.Array) -> pa.Array:
        _release_memory_once(step)
        result = func(column)
        release_memory()
        return result

    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_SMALL_BATCH_BYTES))
    ship_library(spark)
    return arrow_udf(run, return_type)(values)


@lru_cache(maxsize=1)
def kept_for_step(make: Callable, argument: str):
    """Return ``make(argument)``, cached on this worker until it runs a task from another step."""
    return make(argument)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so it stops counting against the executor's limit."""
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _release_memory_once(step: str) -> None:
    """Once per step, free the memory that earlier steps left in this reused worker."""
    kept_for_step.cache_clear()
    release_memory()
    # Arrow's own allocator keeps pages in reserve that NumPy and the tokenizer cannot use.
    pa.set_memory_pool(pa.system_memory_pool())


def split_batches_by_size(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        _, offsets = flatten_binary_column(batch["text"])
        start = 0
        while start < len(batch):
            max_stop = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            )
            stop = max(max_stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop
