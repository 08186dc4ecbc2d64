"""Helpers for truncating lineage, size-aware broadcasting and building literal DataFrames."""

import json
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    from_json,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cartwake.session import BROADCAST_BYTES, new_scratch_path, ensure_checkpoint_dir
from cartwake.sources.files import HadoopFileSystem

_BYTES_PER_VALUE = 16
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Like ``materialize``, but via Parquet: more startup overhead, but accurate size statistics.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square on each pass.
    In a loop, pass the previous result as ``replacing``. If it was created by this function, its
    files are deleted, so it must not be read afterwards.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    if replacing in _MATERIALIZED_PATHS:
        HadoopFileSystem(spark, path).remove(_MATERIALIZED_PATHS.pop(replacing))
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their measured size is within the limit.

    Spark overestimates the size of an aggregate, and by the time adaptive query execution (AQE)
    corrects the estimate, the large side has been shuffled. Above the limit, a regular shuffle
    join is used and AQE splits skewed keys.
    """
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit the broadcast limit. Supports scalars, arrays and structs."""
    row_bytes = sum(
        _estimate_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES.of(rows.sparkSession)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from numeric and string literals.

    Unlike ``createDataFrame``, this does not start Python workers.
    """
    fields = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(fields.names, row, strict=True)) for row in rows])
    return spark.tvf.inline(from_json(lit(rows_json), ArrayType(fields)))


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    extra_bytes = zero = lit(0).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        extra_bytes = octet_length(value)
    elif isinstance(dtype, ArrayType):
        extra_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, StructType):
        extra_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    return coalesce(extra_bytes, zero) + _BYTES_PER_VALUE
