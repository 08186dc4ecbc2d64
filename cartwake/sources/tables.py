"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartwake.schema import INPUT_TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    return stream_parquet(
        spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name], **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    The file source requires a directory or a glob, so the path is passed as a glob matching itself.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = file_stream_reader(spark, **options).schema(schema)
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a stream reader that sizes micro-batches to the cluster and does not skip old files.

    By default, Spark processes the whole backlog in one batch and ignores newly arrived files whose
    modification time is more than a week old.
    """
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": str(batch_bytes)}
    )
    return spark.readStream.options(**{"maxFileAge": "36500d", **limit, **options})
