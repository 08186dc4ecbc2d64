"""Register stored tables in the session catalog so they can be queried by name in SQL.

Entries are views or external tables, so replacing or dropping one never modifies data files.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.lineage import empty_dataframe
from cartwake.sources.versioned import MANIFEST, NULL_PARTITION, VersionedTable


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
    )


def register_parquet(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register an external Parquet table, replacing any view or external table of that name."""
    _drop_if_exists(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {_quote_literal(path)}"
    )


def register_table(name: str, table: VersionedTable, condition: str = "true") -> None:
    """Register a view that resolves to the table's latest version at the start of each query.

    The view reads the manifests and prunes directories not listed in the latest one, so it picks up
    commits from any process without a refresh. Manifests are listed before data directories, so
    they never reference a directory missing from the query's file listing.
    """
    snapshot = table.snapshot()
    empty_df = empty_dataframe(table.spark, snapshot.layout())
    columns = (
        f"CAST(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in empty_df.dtypes
    )
    if not snapshot.folders:
        _write_schema_placeholder(table, empty_df)
    path_exprs = (
        f"'{column}=' || coalesce(string({column}), '{NULL_PARTITION}')"
        for column in ("version", "kind", *table.partition_by)
    )
    view_sql = f"""
        WITH manifests AS (
            SELECT inline(array(from_json(value, 'version BIGINT, folders ARRAY<STRING>')))
            FROM text.{_quote_identifier(f"{table.path}/version=*/{MANIFEST}")})
        SELECT {", ".join(columns)} FROM parquet.{_quote_identifier(table.path)}
        WHERE ({condition}) AND array_contains(
            (SELECT max_by(folders, version) FROM manifests), concat_ws('/', {", ".join(path_exprs)}))
    """
    _drop_if_exists(table.spark, name)
    table.spark.sql(f"CREATE VIEW {name} AS {view_sql}")


def _write_schema_placeholder(table: VersionedTable, empty_df: DataFrame) -> None:
    """Write a zero-row file, listed in no manifest, so Spark can infer an empty table's schema."""
    null_partitions = "".join(
        f"/{name}={NULL_PARTITION}" for name in table.partition_by
    )
    with table.files.hidden_folder(table.path) as temp_dir:
        empty_df.drop(*table.partition_by).write.parquet(
            f"{temp_dir}/kind=layout{null_partitions}"
        )
        table.files.rename_if_free(temp_dir, f"{table.path}/version=0")


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"{name} exists and holds data of its own, so it is left alone"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
