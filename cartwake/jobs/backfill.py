"""Backfill the raw table from date-partitioned JSON Lines files.

A manifest table next to the raw table has one row per loaded file. The manifest is written first,
and the data commit records which manifest version is current, so the two always stay consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwake.operators.validation import validate_events
from cartwake.plans.lineage import broadcast_if_small, materialize, empty_dataframe
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.raw import LandingTable, outcome_counts
from cartwake.sources.topics import LineFolder
from cartwake.sources.versioned import ADDED, VersionedTable

PARTITION_PREFIX = "file_date="

_MANIFEST_VERSION_KEY = "loaded_files_version"
_FILE_SCHEMA = (
    "origin STRING, folder STRING, file_date DATE, length BIGINT, modified_at TIMESTAMP"
)
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, stored BIGINT, skipped BIGINT"


class ChangedFileError(RuntimeError):
    """Raised when a file has changed since it was loaded, so its new lines cannot be identified."""


def load_event_files(landing: LandingTable, root: str) -> DataFrame:
    """Validate and load every new file under ``root/file_date=<date>/``.

    Raises ``ChangedFileError`` without loading anything if the size or modification time of a
    previously loaded file has changed. Returns ``stored`` and ``skipped`` line counts per
    ``file_date`` across all loads from this root, computed from the written data.
    """
    spark = landing.spark
    root = HadoopFileSystem(spark, root).absolute(root)
    snapshot = landing.snapshot()
    manifest = VersionedTable(spark, f"{landing.path}_files", _MANIFEST_SCHEMA)
    loaded_files = manifest.snapshot_at(
        snapshot.progress.get(_MANIFEST_VERSION_KEY, 0)
    ).read()

    join_keys = ["origin", "length", "modified_at"]
    new_files = materialize(
        _list_event_files(spark, root).join(loaded_files, join_keys, "left_anti")
    )
    if changed_file := new_files.join(loaded_files, "origin", "left_semi").first():
        raise ChangedFileError(
            f"{changed_file.origin} has changed since it was loaded. Move it out of its folder, and "
            "deliver any new lines under a new name."
        )

    if folders := [
        row.folder for row in new_files.select("folder").distinct().collect()
    ]:
        lines = spark.read.text(folders).withColumn(
            "origin", col("_metadata.file_path")
        )
        messages = LineFolder.as_messages(lines).join(
            broadcast_if_small(new_files.select("origin")), "origin"
        )
        landing_rows = landing.rows_for_messages(
            validate_events(messages), col("origin")
        )
        with landing.draft(landing_rows, ADDED) as draft:
            counts = draft.read().groupBy("origin").agg(*outcome_counts())
            manifest_snapshot = manifest.snapshot().replace(
                loaded_files.unionByName(new_files.join(counts, "origin"))
            )
            landing.commit(
                draft,
                snapshot,
                progress={_MANIFEST_VERSION_KEY: manifest_snapshot.version},
            )
        loaded_files = manifest_snapshot.read()

    files_under_root = loaded_files.filter(
        col("folder").startswith(f"{root}/{PARTITION_PREFIX}")
    )
    return files_under_root.groupBy("file_date").agg(
        *(F.sum(c).alias(c) for c in ("stored", "skipped"))
    )


def _list_event_files(spark: SparkSession, root: str) -> DataFrame:
    """List file metadata for each date partition without reading file contents."""
    folders = HadoopFileSystem(spark, root).glob(f"{root}/{PARTITION_PREFIX}*")
    if not folders:
        return empty_dataframe(spark, _FILE_SCHEMA)
    return spark.read.load(folders, "binaryFile", basePath=root).selectExpr(
        "_metadata.file_path AS origin",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "date(file_date) AS file_date",
        "length",
        "modificationTime AS modified_at",
    )
