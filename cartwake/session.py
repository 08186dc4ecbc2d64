"""SparkSession setup for the CLI, and the configuration the library reads from any session."""

import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark import SparkFiles
from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings do not affect results, so the library also works with externally created sessions.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no column statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ingestion writes to two partitions at once; concurrent writers avoid sorting the payloads.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class PlanThreshold(NamedTuple):
    """A session setting that selects between two query plans. Affects performance, not results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of a join side that can be broadcast.
BROADCAST_BYTES = PlanThreshold("spark.cartwake.broadcastBytes", 32 * 2**20)
# Maximum number of rows a key can have and still be sorted by a single task.
HOT_KEY_ROWS = PlanThreshold("spark.cartwake.hotKeyRows", 50_000)
# Approximate row limit per task, used to partition timelines and high-cardinality aggregations.
TASK_ROWS = PlanThreshold("spark.cartwake.taskRows", 500_000)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster memory and partition settings are left to spark-submit."""
    builder = SparkSession.builder.appName("cartwake")
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        # Spark's default would open 200 state stores per stream, which AQE cannot coalesce.
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the shared directory for ``DataFrame.checkpoint`` if needed and return its path.

    On a cluster, set ``spark.checkpoint.dir`` to a location that all executors can access. Only
    local mode falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartwake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for the tables of a one-off run."""
    return f"{ensure_checkpoint_dir(spark)}/cartwake-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    The archive is stored under the SparkFiles root so it stays available to executors added later.
    """
    package_dir = Path(__file__).parent
    zip_path = Path(
        SparkFiles.getRootDirectory(), "cartwake-source", "cartwake-library.zip"
    )
    # If the library was imported from an archive, it was already submitted with the job.
    if not package_dir.is_dir() or zip_path.exists():
        return
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(str(zip_path))
