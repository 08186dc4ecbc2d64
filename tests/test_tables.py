"""Tests for table storage, compaction and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cartwake.session import (
    CHECKPOINT_DIR_SETTING,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from cartwake.sources import catalog
from cartwake.sources.files import HadoopFileSystem
from cartwake.sources.merging import COMMITS_PER_COMPACTION, select_folders_to_compact
from tests.builders import make_dataframe

TABLE_SCHEMA = "name STRING, day INT"


def rows(*values):
    return make_dataframe(TABLE_SCHEMA, values)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "a table of 100% odd names"


def test_rename_does_not_overwrite_existing_folder(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    for name in ("mine", "theirs"):
        fs.write_text(f"{tmp_path}/{name}/owner", name)
    assert not fs.rename_if_free(f"{tmp_path}/mine", f"{tmp_path}/theirs")
    assert fs.read_text(f"{tmp_path}/theirs/owner") == "theirs"
    assert fs.rename_if_free(f"{tmp_path}/mine", f"{tmp_path}/free")


def test_compaction_bounds_write_amplification():
    batch_bytes = 2**20
    folder_sizes = {}
    rewritten_bytes = 0
    for batch_id in range(8640):
        folder_sizes[f"batch {batch_id}"] = batch_bytes
        if batch_id % COMMITS_PER_COMPACTION == 0 and (
            to_compact := select_folders_to_compact(folder_sizes)
        ):
            folder_sizes[f"merge {batch_id}"] = sum(map(folder_sizes.pop, to_compact))
            rewritten_bytes += folder_sizes[f"merge {batch_id}"]
        assert (
            sum(size < 2**30 for size in folder_sizes.values())
            <= COMMITS_PER_COMPACTION + 7
        )
    assert (
        rewritten_bytes < 6 * 8640 * batch_bytes and max(folder_sizes.values()) < 2**31
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = Mock(conf={CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
    assert Path(new_scratch_path(mock_spark)).parent == Path("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        ensure_checkpoint_dir(mock_spark)
