"""Size-tiered compaction that limits the directory count of tables with frequent appends.

Within a partition, a directory above the minimum size is rewritten only with smaller directories
totalling at least its own size, and large directories are never rewritten. This bounds write
amplification however long the job runs, and leaves only a few small directories per partition.
"""

import dataclasses
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from cartwake.sources.versioned import (
    MERGED,
    ConcurrentChangeError,
    VersionedTable,
    version_of,
)

log = logging.getLogger(__name__)

COMMITS_PER_COMPACTION = 24

_ALWAYS_COMPACT_BELOW_BYTES = 16 * 2**20
_MAX_COMPACTION_BYTES = 2**30
_COMPACTED_VERSION_KEY = "merged_at_version"


def compact_if_due(
    table: VersionedTable,
    min_commits: int = COMMITS_PER_COMPACTION,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact small directories in changed partitions after ``min_commits`` commits across runs.

    ``combine`` can aggregate rows during the rewrite. It receives only the rows being compacted.
    """
    snapshot = table.snapshot()
    last_compacted_version = snapshot.progress.get(_COMPACTED_VERSION_KEY, 0)
    if snapshot.version - last_compacted_version < min_commits:
        return
    folders_by_partition = defaultdict(list)
    for folder in snapshot.folders:
        _version, _kind, *partition_values = folder.split("/")
        folders_by_partition[tuple(partition_values)].append(folder)
    to_compact = []
    for folders in folders_by_partition.values():
        if len(folders) > 1 and version_of(folders[-1]) > last_compacted_version:
            to_compact += select_folders_to_compact(
                {f: table.files.size(f"{table.path}/{f}") for f in folders}
            )

    input_snapshot = dataclasses.replace(snapshot, folders=tuple(to_compact))
    progress = {_COMPACTED_VERSION_KEY: snapshot.version + 1}
    try:
        if to_compact:
            with table.draft(
                table.clustered(combine(input_snapshot.read())), MERGED
            ) as draft:
                table.commit(draft, input_snapshot, input_snapshot.folders, progress)
        else:
            snapshot.note(progress)
    except ConcurrentChangeError:
        log.info(
            "Another job rewrote %s first, so its merge waits for the next commit",
            table.path,
        )


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select which of a partition's directories to compact together, given their sizes in bytes."""
    candidates = sorted(
        (folder for folder in sizes if sizes[folder] < _MAX_COMPACTION_BYTES),
        key=sizes.get,
    )
    num_selected = cumulative_bytes = 0
    for rank, folder in enumerate(candidates, start=1):
        if rank > 1 and sizes[folder] <= max(
            cumulative_bytes, _ALWAYS_COMPACT_BELOW_BYTES
        ):
            num_selected = rank
        cumulative_bytes += sizes[folder]
    return candidates[:num_selected]
