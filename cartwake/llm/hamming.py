"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
If two fingerprints differ in at most r bits, one of their halves differs in at most r // 2. Each
half therefore gets a hash table, which every fingerprint probes with the small Hamming ball around
its own half. Candidate matches are then verified on all 64 bits.

Oversized buckets, such as those caused by large groups of near-duplicates, are never collected.
Their entries already match on the bucket key's bits, so the search is repeated within the bucket on
the two halves of the remaining bits.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    when,
)

from cartwake.llm.workers import Batches, map_batches
from cartwake.plans.lineage import broadcast_if_small, materialize_to_parquet

FINGERPRINT_BITS = 64

_BUCKET_COLUMNS = ["free_from", "key"]


def hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of ``width`` bits."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges that span the connected components of distinct ``fingerprint`` values.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``. Each bucket
    emits a spanning forest of its verified pairs, so it has fewer edges than entries.
    ``max_bucket_size`` affects performance only, not the resulting components.
    """
    entries = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", "0 AS free_from"
    )
    is_indexed = col("probe") == col("fingerprint")
    candidate_dfs, width = [], FINGERPRINT_BITS // 2
    while True:
        entries = _generate_probes(entries, width, max_distance)
        buckets = entries.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), bool_or(is_indexed).alias("occupied")
        )
        candidate_buckets = buckets.filter("occupied AND size > 1").drop("occupied")
        entries = materialize_to_parquet(
            entries.join(broadcast_if_small(candidate_buckets), _BUCKET_COLUMNS)
        )
        # With one unmatched bit left, a bucket holds at most two indexed fingerprints.
        is_oversized = (col("size") > max_bucket_size) & lit(width > 1)
        candidate_dfs.append(
            entries.filter(~is_oversized)
            .groupBy(*_BUCKET_COLUMNS)
            .agg(
                collect_list(when(is_indexed, col("fingerprint"))).alias("stored"),
                collect_list(when(~is_indexed, col("fingerprint"))).alias("probing"),
            )
        )
        entries = entries.filter(is_oversized)
        width = width // 2
        if entries.isEmpty():
            break
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_batches(
        reduce(DataFrame.union, candidate_dfs), verify, "fingerprint long, linked long"
    )


def _generate_probes(entries: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each entry into one row per bucket probed on either half of its unmatched bits.

    The ``2 * width`` bits starting at ``free_from`` are still unmatched. ``probe`` is the
    fingerprint with all bit flips so far applied, and these count against its distance budget. A
    row with no flips is the indexed entry itself. Two indexed entries would match symmetrically,
    so only the one with the greater half probes for the other.
    """
    half_mask = f"{(1 << width) - 1}L"
    flip_masks = from_json(
        lit(str(hamming_ball_masks(width, max_distance // 2))), "array<long>"
    )
    halves = entries.selectExpr(
        "fingerprint",
        "probe",
        f"stack(2, free_from, free_from + {width}, free_from + {width}, free_from)"
        " AS (matched_from, free_from)",
    )
    halves = halves.withColumn(
        "half", expr(f"shiftrightunsigned(probe, matched_from) & {half_mask}")
    )
    return (
        halves.withColumn("flip", explode(flip_masks))
        .filter(
            f"2 * bit_count(flip) + bit_count(probe ^ fingerprint) <= {max_distance}"
        )
        .filter("probe != fingerprint OR (half ^ flip) <= half")
        .selectExpr(
            "fingerprint", "probe ^ shiftleft(flip, matched_from) AS probe", "free_from"
        )
        .withColumn("key", expr(f"probe & ~shiftleft({half_mask}, free_from)"))
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for indexed, queries in zip(batch["stored"], batch["probing"]):
            fingerprints = np.concatenate([indexed.values, queries.values])
            bits = fingerprints.view(np.uint64)
            distances = np.bitwise_count(bits[:, None] ^ bits[: len(indexed)])
            roots = fingerprints[
                _find_component_roots(
                    len(fingerprints), *np.nonzero(distances <= max_distance)
                )
            ]
            edges.append(np.stack([fingerprints, roots])[:, fingerprints != roots])
        yield pa.record_batch(list(np.hstack(edges)), ["fingerprint", "linked"])


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots
