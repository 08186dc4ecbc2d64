"""SimHash near-duplicate detection: connected components of fingerprints a few bits apart.

The fingerprint is from Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002). Texts are read once and never shuffled. Fingerprints are deduplicated before the search in
``hamming``, so a group of duplicates costs the same as one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from cartwake.llm.arrays import iter_row_bytes
from cartwake.llm.documents import (
    first_document,
    select_keyed_texts,
    select_retained_documents,
)
from cartwake.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from cartwake.llm.workers import map_column
from cartwake.plans.components import connected_components
from cartwake.plans.lineage import broadcast_if_small, materialize_to_parquet

_SEED = 42
_HASHES_PER_BATCH = 2**15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words, including
    nulls, have fingerprint 0 and are matched normally. Texts are never truncated. Each duplicate
    row gets a result, ``component_id`` is null only if the component has no non-null id, and empty
    input returns no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "doc.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, unchanged."""
    return select_retained_documents(
        docs, _assign_components(docs, shingle_words, max_distance)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace only. Every occurrence of a
    shingle counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batch(column: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(data, shingle_words) for data in iter_row_bytes(column)
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return map_column(text, fingerprint_batch, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and component representative (``keeper``)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_to_parquet(
        select_keyed_texts(docs).select("doc", fingerprint_col)
    )
    distinct_fingerprints = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_document().alias("doc"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    roots = components.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    # A fingerprint with one row and no edges is a singleton component and can be skipped.
    duplicates = distinct_fingerprints.join(
        broadcast_if_small(roots), "fingerprint", "left"
    )
    duplicates = duplicates.filter("rows > 1 OR root IS NOT NULL")
    duplicates = materialize_to_parquet(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = duplicates.groupBy("root").agg(first_document().alias("keeper"))
    assignments = duplicates.join(broadcast_if_small(representatives), "root").select(
        "fingerprint", "keeper"
    )
    assigned_docs = doc_fingerprints.join(
        broadcast_if_small(assignments), "fingerprint", "left"
    )
    return assigned_docs.withColumn("keeper", coalesce("keeper", "doc"))
