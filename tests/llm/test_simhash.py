"""Test SimHash near-duplicate clusters against connected components from all-pairs comparison."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from cartwake.llm import queries
from cartwake.llm.hamming import find_spanning_edges
from cartwake.llm.simhash import drop_near_copies, find_near_duplicates
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    smallest,
)

ORIGINAL_TEXT = generate_text("original", 600)
ROWS = [
    *EDGE_CASE_ROWS,
    (50, ORIGINAL_TEXT.encode().upper().decode()),
    *((100 + i, f"{ORIGINAL_TEXT} {generate_text(i, i // 10 + 1)}") for i in range(60)),
]


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    components = []
    for node in set(nodes):
        adjacent = [
            group
            for group in components
            if any(has_edge(node, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: group for group in components for node in group}


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = connected_components(
        (value for _, value in fingerprints), lambda a, b: (a ^ b).bit_count() <= 3
    )
    return [
        (
            doc_id,
            value,
            smallest(
                other_id
                for other_id, other_value in fingerprints
                if other_value in components[value]
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_edge_cases_and_large_cluster_match_brute_force(as_if_large):
    expected = [
        (doc_id, to_signed_int64(value), canonical_id)
        for doc_id, value, canonical_id in brute_force(ROWS)
    ]
    assert (
        len({value for _, value, canonical_id in expected if canonical_id == 50}) > 10
    )
    assert_rows_equal(find_near_duplicates(documents(ROWS)), expected)


@pytest.mark.parametrize(
    ("distance", "limit"), [(0, 1024), (2, 1), (3, 1024), (3, 4), (4, 9)]
)
def test_splitting_oversized_buckets_preserves_components(distance, limit):
    rng, values = Random(distance), set()
    for _ in range(25):
        base_hash, variable_bits = rng.getrandbits(64), rng.sample(
            range(rng.choice((24, 64))), 24
        )
        bit_flips = (rng.sample(variable_bits, rng.randint(0, 6)) for _ in range(20))
        values |= {
            to_signed_int64(base_hash ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = make_dataframe("fingerprint LONG", [(value,) for value in values])
    edges = set(collect_rows(find_spanning_edges(fingerprints_df, distance, limit)))
    actual = connected_components(
        values, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == connected_components(
        values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_copies(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    duplicates = {
        *(row for row in EDGE_CASE_ROWS if row[0] in (2, 3, 6)),
        (None, dict(EDGE_CASE_ROWS)[14]),
    }
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - duplicates
    )


def test_empty_input_returns_no_near_duplicates(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    reference_rows = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_rows
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)
