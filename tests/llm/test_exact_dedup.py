"""Tests that exact deduplication matches a dict-based reference regardless of index layout."""

import hashlib
import re
from collections import defaultdict

import pytest

from cartwake.llm import queries
from cartwake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, smallest

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, generate_text(i % 150, 5)) for i in range(200)),
    *((1000 + i, f"a third{' ' * (1 + i % 3)}of all rows") for i in range(110)),
    (20, "two Words "),
    (21, "two\u00a0Words"),
    (22, "Two Words"),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for canonical_id in [smallest(ids)]
        for doc_id in ids
    ]


@pytest.mark.parametrize("key_bits", [3, 60])
def test_resolves_key_collisions_by_comparing_bytes(as_if_large, key_bits):
    duplicates_df = find_exact_duplicates(
        documents(ROWS), bucket_keys=4, key_bits=key_bits
    )
    assert_rows_equal(duplicates_df, brute_force(ROWS))


def test_buckets_split_only_on_overflow_and_cover_key_space(spark, tmp_path):
    assert_rows_equal(
        find_exact_duplicates(documents(ROWS), str(tmp_path), bucket_keys=8),
        brute_force(ROWS),
    )
    directory = sorted(collect_rows(spark.read.parquet(str(tmp_path / "directory"))))
    depths = {bucket: depth for _, depth, bucket in directory}
    global_depth = max(depths.values())
    assert [slot for slot, *_ in directory] == list(range(2**global_depth))
    assert (
        sum(2 ** (global_depth - depth) for depth in depths.values())
        == 2**global_depth
        > len(depths)
    )

    entries = collect_rows(
        spark.read.parquet(str(tmp_path / "buckets")).select("bucket", "key")
    )
    for bucket, depth in depths.items():
        keys = [key for entry_bucket, key in entries if entry_bucket == bucket]
        assert len(keys) <= 8 and all(
            bucket <= key < bucket + 2 ** (60 - depth) for key in keys
        )


def test_keeps_one_row_per_text_and_preserves_schema(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    dropped_rows = {
        (2, ""),
        (6, "two\nWords"),
        (None, generate_text("shared with no id", 100)),
    }
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input_returns_no_duplicates(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    duplicates_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(duplicates_df, queries.EXACT_DUPLICATES_SQL, sample_dir)
