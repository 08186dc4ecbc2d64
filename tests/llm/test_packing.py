"""Tests that packed sequences contain each token exactly once, with correct boundary records."""

import zlib
from collections import Counter

import numpy as np
import pytest

from cartwake.llm import queries
from cartwake.llm.packing import pack_sequences
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    read_sample_rows,
)


@pytest.fixture
def tokenizer(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.mark.parametrize("length", [7, 1024, 10**6])
def test_packing_round_trips_edge_case_rows(
    odd_docs, tokenizer, as_if_large, many_tasks, length
):
    sequences = sorted(
        collect_rows(pack_sequences(odd_docs, str(tokenizer), length, end_id=50256))
    )
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))
    assert all(n_tokens == length for _, n_tokens, *_ in sequences[:-1])
    unpacked = []
    for _, n_tokens, data, boundaries in sequences:
        ids, offset = np.frombuffer(data, "<u4").tolist(), 0
        for segment in boundaries:
            if segment["start"] == 0:
                unpacked.append((segment["doc_id"], segment["doc_tokens"], []))
            doc_id, doc_tokens, unpacked_ids = unpacked[-1]
            size = segment["length"]
            assert tuple(segment.values()) == (
                doc_id,
                len(unpacked_ids),
                size,
                doc_tokens,
                offset,
            )
            unpacked_ids += ids[offset : offset + size]
            offset += size
        assert offset == n_tokens
    ids = reference_token_ids(tokenizer, (text for _, text in EDGE_CASE_ROWS), 50256)
    expected = Counter(
        (row[0], len(token_ids), tuple(token_ids))
        for row, token_ids in zip(EDGE_CASE_ROWS, ids)
    )
    assert (
        Counter(
            (doc_id, size, tuple(token_ids)) for doc_id, size, token_ids in unpacked
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "ids"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_token_count_is_power_of_two(tokenizer, rows, ids):
    null_text_df = documents((doc_id, None) for doc_id in range(rows))
    packed_df = pack_sequences(
        null_text_df, str(tokenizer), length=8, end_id=1, pad_id=9
    )
    assert collect_rows(packed_df.select("n_tokens", "ids")) == [
        (rows, token_ids_to_bytes(ids))
    ]


def test_empty_input_returns_no_sequences(no_docs, tokenizer):
    assert pack_sequences(no_docs, str(tokenizer)).collect() == []


def test_query_segments_cover_sample_documents_without_gaps_or_overlaps(
    spark, sample_dir, tokenizer
):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    token_ids_by_doc = dict(zip(doc_ids, reference_token_ids(tokenizer, texts, 0)))
    doc_offsets, global_offset = Counter(), 0
    for segment in (
        queries.packed_segments(spark, sample_dir)
        .sort("sequence_id", "offset")
        .collect()
    ):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 1024)
        assert segment.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[segment.start :][: segment.length])
        )
        doc_offsets[segment.doc_id] += segment.length
        global_offset += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
