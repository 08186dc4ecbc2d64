"""Test suffix sorting and repeated span removal against brute-force reference implementations."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm import queries, repeated_spans
from cartwake.llm.repeated_spans import remove_repeated_spans
from cartwake.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.builders import arrow_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "a" * 70, "ab" * 50, "\x00" * 65, "a" * 64 + "b"]
)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        doc[i : i + length] for doc in texts for i in range(len(doc) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def brute_force_passages(rows, length):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        doc[i : i + length] for doc in texts for i in range(len(doc) - length + 1)
    )
    for words in texts:
        mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[words[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        yield [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", mask)
        ]


def brute_force_with_passages(rows, length, passage_words):
    results = zip(brute_force(rows, length), brute_force_passages(rows, passage_words))
    return [(*span_row, passages) for span_row, passages in results]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(TEXT_FRAGMENTS, max_size=20),
    st.sampled_from([5, 100, 10_000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(fragments, bucket_size, step):
    text = "".join(fragments).encode()
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size)
    actual = np.concatenate(list(sorter.buckets(np.arange(0, len(text), step))))
    assert actual.tolist() == sorted(
        range(0, len(text), step), key=lambda offset: text[offset:]
    )


def test_repeats_require_400_bytes_and_do_not_cross_document_boundaries():
    def generate_ascii_text(seed, size):
        return generate_text(seed, size, "abcdefgh")[:size]

    at_threshold = generate_ascii_text(1, 400)
    too_short = generate_ascii_text(2, 399)
    split_text = generate_ascii_text(3, 500)
    texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{too_short}>",
        f"({too_short})",
    ]
    texts += [split_text[:250], split_text[250:], split_text]
    result_df = remove_repeated_spans(
        documents(enumerate(texts)).coalesce(1).sort("doc_id")
    )
    expected = [b"<>", b"()", *(text.encode() for text in texts[2:])]
    assert_rows_equal(result_df.select("doc_id", "kept"), enumerate(expected))


@pytest.mark.parametrize("length", [12, 400])
def test_spans_match_brute_force_on_edge_cases(odd_docs, as_if_large, length):
    assert_rows_equal(
        remove_repeated_spans(odd_docs, length), brute_force(EDGE_CASE_ROWS, length)
    )


def test_span_shared_by_all_documents_is_sharded_without_loss(monkeypatch):
    rng = Random(0)
    passage = generate_text("boilerplate", 25)
    anchor_lengths = []
    cut_fragments = repeated_spans.cut_fragments

    def cut_fragments_spy(texts, window, anchor_length):
        anchor_lengths.append(anchor_length)
        return cut_fragments(texts, window, anchor_length)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(120)))

    monkeypatch.setattr(repeated_spans, "cut_fragments", cut_fragments_spy)
    rows = [
        (n, generate_noise() + passage[: rng.choice((60, 97, 150))] + generate_noise())
        for n in range(300)
    ]
    assert_rows_equal(
        remove_repeated_spans(documents(rows), 100, 600), brute_force(rows, 100)
    )
    assert anchor_lengths == [34, 96, 100]


def test_empty_input_returns_no_spans(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []


def test_passages_match_brute_force_on_edge_cases(odd_docs, as_if_large):
    assert_rows_equal(
        remove_repeated_spans(odd_docs, passage_words=2),
        brute_force_with_passages(EDGE_CASE_ROWS, 400, 2),
    )


def test_passage_shared_by_all_documents_is_sharded_without_loss():
    rng = Random(0)
    passage = generate_text("boilerplate", 60).split()

    def generate_noise():
        return rng.choices(["a", "aa", "a\x01", "\ta\n"], k=rng.randrange(30))

    texts = (
        generate_noise() + passage[: rng.choice((30, 48, 60))] + generate_noise()
        for _ in range(200)
    )
    rows = list(enumerate(map(" ".join, texts)))
    result_df = remove_repeated_spans(documents(rows), 1000, 600, passage_words=50)
    assert_rows_equal(result_df, brute_force_with_passages(rows, 1000, 50))


def test_empty_input_returns_no_passages(no_docs):
    assert remove_repeated_spans(no_docs, passage_words=50).collect() == []


def test_query_reports_50_word_passage_below_removal_threshold(spark, tmp_path):
    at_threshold, too_short = (" ".join(f"{n}-{i}" for i in range(n)) for n in (50, 49))
    texts = [
        f"one {at_threshold} two",
        at_threshold.replace(" ", "\r\n"),
        f"{too_short} end",
        f"{too_short} ends",
    ]
    table = arrow_table("doc_id LONG, text STRING", list(enumerate(texts)))
    pyarrow.parquet.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.removed_repeats(spark, str(tmp_path))
    expected = [(0, 0, 50), (1, 0, 50), (2, 0, 0), (3, 0, 0)]
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_rows = brute_force_with_passages(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 400, 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        + (sum(passage["stop"] - passage["start"] for passage in passages),)
        for doc_id, size, spans, retained, passages in reference_rows
    ]
    assert_rows_equal(queries.removed_repeats(spark, data_dir), expected)
