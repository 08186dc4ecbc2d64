"""Tests for sharded bigram cross-entropy scoring against a brute-force reference."""

import math
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from cartwake.llm import queries
from cartwake.llm.cross_entropy import score_cross_entropy
from cartwake.llm.documents import flag_by_ids
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

PUNCTUATION = re.escape(string.punctuation)
ROWS = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, 3 * i)) for i in range(40))]


def tokenize(text):
    lowered = "".join(char.lower()[0] for char in text or "")
    return re.findall(rf"[{PUNCTUATION}]+|[^{PUNCTUATION}\x00-\x20]+", lowered)


def brute_force(rows, is_target, prior, min_count):
    tokenized_docs = [tokenize(text) for _, text in rows]
    corpus_masks = [[is_target(doc_id) for doc_id, _ in rows], [True] * len(rows)]
    vocabulary = {"<edge>", "<unknown>"}
    for mask in corpus_masks:
        counts = Counter(
            word
            for words, included in zip(tokenized_docs, mask)
            if included
            for word in words
        )
        vocabulary |= {word for word, count in counts.items() if count >= min_count}
    normalized_docs = (
        [word if word in vocabulary else "<unknown>" for word in words]
        for words in tokenized_docs
    )
    bigrams = [
        Counter(pairwise(["<edge>", *words, "<edge>"])) for words in normalized_docs
    ]

    def compute_loss(doc_index, mask):
        bigram_counts = Counter()
        word_counts = Counter()
        context_counts = Counter()
        for other_index in (
            i for i, included in enumerate(mask) if included and i != doc_index
        ):
            bigram_counts.update(bigrams[other_index])
        for (previous, word), count in bigram_counts.items():
            context_counts[previous] += count
            word_counts[word] += count
        total = word_counts.total() + len(vocabulary)
        bits = 0
        for (previous, word), count in bigrams[doc_index].items():
            smoothed_count = (
                bigram_counts[previous, word] + prior * (word_counts[word] + 1) / total
            )
            bits -= count * math.log2(
                smoothed_count / (context_counts[previous] + prior)
            )
        return bits / bigrams[doc_index].total()

    for doc_index, (doc_id, _) in enumerate(rows):
        target_loss, background_loss = (
            compute_loss(doc_index, mask) for mask in corpus_masks
        )
        n_bigrams = bigrams[doc_index].total()
        yield doc_id, is_target(
            doc_id
        ), n_bigrams, target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(
    ("block_bytes", "min_count"), [(2000, 2), (2**22, 35), (20_000, 1)]
)
def test_edge_case_losses_match_leave_one_out_reference(block_bytes, min_count):
    in_target = col("doc_id") % 2 == 0
    scored_df = score_cross_entropy(
        documents(ROWS), in_target, 20.0, min_count, block_bytes
    )
    expected = brute_force(
        ROWS, lambda doc_id: doc_id is not None and doc_id % 2 == 0, 20.0, min_count
    )
    assert_rows_equal(scored_df, expected)


def test_preserves_rare_word_counts_among_millions_of_tokens():
    rows = [
        (0, "a " * 2_100_000),
        (1, "rare pair"),
        (2, "rare pair once"),
        (3, "a stray"),
    ]
    scored_df = score_cross_entropy(documents(rows), col("doc_id") == 0)
    assert_rows_equal(
        scored_df, brute_force(rows, lambda doc_id: doc_id == 0, 500.0, 2)
    )


def test_hash_collisions_do_not_merge_words():
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [
        (0, "plumless buckeroo plumless"),
        (1, "buckeroo plumless"),
        (2, "plumless"),
    ]
    scored_df = score_cross_entropy(documents(rows), col("doc_id") == 0)
    assert_rows_equal(
        scored_df, brute_force(rows, lambda doc_id: doc_id == 0, 500.0, 2)
    )


def test_flag_by_ids_flags_only_matching_documents(odd_docs):
    ids = (1, 12, 12, 64 + 2, -(2**63), 2**63 - 1, None)
    flagged_df = flag_by_ids(
        odd_docs, make_dataframe("doc_id LONG", [(doc_id,) for doc_id in ids]), "picked"
    )
    expected = [(doc_id, doc_id in ids[:-1]) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows_equal(flagged_df.drop("text"), expected)


def test_target_model_is_uniform_without_target_documents():
    scored_df = score_cross_entropy(documents([(1, "a a b b c")]), lit(False))
    assert_rows_equal(scored_df, [(1, False, 6, 2.0, 2.0, 0.0)])


def test_empty_input_returns_no_scores(no_docs):
    assert score_cross_entropy(no_docs, lit(True)).collect() == []


def test_query_ranks_high_quality_sample_documents_first(spark, sample_dir):
    scored_df = queries.cross_entropy_scores(spark, sample_dir)
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    good_scores, bad_scores = (
        [scores[doc_id] for doc_id, label in labels if label == n] for n in (1, 0)
    )
    assert (
        sum(good < bad for good in good_scores for bad in bad_scores)
        / len(good_scores)
        / len(bad_scores)
        > 0.75
    )
