"""Tests for decontamination against a brute-force check of every window and benchmark item."""

from collections import Counter
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from cartwake.llm import queries
from cartwake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

ITEM_SCHEMA = "item_id LONG, text STRING"

# Synthetic benchmark items: varied lengths, repetitive, shorter than a shingle, duplicated, empty.
BENCHMARK_ITEMS = [
    *(
        (i, generate_text(f"item {i}", n_words))
        for i, n_words in enumerate((5, 14, 60, 60, 130))
    ),
    (5, "round and " * 12 + "stop"),
    (6, "Two words"),
    (6, "Two words"),
    (None, generate_text("item 2", 60)),
    (7, None),
    (8, "?!"),
]


def make_contaminated_docs():
    """Yield documents that contain benchmark items, standalone or embedded in synthetic text.

    Items appear verbatim, uppercased, repeated, truncated or edited.
    """
    rng = Random(0)
    for i, (_, item) in enumerate(BENCHMARK_ITEMS[:6] * 8):
        words, variant = item.split(), i // 6
        for _ in range(variant - 4):
            words[rng.randrange(len(words))] = "edited"
        variants = [
            item,
            item.upper(),
            f"{item} {item}",
            " ".join(words[:-1]),
            " ".join(words),
        ]
        prefix, suffix = (
            generate_text((side, i), rng.randrange(1, 90)) for side in "ab"
        )
        passage = variants[min(variant, 4)]
        yield 100 + i, passage if variant in (3, 4) else f"{prefix} {passage} {suffix}"


def count_shingles(words, width):
    return Counter(
        " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
    )


def fingerprint(shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles.elements()]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows, config):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    for doc_id, text in set(rows):
        words = tokenize(text)
        for item_id, item_words in (
            (key, tokenize(text))
            for key, text in set(BENCHMARK_ITEMS)
            if tokenize(text)
        ):
            width = min(len(item_words), config.shingle_words)
            matches = []
            item_shingles = count_shingles(item_words, width)
            for start in range(max(len(words) - len(item_words), 0) + 1):
                window = words[start : start + len(item_words)]
                window_shingles = count_shingles(window, width)
                similarity = (window_shingles & item_shingles).total() / (
                    window_shingles | item_shingles
                ).total()
                if similarity >= config.min_similarity:
                    if (
                        fingerprint(window_shingles) ^ fingerprint(item_shingles)
                    ).bit_count() <= config.radius:
                        matches.append((similarity, start, len(window)))
            if matches:
                yield doc_id, item_id, *max(matches, key=lambda match: match[0])


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(3, 0.5, radius=7, blocks=4)]
)
def test_overlaps_match_brute_force(as_if_large, matching):
    rows = [*EDGE_CASE_ROWS[:8], *make_contaminated_docs()]
    overlaps_df = find_overlaps(
        documents(rows), make_dataframe(ITEM_SCHEMA, BENCHMARK_ITEMS), matching
    )
    expected = list(brute_force(rows, matching))
    assert sum(similarity < 1 for _, _, similarity, *_ in expected) > 5
    assert_rows_equal(overlaps_df, expected)


def test_flags_and_drops_edge_case_rows_independently():
    item = BENCHMARK_ITEMS[1][1]
    contaminated_rows = [
        (None, item),
        (13, item),
        (15, item),
        (15, item),
        (16, f"{generate_text(0, 40_000)} {item}"),
    ]
    docs_df = documents([*EDGE_CASE_ROWS, *contaminated_rows])
    benchmark_df = make_dataframe(ITEM_SCHEMA, [(1, item), (2, item)])
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, True, 2, 1, 1.0) for doc_id, _ in contaminated_rows]
    assert_rows_equal(flag_contaminated(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_corpus_or_benchmark(no_docs):
    assert (
        flag_contaminated(
            no_docs, make_dataframe(ITEM_SCHEMA, BENCHMARK_ITEMS[:2])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(EDGE_CASE_ROWS[:5]), make_dataframe(ITEM_SCHEMA, [])
        ).count()
        == 5
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(text):
        return " ".join(["", *regex.findall(r"\w+", text.lower()), ""])

    items = [
        normalize_text(text)
        for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    normalized_rows = [(doc_id, normalize_text(text)) for doc_id, text in rows]
    expected_ids = {
        doc_id
        for doc_id, text in normalized_rows
        if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "similarity = 1"
    )
    assert (
        expected_ids
        and {doc_id for doc_id, *_ in collect_rows(flagged_df)} == expected_ids
    )
