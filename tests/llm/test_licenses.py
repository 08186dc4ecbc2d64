"""Tests that the license scan's filtered join matches an all-pairs block/template comparison."""

import re
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from cartwake.llm import queries
from cartwake.llm.license_notices import PHRASES, TEMPLATES
from cartwake.llm.licenses import scan_licenses
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, threshold=Fraction(4, 5)):
    templates = [(label, list(pairwise(tokenize(text)))) for label, text in TEMPLATES]
    stride = max(len(bigrams) for _, bigrams in templates)
    for doc_id, text in rows:
        words = tokenize(text)
        phrase_matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        bigrams = list(pairwise(words))
        blocks = [
            set(bigrams[start : start + 2 * stride])
            for start in range(0, len(bigrams), stride)
        ]
        matches = [(label, 1) for _, label in phrase_matches] + [
            (label, containment)
            for label, template_bigrams in templates
            for block in blocks
            if (
                containment := Fraction(
                    len(block.intersection(template_bigrams)),
                    len(set(template_bigrams)),
                )
            )
            >= threshold
        ]
        starts = [start for start, _ in phrase_matches]
        yield (
            doc_id,
            len(words),
            len(phrase_matches),
            min(starts, default=None),
            max(starts, default=None),
            sorted({label for _, label in phrase_matches}),
            sorted({label for label, _ in matches}),
            float(max((containment for _, containment in matches), default=0)),
        )


def make_corrupted_notices():
    """Yield each notice at random offsets in synthetic text, at increasing corruption rates."""
    rng = Random(0)
    for i, (_, notice) in enumerate(TEMPLATES * 6):
        corruption_rate = i // len(TEMPLATES) * 0.05
        words = [
            word if rng.random() >= corruption_rate else "gone"
            for word in notice.split()
        ]
        yield 100 + i, " ".join(
            [generate_text(i, rng.randrange(1, 150)), *words, "The end"]
        )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_corrupted_notices_and_edge_cases_match_brute_force(as_if_large, threshold):
    rows = [
        *EDGE_CASE_ROWS,
        *make_corrupted_notices(),
        *[(None, "All rights reserved")] * 2,
    ]
    licenses_df = scan_licenses(documents(rows), min_containment=float(threshold))
    assert_rows_equal(licenses_df, brute_force(rows, Fraction(threshold)))


def test_phrase_detection_matches_hand_computed_values():
    rows = [
        (1, "MIT-License; the\nApache_LICENSE, mit license"),
        (2, "submit license, MİT license, mit\u00a0license, mit licenses"),
        (3, "Licensed under CC BY-NC 4.0."),
    ]
    expected = [
        (1, 7, 3, 0, 5, ["apache", "mit"], ["apache", "mit"], 1.0),
        (2, 7, 0, None, None, [], [], 0.0),
        (3, 7, 0, None, None, [], ["cc-by-nc"], 1.0),
    ]
    assert_rows_equal(scan_licenses(documents(rows)), expected)


def test_custom_templates_work_without_phrases_and_require_two_words(no_docs):
    licenses_df = scan_licenses(
        documents([(1, "For staff only")]), {}, [("closed", "staff only")]
    )
    assert_rows_equal(licenses_df.select("labels"), [(["closed"],)])
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(no_docs, templates=[("closed", "confidential")])


def test_empty_input_returns_no_licenses(no_docs):
    assert scan_licenses(no_docs).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    reference_rows = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row, ",".join(phrase_labels), ",".join(all_labels), score)
        for *row, phrase_labels, all_labels, score in reference_rows
    ]
    assert_rows_equal(queries.license_labels(spark, sample_dir), expected)
