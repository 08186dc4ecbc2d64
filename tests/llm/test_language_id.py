"""Tests for language identification against a brute-force reference and held-out documents."""

from collections import Counter

import pytest
import regex

from cartwake.llm import queries
from cartwake.llm.language_id import (
    drop_unknown_languages,
    identify_languages,
    fit_profiles,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING"
SYLLABLES_BY_LANG = {
    "aa": SYLLABLES,
    "bb": ("sch", "ü", "ng", "te", "ber", "ich"),
    "cc": ("да", "ни", "ко"),
}
LABELLED_ROWS = [
    *(
        (None, generate_text((lang, n), 200, SYLLABLES_BY_LANG[lang]), lang)
        for lang in SYLLABLES_BY_LANG
        for n in "123"
    ),
    *((None, generate_text(("aa", n), 200), "twin of aa") for n in "123"),
    (None, None, "no text"),
    (None, "unlabelled " * 50, None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(documents(LABELLED_ROWS, DOCUMENT_SCHEMA), size=200)


def top_ngrams(texts, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force(text, size=200):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = top_ngrams([text], size)
    distances = []
    for lang in (*SYLLABLES_BY_LANG, "twin of aa"):
        lang_profile = top_ngrams(
            [text for _, text, label in LABELLED_ROWS if label == lang], size
        )
        rank_diffs = (
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (size * len(doc_profile))


def test_edge_case_out_of_place_distances_match_brute_force(profiles):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "\u0301"),
        *(
            (31, generate_text(0, 30, syllables))
            for syllables in SYLLABLES_BY_LANG.values()
        ),
    ]
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert_rows_equal(identify_languages(documents(rows), profiles), expected)
    assert {lang for _, lang, _ in expected} == {"und", *SYLLABLES_BY_LANG}


def test_weights_start_and_end_of_long_text_equally(profiles):
    text = (
        f"{generate_text(0, 1000)} " * 170
        + f"{generate_text(0, 1000, SYLLABLES_BY_LANG['bb'])} " * 50
    )
    assert_rows_equal(
        identify_languages(documents([(1, text)]), profiles), [(1, *brute_force(text))]
    )


def test_drops_texts_without_letters_or_in_unknown_script(profiles):
    rows = [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[10:], (30, "1234"), (31, "日本語の文")]
    docs_df = documents(rows)
    filtered_df = drop_unknown_languages(docs_df, profiles)
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS[10:])
    assert filtered_df.dtypes == docs_df.dtypes and "Join" not in get_physical_plan(
        filtered_df
    )


def test_language_is_undetermined_without_training_labels(no_docs):
    empty_profiles = fit_profiles(documents([], DOCUMENT_SCHEMA))
    assert_rows_equal(
        identify_languages(documents([(1, "text")]), empty_profiles), [(1, "und", 0.0)]
    )
    assert identify_languages(no_docs, empty_profiles).collect() == []
    filtered_df = drop_unknown_languages(
        documents([(1, "text"), (2, "42"), (3, None)]), empty_profiles
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.1 < len(is_correct) / len(predictions) < 0.3
    )
    assert sum(is_correct) / len(is_correct) > 0.97
