"""Tests that the quality classifier matches a single-node ridge fit and flags low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm import quality, queries
from cartwake.llm.quality import FourierFeatures, fit_quality_model, score_quality
from cartwake.llm.text_statistics import measure, compute_text_statistics
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

LABEL_SCHEMA = "doc_id LONG, quality INT"

# Synthetic corruptions that produce low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 80,
)
ROWS = [
    (1000 + n, TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text)
    for n in range(300)
    for text in [generate_text(n, 30 + n)]
]
TRUE_LABELS = {doc_id: int(doc_id % 4 > 0) for doc_id, _ in ROWS}
TRAINING_LABELS = [
    (doc_id, label) for doc_id, label in TRUE_LABELS.items() if doc_id % 5
]


def test_text_statistics_match_hand_computed_values():
    actual = measure("Él va, él va.\n\nA | 42\nA | 42\n".encode())
    expected_ratios = (
        10 / 18,
        3 / 10,
        4 / 18,
        2 / 18,
        2 / 18,
        4 / 10,
        7 / 10,
        1 / 10,
        1 / 3,
        1 / 3,
        1,
    )
    assert actual == pytest.approx((*np.log1p([10, 18 / 10, 10 / 3]), *expected_ratios))
    assert not any(measure(b""))


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=0).of(
        pa.array(points.tolist())
    )
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_partitioned_fit_solves_global_ridge_with_monotonic_calibration(monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_PARTITION", 50)
    statistics_df = compute_text_statistics(documents(ROWS))
    model = fit_quality_model(
        statistics_df,
        make_dataframe(LABEL_SCHEMA, TRAINING_LABELS),
        n_features=32,
        penalty=0.5,
    )
    statistics = dict(collect_rows(statistics_df))
    features = model.features.of(
        pa.array([statistics[doc_id] for doc_id, _ in TRAINING_LABELS])
    )
    residuals = (
        np.array([label for _, label in TRAINING_LABELS]) - features @ model.weights
    )
    assert features.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-8)
    assert all(np.diff(model.chances) >= 0) and (
        model.chances[0],
        model.chances[-1],
    ) == (0, 1)


def test_classifies_held_out_documents_despite_edge_case_rows_and_labels():
    labels_df = make_dataframe(
        LABEL_SCHEMA,
        [*TRAINING_LABELS, TRAINING_LABELS[0], (None, 1), (1, None), (2, 7), (999, 1)],
    )
    scored_rows = collect_rows(
        score_quality(documents([*ROWS, *EDGE_CASE_ROWS]), labels_df)
    )
    assert len(scored_rows) == len(ROWS) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert all(
        (scores[doc_id] >= 0.5) == TRUE_LABELS[doc_id]
        for doc_id in TRUE_LABELS
        if doc_id % 5 == 0
    )
    assert scores[1] == scores[2]


def test_scores_default_to_one_half_without_training_data(no_docs):
    assert_rows_equal(
        score_quality(documents(ROWS[:2]), make_dataframe(LABEL_SCHEMA, [])),
        [(1000, 0.5), (1001, 0.5)],
    )
    assert (
        score_quality(no_docs, make_dataframe(LABEL_SCHEMA, TRAINING_LABELS)).collect()
        == []
    )


def test_fits_with_single_label():
    scored_df = score_quality(
        documents(ROWS[:2]), make_dataframe(LABEL_SCHEMA, [(1001, 1)])
    )
    assert_rows_equal(scored_df, [(1000, 1.0), (1001, 1.0)])


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in predictions
        if row.doc_id in true_labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) / len(is_correct) > 0.95
