"""Document quality classification using calibrated kernel ridge regression on text statistics.

Random Fourier features, from Rahimi and Recht, "Random Features for Large-Scale Kernel Machines"
(2007), approximate the Gaussian kernel with a fixed-dimension dot product. This allows training on
every labeled row: each partition accumulates its normal equations, and only their sum is solved on
the driver. Isotonic regression then calibrates ridge scores to the probability that a document is
high quality. It is fitted on leave-one-out scores so that ridge overfitting does not bias it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, stddev_pop, zeroifnull

from cartwake.llm.text_statistics import Statistics, compute_text_statistics
from cartwake.llm.workers import Batches, map_batches, map_column
from cartwake.plans.lineage import materialize_to_parquet

_NUM_INPUTS = len(Statistics._fields)
_ROWS_PER_BATCH = 4096
# Each partition emits fixed-size normal equations, so it should have many more rows than features.
_ROWS_PER_PARTITION = 25_000
# Bin width for grouping ridge scores before calibration.
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, bandwidths: np.ndarray, size: int, seed: int
    ) -> Self:
        """Sample ``size`` random features for a kernel with the given per-statistic bandwidths."""
        directions = np.random.default_rng(seed).standard_normal(
            (len(means), size // 2)
        )
        return cls(means, directions / bandwidths[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def of(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (inputs - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a calibrated ``score`` per row of ``compute_text_statistics``."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            raw_scores = [
                self.features.of(chunk) @ self.weights
                for chunk in _iter_slices(statistics)
            ]
            return pa.array(
                np.interp(np.hstack([[], *raw_scores]), self.ridge_scores, self.chances)
            )

        score = map_column(col("statistics"), score_batch, "double")
        return doc_stats.select("doc_id", score.alias("score"))


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its quality label is 1.

    ``labels`` holds ``doc_id`` and ``quality`` for the training documents, and ``fit_params`` are
    passed to ``fit_quality_model``. A score depends only on the full text, with null text treated
    as empty. Duplicate rows and null IDs are scored normally. Empty input returns no rows. If
    there is no training data, every score is 0.5.
    """
    doc_stats = compute_text_statistics(docs)
    return fit_quality_model(doc_stats, labels, **fit_params).score(doc_stats)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows labeled 0 or 1, averaging multiple labels for the same ID.

    ``kernel_width`` is measured in standard deviations of each statistic.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    train_df = materialize_to_parquet(
        doc_stats.join(mean_labels, "doc_id").select("statistics", "label")
    )
    n_rows, means, stddevs = _compute_moments(train_df)
    feature_map = FourierFeatures.draw(means, kernel_width * stddevs, n_features, seed)
    if not n_rows:
        return QualityModel(
            feature_map, np.zeros(feature_map.size), np.zeros(1), np.full(1, 0.5)
        )
    repartitioned_df = train_df.repartition(math.ceil(n_rows / _ROWS_PER_PARTITION))
    equations = _normal_equations(repartitioned_df, feature_map)
    # Avoid ``inv`` and ``solve``: their threaded factorization can hang after PySpark forks the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    calibration_curve = _fit_calibration(
        _leave_one_out_scores(train_df, feature_map, inverse, weights)
    )
    return QualityModel(feature_map, weights, *calibration_curve)


def _compute_moments(train_df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each statistic's mean and standard deviation (1 if constant)."""
    input_cols = [col("statistics")[i] for i in range(_NUM_INPUTS)]
    n_rows, means, stddevs = train_df.agg(
        count("*"),
        array(*(zeroifnull(avg(column)) for column in input_cols)),
        array(*(zeroifnull(stddev_pop(column)) for column in input_cols)),
    ).first()
    return n_rows, np.array(means), np.where(np.array(stddevs) > 1e-6, stddevs, 1.0)


def _normal_equations(train_df: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[X.T @ X | X.T @ y]`` for features X and labels y."""
    shape = (feature_map.size, feature_map.size + 1)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for features, labels in _iter_examples(batches, feature_map):
            sums += features.T @ np.column_stack([features, labels])
        flat_indices = np.ravel_multi_index(
            np.triu_indices(shape[0], m=shape[1]), shape
        )
        yield pa.record_batch({"cell": flat_indices, "value": sums.flat[flat_indices]})

    partial_sums = map_batches(
        train_df, compute_partial_sums, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    equations[:, :-1] += np.triu(equations[:, :-1], 1).T
    return equations


def _leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Return each row's ``label`` and its ``score`` from a ridge model fitted on all other rows."""

    def score_batches(batches: Batches) -> Batches:
        for features, labels in _iter_examples(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

    return map_batches(train_df, score_batches, "score double, label double")


def _fit_calibration(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    binned_scores = scores.groupBy(floor(col("score") / _SCORE_STEP)).agg(
        avg("score").alias("features"),
        avg("label").alias("label"),
        count("*").alias("rows"),
    )
    calibrator = IsotonicRegression(weightCol="rows").fit(binned_scores.coalesce(1))
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray().clip(0, 1)


def _iter_examples(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in (chunk for batch in batches for chunk in _iter_slices(batch)):
        yield feature_map.of(chunk["statistics"]), chunk["label"].to_numpy()


def _iter_slices(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )
