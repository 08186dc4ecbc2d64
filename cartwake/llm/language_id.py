"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent character n-grams. The out-of-place distance from a text to a language sums the rank
differences over the n-grams in the text's profile, with the maximum penalty for any missing from
the language's. N-grams span one to three characters of a lowercased, space-padded word.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, struct

from cartwake.llm.arrays import iter_row_bytes, concat_ranges
from cartwake.llm.characters import CharClass, code_points, classify_code_points
from cartwake.llm.documents import valid_utf8_text, select_texts
from cartwake.llm.workers import (
    Batches,
    map_batches,
    map_column,
    split_batches_by_size,
    use_small_batches,
)
from cartwake.plans.ranking import top_per_group

UNDETERMINED = "und"

# Profiles are sent to every task, so cap their number in case the label column is dirty.
_MAX_LANGUAGES = 2000
_BYTES_PER_COUNT_BATCH = 2**20
# Counting n-grams uses about 100 bytes of memory per character.
_CHARACTERS_PER_CHUNK = 2**17
_BITS_PER_CHARACTER = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as parallel arrays sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def guess(self, text: Column, max_ngrams: int = 300) -> Column:
        """Predict the nearest language as a struct of ``lang_pred`` and a ``score`` in [0, 1]."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                self._nearest(data.decode(), max_ngrams)
                for data in iter_row_bytes(texts)
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return map_column(text, predict_batch, "lang_pred string, score double")

    def resembles(
        self, text: Column, min_scores: Mapping[str, float], max_ngrams: int = 300
    ) -> Column:
        """Return whether the score is positive and exceeds the predicted language's threshold."""

        def check_thresholds(texts: pa.Array) -> pa.Array:
            predictions = (
                self._nearest(data.decode(), max_ngrams)
                for data in iter_row_bytes(texts)
            )
            above_threshold = [
                score > 0 and score > min_scores[language]
                for language, score in predictions
            ]
            return pa.array(above_threshold, pa.bool_())

        return map_column(text, check_thresholds, "boolean")

    def _nearest(self, text: str, max_ngrams: int) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_ngrams, self.size)]
        ]
        match_starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[match_indices] - np.repeat(np.arange(len(profile)), match_counts)
        )
        # Sum (maximum penalty - rank difference) per language, so missing n-grams can be skipped.
        similarities = np.bincount(
            self.owners[match_indices], self.size - rank_diffs, len(self.languages)
        )
        best_index = similarities.argmax()
        return self.languages[best_index], float(
            similarities[best_index] / (self.size * len(profile))
        )


def fit_profiles(
    docs: DataFrame, label_col: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Build a profile of each language's ``size`` most frequent n-grams from all labeled rows.

    Frequency ties are broken by n-gram length, then lexicographically.
    """

    def count_ngrams_by_language(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, _BYTES_PER_COUNT_BATCH):
            for language in batch["lang"].unique():
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = _count_ngrams(
                    b" ".join(iter_row_bytes(language_texts)).decode()
                )
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})

    labeled_docs = select_texts(
        docs, docs[label_col].cast("string").alias("lang")
    ).filter("lang IS NOT NULL")
    counts = map_batches(
        labeled_docs.drop("doc_id"),
        count_ngrams_by_language,
        "lang string, gram long, count long",
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_per_group(totals, "lang", [desc("count"), "gram"], size)
    profiles = top_ngrams.groupBy("lang").agg(
        collect_list(struct("gram", "place")).alias("grams")
    )
    with use_small_batches(docs.sparkSession):
        table = profiles.limit(_MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(table) > _MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_col} has over {_MAX_LANGUAGES} values. Are they languages?"
        )
    ngram_lists = table["grams"].combine_chunks()
    ngrams, ranks = (field.to_numpy() for field in ngram_lists.flatten().flatten())
    language_indices = ngram_lists.value_parent_indices().to_numpy()
    order = np.argsort(ngrams)
    languages = table["lang"].to_pylist()
    return LanguageProfiles(
        languages, size, ngrams[order], language_indices[order], ranks[order] - 1
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is ``1 - distance / maximum distance``. Ties between languages are broken
    alphabetically. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if ``profiles`` is empty. Rows are scored independently, including duplicate rows and
    null IDs. Empty input returns no rows.
    """
    predictions = select_texts(docs).select(
        "doc_id", profiles.guess(col("text")).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def fit_min_scores(
    docs: DataFrame, profiles: LanguageProfiles, label_col: str = "lang"
) -> dict[str, float]:
    """Compute each language's threshold as half the median score of the texts with its label.

    Zero scores, such as those of texts without letters, are excluded. A text below the threshold
    is closer to having no overlap with the profile than to a typical text in that language. Unlike
    the minimum, the median is robust to outliers and does not decrease as the dataset grows.
    """
    # Round to limit the number of distinct values the median aggregation has to track.
    score = F.round(profiles.guess(valid_utf8_text(docs))["score"], 3).alias("score")
    labeled_docs = docs.filter(docs[label_col].isNotNull())
    scores = labeled_docs.select(docs[label_col].cast("string").alias("lang"), score)
    medians = scores.groupBy("lang").agg(expr("zeroifnull(median(nullifzero(score)))"))
    return {language: median / 2 for language, median in medians.collect()}


def drop_unknown_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | Mapping[str, float] = 0.1,
) -> DataFrame:
    """Filter to rows that ``identify_languages`` scores above ``min_score``, without a shuffle.

    Texts without letters are always dropped. The default threshold also drops texts in scripts
    that no profile covers. To drop unknown languages in a known script too, pass the result of
    ``fit_min_scores``, which applies the threshold of each text's predicted language.
    If ``profiles`` is empty, there is nothing to score against, so any text with a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(valid_utf8_text(docs).rlike(r"\p{L}"))
    if not isinstance(min_score, Mapping):
        min_score = dict.fromkeys(profiles.languages, min_score)
    return docs.filter(profiles.resembles(valid_utf8_text(docs), min_score))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct integer-encoded n-grams in ascending order, and their counts."""
    codes = code_points(f" {text.lower()}  ")
    char_classes = classify_code_points(codes)
    if char_classes.min() > CharClass.LETTER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(char_classes <= CharClass.MARK.value, codes, _SPACE)
    chunk_counts = [
        _count_chunk_ngrams(
            codes[start : start + _CHARACTERS_PER_CHUNK + 2].astype(np.int64)
        )
        for start in range(0, len(codes) - 2, _CHARACTERS_PER_CHUNK)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_chunk_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin before the last two characters."""
    in_word = codes != _SPACE
    unigrams = codes[:-2]
    bigrams = unigrams << _BITS_PER_CHARACTER | codes[1:-1]
    trigrams = bigrams << _BITS_PER_CHARACTER | codes[2:]
    first_in_word = in_word[:-2]
    second_in_word = in_word[1:-1]
    ngrams = np.concatenate(
        [
            unigrams[first_in_word],
            bigrams[first_in_word | second_in_word],
            trigrams[second_in_word],
        ]
    )
    return np.unique(ngrams, return_counts=True)
