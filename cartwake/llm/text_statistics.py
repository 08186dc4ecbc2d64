"""Language-agnostic text statistics used as features for document quality scoring."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwake.llm.arrays import iter_row_bytes
from cartwake.llm.characters import CharClass, code_points, classify_code_points
from cartwake.llm.documents import select_texts
from cartwake.llm.workers import map_column
from cartwake.plans.lineage import materialize_to_parquet

# Terminal punctuation that typically ends a line of prose.
_SENTENCE_ENDS = (".", "?", '"', "”", "。")
_SHORT_WORD_LENGTH = 3


class Statistics(NamedTuple):
    log_words: float
    log_word_length: float
    log_words_per_line: float
    letter_share: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    short_word_share: float
    distinct_word_share: float
    commonest_word_share: float
    repeated_line_share: float
    finished_line_share: float
    compressed_share: float


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, materialized so texts are read only once."""

    def measure_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            [measure(data) for data in iter_row_bytes(column)], pa.list_(pa.float32())
        )

    statistics = map_column(col("text"), measure_batch, "array<float>")
    return materialize_to_parquet(
        select_texts(docs).select("doc_id", statistics.alias("statistics"))
    )


def measure(data: bytes) -> Statistics:
    """Compute statistics over an entire UTF-8 text. Ratios with a zero denominator are 0."""
    text = data.decode()
    class_counts = np.bincount(
        classify_code_points(code_points(text)), minlength=len(CharClass)
    ).tolist()
    n_letters = (
        class_counts[CharClass.CAPITAL]
        + class_counts[CharClass.LETTER]
        + class_counts[CharClass.MARK]
    )
    n_non_space = len(text) - class_counts[CharClass.SPACE]
    word_counts = Counter(text.split())
    n_words = word_counts.total()
    n_short_words = sum(
        n
        for word, n in word_counts.items()
        if len(word) <= _SHORT_WORD_LENGTH and word.isalpha()
    )
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_punctuated_lines = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return Statistics(
        log_words=math.log1p(n_words),
        log_word_length=math.log1p(_safe_divide(n_non_space, n_words)),
        log_words_per_line=math.log1p(_safe_divide(n_words, len(lines))),
        letter_share=_safe_divide(n_letters, n_non_space),
        capital_share=_safe_divide(class_counts[CharClass.CAPITAL], n_letters),
        digit_share=_safe_divide(class_counts[CharClass.DIGIT], n_non_space),
        punctuation_share=_safe_divide(
            class_counts[CharClass.PUNCTUATION], n_non_space
        ),
        symbol_share=_safe_divide(class_counts[CharClass.SYMBOL], n_non_space),
        short_word_share=_safe_divide(n_short_words, n_words),
        distinct_word_share=_safe_divide(len(word_counts), n_words),
        commonest_word_share=_safe_divide(
            max(word_counts.values(), default=1) - 1, n_words
        ),
        repeated_line_share=_safe_divide(len(lines) - len(set(lines)), len(lines)),
        finished_line_share=_safe_divide(n_punctuated_lines, len(lines)),
        compressed_share=min(
            _safe_divide(len(pa.compress(data, "zstd")), len(data)), 1.0
        ),
    )


def _safe_divide(part: int, whole: int) -> float:
    return part / whole if whole else 0.0
