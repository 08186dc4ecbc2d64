"""Units for measuring repeated text: bytes or whole words.

Each class views a flat byte array as an indexed sequence of units. Within one array, ``symbols``
are equal if and only if the units are. ``hashes`` depend only on each unit's own bytes.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, ltrim, regexp_replace
from xxhash import xxh64_intdigest

from cartwake.llm.arrays import to_binary_column


class ByteUnits:
    """Treats each byte as a unit."""

    def __init__(self, data: np.ndarray):
        self.symbols = data

    @staticmethod
    def data_of(text: Column) -> Column:
        return text.cast("binary")

    def hashes(self) -> np.ndarray:
        return self.symbols

    def positions(self, indices: np.ndarray) -> np.ndarray:
        return indices

    def numbers(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets


class WordUnits:
    """Treats each word as a unit, with one trailing space so no word is a prefix of another."""

    def __init__(self, data: np.ndarray):
        self._starts = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        self._words = to_binary_column(data, self._starts).dictionary_encode()
        self.symbols = self._words.indices.to_numpy()

    @staticmethod
    def data_of(text: Column) -> Column:
        """Normalize ASCII whitespace to a single space after each word and cast to binary."""
        normalized = regexp_replace(concat(text, lit(" ")), r"\s{2,}|[\t-\r]", " ")
        return ltrim(normalized).cast("binary")

    def hashes(self) -> np.ndarray:
        distinct_words = self._words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)[
            self.symbols
        ]

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert word indices to their starting byte offsets."""
        return self._starts[indices]

    def numbers(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to word indices (the inverse of ``positions``)."""
        return np.searchsorted(self._starts, byte_offsets)


class RepeatWindow(NamedTuple):
    """The number of consecutive units that must occur at least twice to count as a repeat."""

    length: int
    units: type[ByteUnits] | type[WordUnits]
