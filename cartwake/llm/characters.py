"""Convert text to code point arrays and map characters to coarse character classes."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np


class CharClass(IntEnum):
    """Coarse character classes, ordered with letters first, followed by combining marks."""

    CAPITAL = 0
    LETTER = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6


# Maps a Unicode general category, or its first letter, to a character class.
_CATEGORIES = {
    "Lu": CharClass.CAPITAL,
    "L": CharClass.LETTER,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
}
# Punctuation typical of ordinary prose. All other punctuation is classified as a symbol.
_PUNCTUATION = ".,;:?'\"()-‘’“”–—、。，"


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the ``CharClass`` of each code point."""
    return _build_class_table(1 << max(int(codes.max(initial=0)).bit_length(), 14))[
        codes
    ]


@cache
def _build_class_table(limit: int) -> np.ndarray:
    return np.fromiter(
        map(_classify_character, map(chr, range(min(limit, sys.maxunicode + 1)))),
        np.uint8,
    )


def _classify_character(character: str) -> CharClass:
    if character.isspace():
        return CharClass.SPACE
    if character in _PUNCTUATION:
        return CharClass.PUNCTUATION
    category = unicodedata.category(character)
    return _CATEGORIES.get(category, _CATEGORIES.get(category[0], CharClass.SYMBOL))
