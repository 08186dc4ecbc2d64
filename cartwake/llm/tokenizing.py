"""Encode texts as token ids using any tokenizer file from the ``tokenizers`` library.

Most tokenizers never emit a token that spans two words. For those, each batch is split into words,
and each distinct word is encoded once and cached on the worker. The result is the same as encoding
the full text.
"""

import os
from array import array
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartwake.llm.arrays import to_binary_column, flatten_binary_column
from cartwake.llm.workers import kept_for_step, release_memory

# All operators output token ids as little-endian unsigned 32-bit integers in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 40 * 2**20
_LEXICON_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 1024
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Every sequence of three of these is used to check that word-by-word encoding is safe.
_PROBE_STRINGS = ("the", "É", "7", " ", "\n", "\u00a0", ".", ",", "'s", "!", "語")


class Encoder:
    """Tokenizer wrapper that disables padding and truncation and treats special tokens as text."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        self._known = _LEXICON_SCHEMA.empty_table()
        self.by_words = self._keeps_words_apart()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and counts per text."""
        data, offsets = flatten_binary_column(texts)
        bounds = _find_word_boundaries(data, offsets) if self.by_words else offsets
        words = to_binary_column(data, bounds).dictionary_encode()
        release_memory()
        ids, starts = flatten_binary_column(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        release_memory()
        ends = starts[np.searchsorted(bounds, offsets[1:])]
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1

    def _ids_of(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of distinct words, using the cache where possible."""
        word_indices = pc.index_in(self._known["word"], words)
        release_memory()
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._lexicon_of(words.take(misses))
        batch_entries = pa.concat_tables(
            [self._known.filter(word_indices.is_valid()), new_entries]
        )
        if len(new_entries):
            # When the cache is full, evict all but the most recently used words (this batch's).
            is_full = self._known.nbytes + new_entries.nbytes > _MAX_CACHE_BYTES
            self._known = (
                batch_entries
                if is_full
                else pa.concat_tables([self._known, new_entries])
            )
        return batch_entries["ids"].take(np.argsort(np.append(hits, misses)))

    def _lexicon_of(self, words: pa.Array) -> pa.Table:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = [
            array("I", token_ids).tobytes()
            for chunk in chunks
            for token_ids in self._encode_each(chunk)
        ]
        return pa.table([words, ids], schema=_LEXICON_SCHEMA)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False

        def tokenize(texts: list[str]) -> tuple[list[str], list[int]]:
            pre_tokens = [
                piece
                for text in texts
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
            return pre_tokens, [
                token for ids in self._encode_each(texts) for token in ids
            ]

        probe_text = "".join(map("".join, product(_PROBE_STRINGS, repeat=3)))
        data, offsets = flatten_binary_column(pa.array([probe_text]))
        words = (
            to_binary_column(data, _find_word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        return tokenize(words) == tokenize([probe_text])


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file local to the driver. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across the tasks of a step."""
    return kept_for_step(Encoder, tokenizer_json)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at the start of whitespace, and between a lowercase ASCII
    letter and a period or comma.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_punctuation = (next_bytes == ord(".")) | (next_bytes == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space & (prev_bytes > ord(" ")) | is_punctuation & (
        prev_bytes - ord("a") < 26
    )
    non_ascii_ends = np.flatnonzero(is_space & (prev_bytes >= 0x80))
    is_boundary[
        non_ascii_ends[np.isin(data[non_ascii_ends - 1], _UNICODE_SPACE_BYTES)] + 1
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
