"""Shared vocabulary and word counts for a target and a background language model.

The vocabulary grows with the corpus, so it is never held on a single machine. Each block of
documents sends its distinct words to shards, which aggregate the counts and assign ids to frequent
words. Hashes are only used for sharding; words are compared by their bytes.
"""

import math
import string
import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from cartwake.llm.arrays import (
    to_binary_column,
    changes,
    to_list_column,
    compress_column,
    decompress_column,
    flatten_binary_column,
)
from cartwake.llm.workers import Batches, map_batches, split_batches_by_size
from cartwake.plans.lineage import materialize_to_parquet

# The id of out-of-vocabulary words.
UNKNOWN = 0
MODELS = ("target", "background")

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, in_target array<boolean>, lengths array<long>, ranks binary, "
    "words binary, counts binary, word_bytes long, target long, background long"
)
_REQUEST_SCHEMA = "asker long, shard long, words binary, counts binary"
_RESPONSE_SCHEMA = (
    "asker long, shard long, answer binary, size long, target long, background long"
)
_STORAGE_DTYPE = np.dtype("<u4")
# Safe as sentinels because a tokenized word is never empty and never contains a space.
_BOUNDARY, _SEPARATOR = b"", b" "
_SPACE, _PUNCTUATION, _WORD = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte <= ord(" ")
        else _PUNCTUATION if chr(byte) in string.punctuation else _WORD
    )
    for byte in range(256)
)


class VocabularyStats(NamedTuple):
    """Totals across all shards. ``tokens`` and ``unknown`` have a count for each of ``MODELS``."""

    size: int
    tokens: list[int]
    unknown: list[int]
    shards: int
    id_type: np.dtype
    count_type: np.dtype

    def encode(
        self, block: pa.StructScalar, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct ids, their corpus counts, and each token's index into them."""
        responses = responses.sort_by("shard")
        entries, offsets = decompress_column(
            responses["answer"], self.count_type, 1 + len(MODELS)
        )
        shard_ids = np.repeat(responses["shard"].to_numpy(), np.diff(offsets))
        local_ids = entries[:, 0].astype(np.int64)
        counts = entries[:, 1:].astype(np.int64)
        counts[local_ids == UNKNOWN] = self.unknown
        ids = np.where(
            local_ids == UNKNOWN, UNKNOWN, local_ids * self.shards + shard_ids
        )
        ids, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        index_by_rank = inverse[_argsort_by_frequency(_own_counts(block))].astype(
            _STORAGE_DTYPE
        )
        ranks = decompress_column([block["ranks"]], _STORAGE_DTYPE, 1)[0].ravel()
        return ids.astype(self.id_type), counts[first_indices], index_by_rank[ranks]


def write_token_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Write documents as blocks of distinct ``words``, with tokens encoded by frequency rank.

    Every text ends in a boundary token. Blocks are materialized so that they cannot change after
    their shard requests are sent.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(
            split_batches_by_size(batches, block_bytes)
        ):
            yield _encode_block(
                batch, TaskContext.get().partitionId() << 32 | batch_index
            )

    return materialize_to_parquet(map_batches(documents, encode_batches, _BLOCK_SCHEMA))


def build_vocabulary(
    blocks: DataFrame, min_count: int, shard_bytes: int
) -> tuple[VocabularyStats, DataFrame]:
    """Count the words in all blocks. The target model only counts ``in_target`` documents.

    Every word that occurs at least ``min_count`` times gets an id, regardless of corpus size. The
    rest count as ``UNKNOWN``. Returns the vocabulary stats and a DataFrame with the response
    (``answer``) from each ``shard`` to each requesting block (``asker``).
    """
    model_sums = [zeroifnull(F.sum(model)) for model in MODELS]
    word_bytes, *token_counts = blocks.agg(
        zeroifnull(F.sum("word_bytes")), *model_sums
    ).first()
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(word_bytes / shard_bytes), parallelism)
    count_type = np.min_scalar_type(max(token_counts))

    def build_requests(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            yield _build_shard_requests(block, num_shards, count_type)

    def build_responses(requests: pa.Table) -> pa.Table:
        return _build_shard_responses(requests, min_count, count_type)

    requests = map_batches(
        blocks.select("block", "words", "counts"), build_requests, _REQUEST_SCHEMA
    )
    responses = materialize_to_parquet(
        requests.groupBy("shard").applyInArrow(build_responses, _RESPONSE_SCHEMA)
    )
    shard_stats = responses.select("shard", "size", *MODELS).distinct()
    size_aggs = (zeroifnull(agg_func("size")) for agg_func in (F.sum, F.max))
    num_known, max_shard_size, *unknown_counts = shard_stats.agg(
        *size_aggs, *model_sums
    ).first()
    id_type = np.min_scalar_type((max_shard_size + 1) * num_shards)
    stats = VocabularyStats(
        num_known + 1, token_counts, unknown_counts, num_shards, id_type, count_type
    )
    return stats, responses.select("asker", "shard", "answer")


def sum_counts_by_key(
    keys: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-model totals for each distinct key, and each input key's index into them."""
    key_indices = keys.dictionary_encode().indices.to_numpy()
    totals = [np.bincount(key_indices, column) for column in counts.T]
    return np.column_stack(totals).astype(counts.dtype), key_indices


def tokenize_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens (lowercased words and punctuation runs) and the token count per text."""
    data, offsets = flatten_binary_column(pc.utf8_lower(texts))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.append(changes(byte_classes), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_token = byte_classes[bounds[:-1]] != _SPACE
    tokens = to_binary_column(data, bounds).filter(is_token).dictionary_encode()
    return tokens, np.diff(np.searchsorted(bounds[:-1][is_token], offsets))


def _encode_block(batch: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    """Encode a batch as one block row. Words are sorted by hash, and therefore by shard."""
    tokenized, lengths = tokenize_texts(batch["text"])
    words = [*tokenized.dictionary.to_pylist(), _BOUNDARY]
    tokens = np.insert(tokenized.indices.to_numpy(), np.cumsum(lengths), len(words) - 1)
    in_target = np.repeat(
        batch["in_target"].to_numpy(zero_copy_only=False), lengths + 1
    )
    counts = [
        np.bincount(subset, minlength=len(words))
        for subset in (tokens[in_target], tokens)
    ]
    hash_order = np.argsort(_hash_words(words))
    counts = np.column_stack(counts)[hash_order]
    ranks = np.argsort(hash_order[_argsort_by_frequency(counts)])
    joined_words = _SEPARATOR.join(words[i] for i in hash_order.tolist())
    list_offsets = [0, len(batch)]
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_list_column(batch["doc_id"], list_offsets),
            "in_target": to_list_column(batch["in_target"], list_offsets),
            "lengths": to_list_column(pa.array(lengths + 1), list_offsets),
            "ranks": compress_column(
                ranks.astype(_STORAGE_DTYPE)[tokens], [0, len(tokens)]
            ),
            "words": [joined_words],
            "counts": compress_column(counts.astype(_STORAGE_DTYPE), [0, len(words)]),
            "word_bytes": [len(joined_words)],
            "target": [int(in_target.sum())],
            "background": [len(tokens)],
        }
    )


def _build_shard_requests(
    block: pa.StructScalar, num_shards: int, count_type: np.dtype
) -> pa.RecordBatch:
    """Partition a block's words and counts by hash into one request row per shard."""
    words = block["words"].as_py().split(_SEPARATOR)
    shard_ids = _hash_words(words) * num_shards >> 32
    bounds = np.append(np.flatnonzero(changes(shard_ids)), len(shard_ids))
    return pa.record_batch(
        {
            "asker": pa.repeat(block["block"], len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]],
            "words": [
                _SEPARATOR.join(words[start:stop]) for start, stop in pairwise(bounds)
            ],
            "counts": compress_column(_own_counts(block).astype(count_type), bounds),
        }
    )


def _build_shard_responses(
    requests: pa.Table, min_count: int, count_type: np.dtype
) -> pa.Table:
    """Return the shard-local ids and corpus counts of each request's words, in request order.

    Every row also includes the shard's vocabulary size and each model's out-of-vocabulary count.
    """
    words = pc.split_pattern(requests["words"], _SEPARATOR).combine_chunks().flatten()
    counts, offsets = decompress_column(requests["counts"], count_type, len(MODELS))
    totals, word_indices = sum_counts_by_key(words, counts)
    is_known = totals.max(axis=1) >= min_count
    is_known[
        word_indices[pc.equal(words, _BOUNDARY).to_numpy(zero_copy_only=False)]
    ] = True
    frequency_order = _argsort_by_frequency(totals)
    known_indices = frequency_order[is_known[frequency_order]]
    local_ids = np.full(len(totals), UNKNOWN, count_type)
    local_ids[known_indices] = np.arange(len(known_indices)) + UNKNOWN + 1
    entries = np.column_stack([local_ids, totals])[word_indices]
    stats = zip(
        ("size", *MODELS), (len(known_indices), *totals[~is_known].sum(axis=0).tolist())
    )
    return pa.table(
        {
            "asker": requests["asker"],
            "shard": requests["shard"],
            "answer": compress_column(entries, offsets),
            **{name: pa.repeat(value, len(requests)) for name, value in stats},
        }
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(counts[:, -1], kind="stable")[::-1]


def _own_counts(block: pa.StructScalar) -> np.ndarray:
    return decompress_column([block["counts"]], _STORAGE_DTYPE, len(MODELS))[0]
