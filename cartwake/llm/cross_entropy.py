"""Score documents by the cross-entropy difference between a target and a background model.

From Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The two bigram
models share a vocabulary, and each is smoothed the same way towards its own unigram distribution::

    p(word) = (count(word) + 1) / (tokens + vocabulary size)
    p(word | previous) = (count(previous word) + prior * p(word)) / (count(previous) + prior)

The bigram counts grow with the corpus, so they are hash-partitioned into shards rather than pruned
or broadcast. Each block of documents sends its distinct bigrams and their counts to the shards,
which aggregate them and respond with the totals. A frequent bigram is therefore sent only once per
block. Word ids and counts are resolved the same way in an earlier stage.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartwake.llm.arrays import (
    to_binary_column,
    changes,
    lengths_to_offsets,
    compress_column,
    mix_bits,
    decompress_column,
)
from cartwake.llm.documents import select_texts
from cartwake.llm.vocabulary import (
    MODELS,
    VocabularyStats,
    sum_counts_by_key,
    build_vocabulary,
    write_token_blocks,
)

_REQUEST_SCHEMA = "asker long, shard long, bigrams binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, answer binary"
_LOSS_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def score_cross_entropy(
    docs: DataFrame,
    in_target: Column,
    prior: float = 500.0,
    min_count: int = 2,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens``, both losses and ``score`` for each row.

    The target model is fit on rows where ``in_target`` is true, and the background model on all
    rows. ``target_loss`` and ``background_loss`` are in bits per token, and ``score`` is the first
    minus the second: lower is closer to the target. Scoring is leave-one-out: a row's own counts
    are excluded, so being in the target gives it no advantage. Words that occur fewer than
    ``min_count`` times overall map to a single unknown token, regardless of corpus size.

    End-of-text is a token, so null and empty texts have one token. Texts are never truncated.
    Duplicate rows and rows with null ids are all counted and scored. With no target rows the target
    model is uniform, and empty input returns no rows. ``block_bytes`` only affects performance.
    """
    if prior <= 0 or min_count <= 0:
        raise ValueError(
            "The prior and the count that admits a word must be above zero"
        )
    texts = select_texts(docs, coalesce(in_target, lit(False)).alias("in_target"))
    blocks = write_token_blocks(texts, block_bytes)
    vocabulary, words = build_vocabulary(blocks, min_count, block_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(2 * max(vocabulary.tokens) / block_bytes), parallelism)

    def build_requests(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(block_row, responses, vocabulary, shards).requests()

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        return _aggregate_bigram_counts(requests, vocabulary)

    def score_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        is_word_response = responses["of_words"]
        block = _Block(
            block_row, responses.filter(is_word_response), vocabulary, shards
        )
        return block.losses(responses.filter(pc.invert(is_word_response)), prior)

    by_block = blocks.drop("words").groupBy("block")
    requests = by_block.cogroup(words.groupBy("asker")).applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    bigrams = requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
    responses = words.selectExpr("*", "true AS of_words").union(
        bigrams.selectExpr("*", "false")
    )
    losses = by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        score_block, _LOSS_SCHEMA
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _aggregate_bigram_counts(
    requests: pa.Table, vocabulary: VocabularyStats
) -> pa.Table:
    """Sum one shard's counts and return each request's corpus totals, in its bigram order."""
    bigrams, offsets = decompress_column(requests["bigrams"], vocabulary.id_type, 2)
    counts, _ = decompress_column(
        requests["counts"], vocabulary.count_type, len(MODELS)
    )
    totals, inverse = sum_counts_by_key(
        to_binary_column(bigrams, np.arange(len(bigrams) + 1)), counts
    )
    responses = compress_column(totals[inverse], offsets)
    return requests.select(["asker", "shard"]).append_column("answer", responses)


class _Block:
    """A stored token block and its vocabulary lookup results, decoded into per-token arrays."""

    def __init__(
        self,
        row: pa.Table,
        responses: pa.Table,
        vocabulary: VocabularyStats,
        shards: int,
    ):
        self._stored = record = row.to_struct_array()[0]
        self._vocabulary = vocabulary
        self._lengths = record["lengths"].values.to_numpy()
        self._owners = np.repeat(np.arange(len(self._lengths)), self._lengths)
        self._in_target = record["in_target"].values.to_numpy(zero_copy_only=False)[
            self._owners
        ]
        word_ids, self._word_counts, self._words = vocabulary.encode(record, responses)
        # Every document ends with the boundary token, which is also the next one's start context.
        self._previous = np.roll(self._words, 1)
        pairs = self._previous.astype(np.uint64) << 32 | self._words
        pairs, self._places = np.unique(pairs, return_inverse=True)
        self._bigrams = np.column_stack(
            [word_ids[pairs >> 32], word_ids[pairs.astype(np.uint32)]]
        )
        first_ids, second_ids = self._bigrams.astype(np.uint64).T
        hashes = mix_bits(mix_bits(first_ids) + second_ids)
        self._shards = (hashes % shards).astype(np.min_scalar_type(shards))
        self._order_asked = np.argsort(self._shards, kind="stable")

    def requests(self) -> pa.Table:
        """Build one request per shard, with the bigrams that hash to it and their block counts."""
        counts = [np.bincount(self._places, self._in_target), np.bincount(self._places)]
        counts = np.column_stack(counts).astype(self._vocabulary.count_type)
        shard_ids = self._shards[self._order_asked]
        offsets = np.append(np.flatnonzero(changes(shard_ids)), len(shard_ids))
        return pa.table(
            {
                "asker": pa.repeat(self._stored["block"], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]].astype(np.int64),
                "bigrams": compress_column(self._bigrams[self._order_asked], offsets),
                "counts": compress_column(counts[self._order_asked], offsets),
            }
        )

    def losses(self, responses: pa.Table, prior: float) -> pa.Table:
        """Compute each document's leave-one-out loss, in bits per token, under both models."""
        sorted_responses = responses.sort_by("shard")["answer"]
        totals, _ = decompress_column(
            sorted_responses, self._vocabulary.count_type, len(MODELS)
        )
        bigram_totals = np.empty(totals.shape, np.int64)
        bigram_totals[self._order_asked] = totals
        doc_word_counts = self._own_counts(self._words)
        doc_bigram_counts = self._own_counts(self._places)
        columns = {
            "doc_id": self._stored["doc_ids"].values,
            "in_target": self._stored["in_target"].values,
            "n_tokens": self._lengths,
        }
        doc_starts = lengths_to_offsets(self._lengths)[:-1]
        counts = zip(self._vocabulary.tokens, self._word_counts.T, bigram_totals.T)
        models = zip(MODELS, counts, (self._in_target, True))
        for (
            model,
            (total_tokens, word_counts, bigram_counts),
            in_training_set,
        ) in models:
            loo_word_counts = (
                word_counts[self._words] - in_training_set * doc_word_counts
            )
            loo_token_counts = (
                total_tokens - in_training_set * self._lengths[self._owners]
            )
            pseudocounts = (
                prior
                * (loo_word_counts + 1)
                / (loo_token_counts + self._vocabulary.size)
            )
            loo_bigram_counts = (
                bigram_counts[self._places] - in_training_set * doc_bigram_counts
            )
            loo_context_counts = word_counts[
                self._previous
            ] - in_training_set * np.roll(doc_word_counts, 1)
            token_losses = np.log2(
                (loo_context_counts + prior) / (loo_bigram_counts + pseudocounts)
            )
            columns[f"{model}_loss"] = (
                np.add.reduceat(token_losses, doc_starts) / self._lengths
            )
        return pa.table(columns)

    def _own_counts(self, values: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's value."""
        keys = self._owners << 32 | values
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]
