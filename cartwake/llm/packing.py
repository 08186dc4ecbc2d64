"""Pack documents into training sequences by concatenating and splitting at a fixed length.

The first pass tokenizes each partition locally and persists the token IDs. Prefix sums over the
partition token counts give each token a global offset, which the second pass uses to build windows.
Texts are never shuffled, and token IDs only for the partial windows at either end of each block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from cartwake.llm.arrays import (
    to_binary_column,
    changes,
    to_list_column,
    lengths_to_offsets,
)
from cartwake.llm.documents import select_texts
from cartwake.llm.tokenizing import TOKEN_ID_DTYPE, get_encoder, broadcast_tokenizer
from cartwake.llm.workers import Batches, map_and_write_batches, map_batches
from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.ranking import rank_globally

_BLOCK_TOKENS = 2**17
_BLOCK_SCHEMA = "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
_BOUNDARY_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_WINDOW_SCHEMA = (
    f"sequence_id long, n_tokens long, ids binary, boundaries array<{_BOUNDARY_TYPE}>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    Sequence IDs start at 0. Each document is tokenized and terminated with ``end_id``. A boundary
    record maps ``length`` tokens at ``offset`` in the sequence to position ``start`` in document
    ``doc_id``, which has ``doc_tokens`` tokens in total. Only the last sequence can be short. It is
    padded with ``pad_id`` unless its ``n_tokens`` is a power of two.

    Documents are packed in read order. Long documents span multiple sequences, and null or empty
    text produces only ``end_id``. All rows are packed, including duplicates and those with null
    IDs. Empty input returns no sequences.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one token")
    blocks = _tokenize_into_blocks(docs, tokenizer_path, end_id)
    partition_totals = materialize(
        blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    )
    offsets = rank_globally(partition_totals, ["part"], "total")
    offsets = offsets.selectExpr("part", "running_weight - total AS part_start")
    offset_blocks = blocks.join(broadcast_if_small(offsets), "part").withColumn(
        "start", expr("part_start + start")
    )
    full_windows = map_batches(
        offset_blocks, partial(_split_blocks, length=length, whole=True), _WINDOW_SCHEMA
    )
    partial_windows = map_batches(
        offset_blocks,
        partial(_split_blocks, length=length, whole=False),
        _WINDOW_SCHEMA,
    )
    return full_windows.unionByName(
        _merge_partial_windows(partial_windows, length, pad_id)
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per boundary record, with its ``sequence_id`` and its slice of ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    segments = sequences.select("sequence_id", inline("boundaries"), "ids")
    segment_token_ids = substring(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    return segments.withColumn("ids", segment_token_ids)


def _tokenize_into_blocks(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize into blocks of whole documents, each with a partition-relative ``start`` offset.

    Blocks are persisted so offsets stay valid even if a retried task would read rows differently.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Batches) -> Batches:
        encoder = get_encoder(tokenizer.value)
        batch_offset = 0
        for batch in batches:
            ids, lengths = encoder.encode(batch["text"], end_id)
            offsets = lengths_to_offsets(lengths)
            row_bounds = np.append(
                np.flatnonzero(changes(offsets[:-1] // _BLOCK_TOKENS)), len(batch)
            )
            yield pa.record_batch(
                {
                    "part": np.full(
                        len(row_bounds) - 1, TaskContext.get().partitionId()
                    ),
                    "start": batch_offset + offsets[row_bounds[:-1]],
                    "n_tokens": np.diff(offsets[row_bounds]),
                    "doc_ids": to_list_column(batch["doc_id"], row_bounds),
                    "lengths": to_list_column(pa.array(lengths), row_bounds),
                    "ids": to_binary_column(
                        ids.astype(np.min_scalar_type(ids.max())), offsets[row_bounds]
                    ),
                }
            )
            batch_offset += len(ids)

    return map_and_write_batches(select_texts(docs), tokenize, _BLOCK_SCHEMA)


def _split_blocks(batches: Batches, length: int, whole: bool) -> Batches:
    """Yield each block's full windows if ``whole``, otherwise the partial windows at its ends."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        start = block["start"].as_py()
        stop = start + block["n_tokens"].as_py()
        aligned_start = min(start + -start % length, stop)
        aligned_stop = max(stop - stop % length, aligned_start)
        ranges = (
            [(aligned_start, aligned_stop)]
            if whole
            else [(start, aligned_start), (aligned_stop, stop)]
        )
        yield from (
            _build_windows(block, low, high, length)
            for low, high in ranges
            if low < high
        )


def _build_windows(
    block: pa.StructScalar, low: int, high: int, length: int
) -> pa.RecordBatch:
    """Build the windows and boundary records for the global offset range ``[low, high)``."""
    start = block["start"].as_py()
    ids_buffer = block["ids"].as_buffer()
    ids = np.frombuffer(ids_buffer, f"<u{len(ids_buffer) // block['n_tokens'].as_py()}")
    doc_lengths = block["lengths"].values.to_numpy()
    doc_starts = start + lengths_to_offsets(doc_lengths)
    window_bounds = np.append(np.arange(low, high, length), high)
    segment_bounds = np.union1d(
        window_bounds, doc_starts[(low < doc_starts) & (doc_starts < high)]
    )
    doc_indices = np.searchsorted(doc_starts, segment_bounds[:-1], "right") - 1
    segments = pa.record_batch(
        {
            "doc_id": block["doc_ids"].values.take(doc_indices),
            "start": segment_bounds[:-1] - doc_starts[doc_indices],
            "length": np.diff(segment_bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "offset": segment_bounds[:-1] % length,
        }
    )
    return pa.record_batch(
        {
            "sequence_id": window_bounds[:-1] // length,
            "n_tokens": np.diff(window_bounds),
            "ids": to_binary_column(
                ids[low - start : high - start].astype(TOKEN_ID_DTYPE),
                window_bounds - low,
            ),
            "boundaries": to_list_column(
                segments.to_struct_array(),
                np.searchsorted(segment_bounds, window_bounds),
            ),
        }
    )


def _merge_partial_windows(
    partial_windows: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Assemble the sequences that span blocks, each from at most ``length`` partial windows."""
    part = struct(col("boundaries")[0]["offset"], "ids", "boundaries")
    sequence_parts = partial_windows.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(part)).alias("parts"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids))
    padded_ids = rpad(
        ids,
        length * TOKEN_ID_DTYPE.itemsize,
        lit(TOKEN_ID_DTYPE.type(pad_id).tobytes()),
    )
    return sequence_parts.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        flatten("parts.boundaries").alias("boundaries"),
    )
