"""Exact substring deduplication: remove every long repeated substring using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Suffixes that
start with the same window of bytes are adjacent in a suffix array. Here the array is built in
shards of bounded size, and a task holds at most one shard in memory:

1. ``anchors`` splits the texts into fragments so that identical windows share an anchor.
2. Anchors that occur once have no repeats, so their bytes are never shuffled. Identical fragments
   are deduplicated, and an anchor with only one distinct fragment needs no sorting.
3. The remaining fragments are sharded by anchor and sorted bucket by bucket with ``suffix_sort``.

If a skewed anchor has more text than fits in a shard (e.g. boilerplate), its fragments are split
again with longer anchors. In the worst case an anchor spans the whole window, and so has only one
distinct fragment.

Repeated word passages are found the same way, using only suffixes that start at a word boundary.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from cartwake.llm.anchors import cut_fragments
from cartwake.llm.arrays import iter_row_bytes, concat_ranges, flatten_binary_column
from cartwake.llm.documents import deduplicate_with_counts, select_keyed_texts
from cartwake.llm.suffix_sort import SuffixSorter
from cartwake.llm.units import ByteUnits, RepeatWindow, WordUnits
from cartwake.llm.workers import Batches, map_batches
from cartwake.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)

# Anchor length at each level of recursion, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (1 / 3, 0.96, 1)
_FRAGMENTS_PER_BATCH = 2**13
_COMPARISON_BATCH_BYTES = 2**21
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 2**22,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` UTF-8 bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also starts elsewhere in
    the input, including in the same document. All occurrences are removed, and matches never cross
    document boundaries. Spans are maximal ``[start, stop)`` ranges and may split a character.

    A long run of short words can repeat in fewer than ``min_length`` bytes. If ``passage_words`` is
    set, a final ``passages`` column lists the spans covered by repeated runs of that many words,
    ignoring whitespace differences. These use zero-based word offsets and do not affect ``kept``.

    Null text is treated as empty, and texts are never truncated. A duplicate row counts as another
    occurrence of its text. Null ids are processed normally, and empty input returns no rows.
    ``shard_bytes`` affects only performance, not results.
    """
    if min_length < 2:
        raise ValueError("A repeated string has at least two bytes")
    windows = {"spans": RepeatWindow(min_length, ByteUnits)}
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    if passage_words is not None:
        if passage_words < 2:
            raise ValueError("A repeated passage has at least two words")
        windows["passages"] = RepeatWindow(passage_words, WordUnits)
        schema += f", passages {_SPANS_TYPE}"
    distinct_docs = deduplicate_with_counts(docs)
    annotated = select_keyed_texts(docs)
    for name, window in windows.items():
        doc_spans = _find_repeated_spans(distinct_docs, window, shard_bytes).toDF(
            "doc", name
        )
        annotated = annotated.join(broadcast_if_small(doc_spans), "doc", "left")
    span_cols = (coalesce(name, array()).alias(name) for name in windows)
    return map_batches(
        annotated.select("doc.doc_id", _encode_text(ByteUnits), *span_cols),
        _remove_spans,
        schema,
    )


def _encode_text(units: type[ByteUnits] | type[WordUnits]) -> Column:
    return units.data_of(make_valid_utf8("text")).alias("data")


def _find_repeated_spans(
    docs: DataFrame, window: RepeatWindow, shard_bytes: int
) -> DataFrame:
    """Return each ``doc`` that has repeated windows, with the maximal ``spans`` they cover."""
    sources = docs.select(
        col("doc").alias("source"), _encode_text(window.units), "copies"
    )
    anchor_lengths = sorted(
        {math.ceil(window.length * ratio) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    covered_ranges = _find_covered_ranges(sources, window, anchor_lengths, shard_bytes)
    doc_spans = covered_ranges.groupBy(col("source").alias("doc")).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    return doc_spans.withColumn("spans", _merge_spans(col("spans")))


def _find_covered_ranges(
    texts: DataFrame, window: RepeatWindow, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return the ``[start, stop)`` ranges covered by repeated windows in each ``source``."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = materialize_to_parquet(cut_fragments(texts, window, anchor_length))
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    candidates = occurrences.join(
        broadcast_if_small(repeated_anchors.select("anchor")), "anchor", "left_semi"
    )
    occurrences = materialize_to_parquet(candidates, replacing=occurrences)
    fragments = occurrences.groupBy("anchor", "digest", "length", "size").agg(
        F.sum("copies").alias("copies"), F.min(struct("source", "start")).alias("first")
    )
    fragments = materialize_to_parquet(fragments.select("*", "first.*").drop("first"))

    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum("size").alias("load"), count("*").alias("n")
    )
    anchor_sizes = materialize(anchor_sizes.filter("n > 1"))
    multi_fragment_anchors = broadcast_if_small(anchor_sizes.select("anchor"))
    full_repeats = fragments.join(
        multi_fragment_anchors, "anchor", "left_anti"
    ).selectExpr("digest", "0", "length")
    is_skewed = (col("load") > shard_bytes) & lit(bool(remaining_lengths))
    skewed_anchors = broadcast_if_small(anchor_sizes.filter(is_skewed).select("anchor"))
    total_bytes = anchor_sizes.filter(~is_skewed).agg(F.sum("load")).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    fragment_data = _attach_fragment_data(
        texts, fragments.join(multi_fragment_anchors, "anchor", "left_semi"), window
    )
    if skewed_anchors.isEmpty():
        repeats = _sort_shards(fragment_data, window, n_shards)
    else:
        fragment_data = materialize_to_parquet(fragment_data)
        repeats = _sort_shards(
            fragment_data.join(skewed_anchors, "anchor", "left_anti"), window, n_shards
        )
        skewed_fragments = fragment_data.join(skewed_anchors, "anchor").selectExpr(
            "digest AS source", "data", "copies"
        )
        repeats = repeats.union(
            _find_covered_ranges(
                skewed_fragments, window, remaining_lengths, shard_bytes
            )
        )
    repeats = broadcast_if_small(
        repeats.union(full_repeats).toDF("digest", "low", "high")
    )
    return occurrences.join(repeats, "digest").selectExpr(
        "source", "start + low AS start", "start + high AS stop"
    )


def _attach_fragment_data(
    texts: DataFrame, fragments: DataFrame, window: RepeatWindow
) -> DataFrame:
    """Attach each fragment's ``data``, sliced from its representative occurrence."""

    def extract_fragments(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_binary_column(batch["data"])
            requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            parent_indices = batch["wanted"].value_parent_indices().to_numpy()
            units = window.units(data)
            starts = (
                units.numbers(offsets)[parent_indices] + requested["start"].to_numpy()
            )
            stops = starts + requested["length"].to_numpy()
            bounds = units.positions(np.column_stack([starts, stops]))
            for chunk_start in range(0, len(requested), _FRAGMENTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _FRAGMENTS_PER_BATCH)
                chunk_data = pa.array(
                    [data[low:high].tobytes() for low, high in bounds[chunk].tolist()]
                )
                yield requested[chunk].drop_columns(["start", "length"]).append_column(
                    "data", chunk_data
                )

    fields = struct("anchor", "digest", "copies", "start", "length")
    fragments_by_source = materialize_to_parquet(
        fragments.groupBy("source").agg(collect_list(fields).alias("wanted"))
    )
    source_texts = texts.join(
        broadcast_if_small(fragments_by_source.select("source")), "source", "left_semi"
    )
    schema = "anchor long, digest binary, copies long, data binary"
    return map_batches(
        source_texts.join(fragments_by_source, "source").select("data", "wanted"),
        extract_fragments,
        schema,
    )


def _sort_shards(fragments: DataFrame, window: RepeatWindow, shards: int) -> DataFrame:
    """Shard fragments by anchor and return repeated ranges as ``digest``, ``start``, ``stop``."""

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, window)

    sharded = fragments.withColumn("shard", pmod(xxhash64("anchor"), lit(shards)))
    schema = "digest binary, start int, stop int"
    return sharded.drop("anchor").groupBy("shard").applyInArrow(find_repeats, schema)


def _find_shard_repeats(shard: pa.Table, window: RepeatWindow) -> pa.Table:
    """Find the ranges covered by repeated windows in one shard.

    A window is repeated if its fragment has duplicates or an adjacent suffix array entry shares it.
    """
    text, offsets = flatten_binary_column(shard["data"])
    units = window.units(text)
    offsets = units.numbers(offsets)
    lengths = np.diff(offsets)
    has_duplicates = np.repeat(shard["copies"].to_numpy() > 1, lengths)
    is_repeated = np.zeros(len(units.symbols), bool)
    suffixes = np.empty(0, np.int64)
    positions = units.positions(
        concat_ranges(offsets[:-1], lengths - window.length + 1)
    )
    for bucket in map(units.numbers, SuffixSorter(text).buckets(positions)):
        suffixes = np.append(suffixes[-1:], bucket)
        matches = _find_adjacent_matches(units.symbols, suffixes, window.length)
        is_repeated[bucket] = has_duplicates[bucket]
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    fragment_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "digest": shard["digest"].take(fragment_indices),
            "start": (starts - offsets[fragment_indices]).astype(np.int32),
            "stop": (stops - offsets[fragment_indices] + window.length - 1).astype(
                np.int32
            ),
        }
    )


def _find_adjacent_matches(
    text: np.ndarray, suffixes: np.ndarray, window_length: int
) -> np.ndarray:
    """Return the indices in ``suffixes`` whose first ``window_length`` units match the next's."""
    windows = sliding_window_view(text, window_length)
    last_units = text[suffixes + window_length - 1]
    candidates = np.flatnonzero(last_units[:-1] == last_units[1:])
    chunks = np.array_split(
        candidates, len(candidates) * window_length // _COMPARISON_BATCH_BYTES + 1
    )
    return np.concatenate(
        [
            chunk[(windows[suffixes[chunk]] == windows[suffixes[chunk + 1]]).all(1)]
            for chunk in chunks
        ]
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by both start and stop."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["stop"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        sizes, retained_texts = [], []
        for text, spans in zip(
            iter_row_bytes(batch["data"]), batch["spans"].to_pylist()
        ):
            starts = [0, *(span["stop"] for span in spans)]
            stops = [*(span["start"] for span in spans), len(text)]
            retained_texts.append(
                b"".join(text[start:stop] for start, stop in zip(starts, stops))
            )
            sizes.append(len(text))
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(sizes, pa.int64()),
            "spans": batch["spans"],
            "kept": pa.array(retained_texts, pa.binary()),
        }
        if "passages" in batch.column_names:
            columns["passages"] = batch["passages"]
        yield pa.record_batch(columns)
