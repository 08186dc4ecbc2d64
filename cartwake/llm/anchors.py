"""Split texts into fragments so that identical byte or word windows share the same anchor.

A window's anchor is its minimum-hash substring of a given length, as in Schleimer, Wilkerson and
Aiken, "Winnowing" (2003). It depends only on the window's own bytes, and adjacent windows usually
share it. A fragment is the text spanned by consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwake.llm.arrays import changes, mix_bits, flatten_binary_column
from cartwake.llm.units import RepeatWindow
from cartwake.llm.workers import Batches, map_batches

_WINDOWS_PER_BATCH = 2**16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def cut_fragments(
    texts: DataFrame, window: RepeatWindow, anchor_length: int
) -> DataFrame:
    """Split each ``source``'s ``data`` into fragments and return only their metadata.

    Each row has the ``source`` and its ``copies``, the fragment's ``start`` and ``length`` in the
    window's units, its ``size`` in bytes, its ``anchor`` hash and a 128-bit ``digest`` of its
    bytes. Every window belongs to one fragment, and no fragment contains duplicate windows.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_binary_column(batch["data"])
            view, units = memoryview(data), window.units(data)
            offsets = units.numbers(offsets)
            fragments = _iter_fragments(
                units.hashes(), offsets, window.length, anchor_length
            )
            for row_indices, starts, stops, anchors in fragments:
                byte_starts = units.positions(starts)
                byte_stops = units.positions(stops)
                bounds = zip(byte_starts.tolist(), byte_stops.tolist())
                digests = [
                    blake2b(view[low:high], digest_size=16).digest()
                    for low, high in bounds
                ]
                yield pa.record_batch(
                    {
                        "source": batch["source"].take(row_indices),
                        "copies": batch["copies"].take(row_indices),
                        "start": (starts - offsets[row_indices]).astype(np.int32),
                        "length": (stops - starts).astype(np.int32),
                        "size": (byte_stops - byte_starts).astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    source_type = texts.schema["source"].dataType.simpleString()
    fragment_schema = "start int, length int, size int, anchor long, digest binary"
    return map_batches(
        texts, split_batches, f"source {source_type}, copies long, {fragment_schema}"
    )


def _iter_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield fragment row indices, starts, stops and anchors for each batch of windows."""
    # Valid window starts run from the start of each text until fewer than ``window`` units remain.
    bounds = np.union1d(offsets, offsets - window + 1)
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[base : base + _WINDOWS_PER_BATCH + window - 1], anchor_length
        )
        anchor_indices = _sliding_argmin(hashes, window - anchor_length + 1)
        is_start = changes(anchor_indices)
        is_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(is_start)]))] - base
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts = base + run_starts
        stops = base + np.append(run_starts[1:], len(is_start)) + window - 1
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        valid = stops <= offsets[row_indices + 1]
        if valid.any():
            yield row_indices[valid], starts[valid], stops[valid], hashes[
                anchor_indices[run_starts[valid]]
            ]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2 ** 64, of every ``length`` consecutive units."""
    powers, inverses = _hash_powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return mix_bits((sums[length:] - sums[:-length]) * inverses[: len(sums) - length])


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)
