"""Helpers for ragged arrays: variable-length rows stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

_SIZE_BYTES = 8


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix_bits(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit keys so that similar keys get well-distributed hashes."""
    mixed = (keys ^ keys >> 32) * 0x9E3779B97F4A7C15
    return mixed ^ mixed >> 32


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def iter_row_bytes(column: pa.Array) -> Iterator[bytes]:
    """Iterate over the rows of a string or binary column as bytes."""
    data, offsets = flatten_binary_column(column)
    return (data[start:stop].tobytes() for start, stop in pairwise(offsets.tolist()))


def to_binary_column(values: np.ndarray, offsets: ArrayLike) -> pa.Array:
    """Build a binary column from flat values and offsets.

    This is the inverse of ``flatten_binary_column``. Each row of a 2-D array counts as one value.
    """
    values = np.ascontiguousarray(values)
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = np.asarray(offsets, np.int64) * bytes_per_value
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def compress_column(values: np.ndarray, offsets: ArrayLike) -> pa.Array:
    """Build a binary column like ``to_binary_column``, compressing each row with zstd.

    Values are split into byte planes first, so the high bytes of small numbers compress well.
    """
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    codec, rows = pa.Codec("zstd"), []
    for start, stop in pairwise(offsets):
        planes = data[start:stop].T.tobytes()
        rows.append(
            len(planes).to_bytes(_SIZE_BYTES) + codec.compress(planes, asbytes=True)
        )
    return pa.array(rows, pa.binary())


def decompress_column(
    column: Iterable[pa.BinaryScalar], dtype: DTypeLike, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``compress_column`` output into values of ``width`` numbers each, and row offsets."""
    codec, parts = pa.Codec("zstd"), []
    for row in (row.as_py() for row in column):
        planes = codec.decompress(row[_SIZE_BYTES:], int.from_bytes(row[:_SIZE_BYTES]))
        parts.append(
            np.frombuffer(planes, np.uint8).reshape(
                width * np.dtype(dtype).itemsize, -1
            )
        )
    return np.hstack(parts).T.copy().view(dtype), lengths_to_offsets(
        [part.shape[1] for part in parts]
    )


def to_list_column(values: pa.Array, offsets: ArrayLike) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
