"""Directly addressable codes (DACs): variable-length integer encoding with random access.

From Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Level 0 stores the lowest bits of every value, and each further level stores the next bits of the
values that need them. A level's continuation bitmap marks the values that extend into the next
level. A value's rank (the number of set bits before it) is its index in that level, and a rank
directory of cumulative counts makes this a constant-time lookup.

Layout, little-endian::

    u8 level count; then for each level: u32 value count, u8 bits per chunk
    for each level: its chunks, lowest bit first, padded to a multiple of eight chunks
        and except on the last: its bitmap, then a u32 count of set bits before every 512th bit
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cartwake.llm.arrays import lengths_to_offsets

_LEVEL_HEADER = struct.Struct("<IB")
_RANK_DTYPE = np.dtype("<u4")
_BITS_PER_RANK = 512
# Per-value overhead in bits: one continuation bit plus the amortized cost of the rank directory.
_CONTINUATION_BIT_COST = 1 + 8 * _RANK_DTYPE.itemsize / _BITS_PER_RANK


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values as DACs, using the chunk widths that minimize size."""
    widths = find_optimal_widths(values)
    header, sections = [bytes([len(widths)])], []
    for depth, width in enumerate(widths, start=1):
        header.append(_LEVEL_HEADER.pack(len(values), width))
        sections.append(_pack_bits(values & _bit_mask(width), width))
        if depth < len(widths):
            has_more_bits = values > _bit_mask(width)
            bitmap = np.packbits(has_more_bits, bitorder="little")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[
                : -1 : _BITS_PER_RANK // 8
            ]
            sections += [bitmap.tobytes(), ranks.astype(_RANK_DTYPE).tobytes()]
            values = values.compress(has_more_bits) >> width
    return b"".join(header + sections)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the per-level bit widths that minimize encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values > _bit_mask(low)) if low else len(values)
        choices = [(count * (max_bits - low), [max_bits - low])]
        for high, (cost, widths) in best.items():
            choices.append(
                (
                    count * (high - low + _CONTINUATION_BIT_COST) + cost,
                    [high - low, *widths],
                )
            )
        best[low] = min(choices)
    return best[0][1]


class _Level(NamedTuple):
    count: int
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodes:
    """Random-access DAC reader that fetches only the bytes it needs via ``read(offset, size)``."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        self._levels: list[_Level] = []
        header = read(1, read(0, 1)[0] * _LEVEL_HEADER.size)
        offset = 1 + len(header)
        for count, width in _LEVEL_HEADER.iter_unpack(header):
            bitmap_offset = offset + _ceil_div(count) * width
            ranks_offset = bitmap_offset + _ceil_div(count)
            self._levels.append(
                _Level(count, width, offset, bitmap_offset, ranks_offset)
            )
            offset = (
                ranks_offset + _ceil_div(count, _BITS_PER_RANK) * _RANK_DTYPE.itemsize
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode one value, with one chunk read and at most one rank lookup per level it spans."""
        if not 0 <= index < len(self):
            raise IndexError(f"There is no value {index} among {len(self)}")
        value = shift = 0
        for level in self._levels:
            value |= (
                self._bits(level.chunks_at, index * level.width, level.width) << shift
            )
            if level is self._levels[-1] or not self._bits(level.bitmap_at, index, 1):
                break
            index = self._rank(level, index)
            shift = shift + level.width
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, which are contiguous in every level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"There are no values {start} to {stop} among {len(self)}")
        return self._between(0, start, stop)

    def _between(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        first_group = start // 8
        n_groups = _ceil_div(stop) - start // 8
        selection = slice(start % 8, stop - 8 * first_group)
        chunks = self._read(
            level.chunks_at + first_group * level.width, n_groups * level.width
        )
        values = _unpack_bits(chunks, level.width)[selection]
        if level is not self._levels[-1]:
            bitmap = np.frombuffer(
                self._read(level.bitmap_at + first_group, n_groups), np.uint8
            )
            continued = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little")[selection].view(bool)
            )
            rank = self._rank(level, start)
            values[continued] |= (
                self._between(depth + 1, rank, rank + len(continued)) << level.width
            )
        return values

    def _rank(self, level: _Level, index: int) -> int:
        entry, remainder = divmod(index, _BITS_PER_RANK)
        rank_bytes = self._read(
            level.ranks_at + entry * _RANK_DTYPE.itemsize, _RANK_DTYPE.itemsize
        )
        remaining_bits = self._bits(level.bitmap_at, index - remainder, remainder)
        return int.from_bytes(rank_bytes, "little") + remaining_bits.bit_count()

    def _bits(self, offset: int, start_bit: int, n_bits: int) -> int:
        data = self._read(offset + start_bit // 8, _ceil_div(start_bit % 8 + n_bits))
        return (int.from_bytes(data, "little") >> start_bit % 8) & _bit_mask(n_bits)


def _bit_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1


def _ceil_div(value: int, divisor: int = 8) -> int:
    return -(-value // divisor)


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks eight to a ``width``-byte row, so each lane has a fixed bit offset."""
    if not len(chunks):
        return b""
    rows = np.zeros((_ceil_div(len(chunks)), width + 8), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        lane_chunks = chunks[lane::8].astype(np.uint64)
        words = np.ndarray(len(lane_chunks), "<u8", rows, byte_offset, rows.strides[:1])
        words |= lane_chunks << shift
    return rows[:, :width].tobytes()


def _unpack_bits(data: bytes, width: int) -> np.ndarray:
    chunks = np.empty((len(data) // width, 8), np.uint32)
    padded = data + bytes(8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(len(chunks), "<u8", padded, byte_offset, (width,))
        chunks[:, lane] = (words >> shift) & _bit_mask(width)
    return chunks.reshape(-1)
