"""Blockwise suffix sorting for one shard, with a difference-cover sample to break ties.

From Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). The sample is the
set of suffixes whose position modulo the period is in the cover. For any two positions, there is a
shift smaller than the period that maps both to sampled suffixes. Once the sample is ranked,
suffixes with the same prefix (their first ``PERIOD`` bytes) can therefore be compared with two rank
lookups, regardless of the length of their longest common prefix.
"""

from collections.abc import Iterator

import numpy as np

from cartwake.llm.arrays import changes

PERIOD = 64
# A minimum difference cover: every residue modulo the period is a difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_RESIDUES = np.arange(PERIOD)
_COVER_INDICES = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COVER_SHIFTS = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of UTF-8 bytes, materializing only ``bucket_size`` prefixes at a time."""

    def __init__(self, text: np.ndarray, bucket_size: int = 2**15):
        # UTF-8 never contains byte 255, so adding 1 frees 0 for use as the end-of-text sentinel.
        padded = np.append(text + 1, np.zeros(PERIOD, np.uint8))
        self._heads = np.ndarray(len(text), f"S{PERIOD}", padded, strides=(1,))
        self._bucket_size = bucket_size
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample()

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets."""
        return (self._break_ties(*bucket) for bucket in self._by_head(positions))

    def _by_head(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets of positions sorted by prefix, with a mask of where the prefix changes."""
        size = self._bucket_size
        if len(positions) <= size:
            prefixes = self._heads[positions]
            order = np.argsort(prefixes)
            yield positions[order], changes(prefixes[order])
            return
        sampled_positions = self._random.choice(positions, 4 * len(positions) // size)
        splitters = np.unique(self._heads[sampled_positions])
        bucket_ids = np.empty(len(positions), np.min_scalar_type(2 * len(splitters)))
        for start in range(0, len(positions), size):
            prefixes = self._heads[positions[start : start + size]]
            splitter_indices = np.searchsorted(splitters, prefixes)
            is_splitter = splitters.take(splitter_indices, mode="clip") == prefixes
            bucket_ids[start : start + size] = 2 * splitter_indices + is_splitter
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
        for bucket_id, bucket in zip(
            bucket_ids[order[bucket_starts]],
            np.split(positions[order], bucket_starts[1:]),
        ):
            if bucket_id % 2:
                # Every prefix here equals the same splitter, so none need to be loaded or compared.
                yield bucket, np.arange(len(bucket)) == 0
            else:
                yield from self._by_head(bucket)

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes from 1 by prefix doubling, with a trailing 0 for end of text."""
        sample = (
            np.arange(0, len(self._heads), PERIOD)[:, None] + DIFFERENCE_COVER
        ).reshape(-1)
        sample = sample[sample < len(self._heads)]
        sorted_sample, is_run_start = map(np.concatenate, zip(*self._by_head(sample)))
        ranks = np.zeros(len(sample) + 1, np.int64)
        tied = _sample_index(sorted_sample)
        offset = len(DIFFERENCE_COVER)
        ranks[tied] = _run_starts(is_run_start) + 1
        while len(tied := tied[_is_tied(is_run_start)]):
            prev_ranks = ranks[tied]
            keys = prev_ranks << 32 | ranks.take(tied + offset, mode="clip")
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = changes(keys[order])
            ranks[tied] = (
                prev_ranks
                + _run_starts(is_run_start)
                - _run_starts(changes(prev_ranks))
            )
            offset *= 2
        return ranks

    def _break_ties(
        self, positions: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing by sample rank."""
        tied_indices = np.flatnonzero(_is_tied(is_run_start))
        is_run_start = is_run_start[tied_indices]
        while len(tied_indices):
            tied, run_starts = positions[tied_indices], np.flatnonzero(is_run_start)
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(
                tied[run_starts + self._random.integers(run_lengths)], run_lengths
            )
            shifts = _COVER_SHIFTS[_residue(tied), _residue(pivots)]
            suffix_ranks, pivot_ranks = (
                self._ranks[_sample_index(start + shifts)] for start in (tied, pivots)
            )
            keys = np.repeat(3 * run_starts, run_lengths) + np.sign(
                suffix_ranks - pivot_ranks
            )
            order = np.argsort(keys)
            positions[tied_indices], is_run_start = tied[order], changes(keys[order])
            still_tied = _is_tied(is_run_start)
            tied_indices = tied_indices[still_tied]
            is_run_start = is_run_start[still_tied]
        return positions


def _residue(positions: np.ndarray) -> np.ndarray:
    return positions & (PERIOD - 1)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDICES[_residue(positions)]
    )


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))
