"""Match sets within one ``set_similarity`` group, whose sets all share a prefix item.

Sets are bucketed by that item and a second one. With a fixed catalog, buckets grow with the number
of owners, so an oversized bucket is split by the next rarest shared item instead of being compared
pairwise. Bucket keys are extended as far as needed; they are task-local and never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FINGERPRINT_WORDS = 4
_AT_ONCE = 2**16
# A bucket is oversized if it needs more than this many comparisons per entry a split would create.
_COMPARISONS_PER_ENTRY = 6


class _Entries(NamedTuple):
    """Columnar entries of complete buckets, sorted by ascending set size within each bucket."""

    row: np.ndarray
    last: np.ndarray  # index of the key's last item in the flattened items array
    room: (
        np.ndarray
    )  # maximum overlap if only the key's items are shared up to that index
    place: np.ndarray  # position within the bucket
    partners: (
        np.ndarray
    )  # number of sets in the bucket small enough to match with that overlap
    choices: np.ndarray  # number of items that could extend the key

    def only(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))

    def buckets(self) -> np.ndarray:
        return np.arange(len(self.row)) - self.place


def match_group(group: pa.Table, threshold: float) -> pa.Table:
    """Return a ``match`` for each set that has one, comparing ``items`` from the group's item on.

    ``similarity`` is therefore a lower bound on the Jaccard similarity. It is exact in the group
    of the pair's rarest shared item.
    """
    by_owner = group.sort_by("owner")
    order = np.argsort(by_owner["size"].to_numpy(), kind="stable")
    matcher = _SetMatcher(by_owner.take(order), order, threshold)
    matcher.search(group["shard"][0].as_py(), group["shards"][0].as_py())
    matched = np.flatnonzero(matcher.similarity)
    matches = by_owner.select(["id", "owner"]).take(matcher.match[matched])
    columns = [
        by_owner["id"].take(order[matched]),
        *matches.columns,
        matcher.similarity[matched],
    ]
    return pa.table(columns, ["id", "other_id", "match", "similarity"])


class _SetMatcher:
    """Track the best match so far for sets in ascending size order. Ties go to the highest label."""

    def __init__(self, sets: pa.Table, labels: np.ndarray, threshold: float):
        item_lists = sets["items"].combine_chunks()
        self.labels = labels
        self.threshold = threshold
        self.sizes = sets["size"].to_numpy()
        self.share = threshold / (1 + threshold)
        self.items = item_lists.flatten().to_numpy().astype(np.int64)
        self.lengths = item_lists.value_lengths().to_numpy().astype(np.int64)
        self.stops = np.cumsum(self.lengths)
        self.starts = self.stops - self.lengths
        rows = np.repeat(np.arange(len(sets)), self.lengths)
        self.held = rows << 32 | self.items
        self.prints = np.zeros((_FINGERPRINT_WORDS, len(sets)), np.uint64)
        bits = 1 << (self.items % 64).astype(np.uint64)
        np.bitwise_or.at(
            self.prints, (self.items // 64 % _FINGERPRINT_WORDS, rows), bits
        )
        self.similarity = np.zeros(len(sets))
        self.match = np.zeros(len(sets), np.int64)

    def search(self, shard: int, shards: int) -> None:
        """Find matches whose second shared item belongs to this shard."""
        rows = np.arange(len(self.sizes))
        extension_counts = self._choices(rows, self.starts, self.lengths, self.sizes[0])
        row, last = _expand_ranges(self.starts + 1, extension_counts)
        in_shard = self.items[last] % shards == shard
        row, last = row[in_shard], last[in_shard]
        self._settle(
            self._entries(np.zeros_like(row), row, last, self.stops[row] - last + 1)[0]
        )

    def _settle(self, entries: _Entries) -> None:
        """Find a match for every unmatched set that has one in these buckets.

        Before an oversized bucket is split, each set is compared only with representatives: its
        neighbours in size order, which resolves clusters of near-duplicates, and the smallest set,
        which is at least as good a match as any that shares only the key. If splitting would not
        halve the number of comparisons, fall back to comparing all candidate pairs.
        """
        buckets = entries.buckets()
        pair_counts = self._comparisons(entries)
        if pair_counts.sum() > _AT_ONCE:
            costs = np.bincount(buckets, pair_counts)
            is_oversized = costs > _COMPARISONS_PER_ENTRY * np.bincount(
                buckets, entries.choices + 1
            )
            oversized_idx = np.flatnonzero(is_oversized[buckets])
            for batch in _split_by_cost(oversized_idx, np.arange(len(oversized_idx))):
                self._compare(entries.row[batch], entries.row[buckets[batch]])
                self._compare(entries.row[batch], entries.row[batch - 1])
            cumulative_children = np.cumsum(entries.choices * is_oversized[buckets])
            for batch in _split_by_cost(
                oversized_idx, cumulative_children[buckets[oversized_idx]]
            ):
                children, parents = self._with_longer_keys(
                    entries.only(batch), buckets[batch]
                )
                should_split = (
                    2 * np.bincount(parents, self._comparisons(children), len(costs))
                    < costs
                )
                pair_counts[batch[should_split[buckets[batch]]]] = 0
                self._settle(children.only(should_split[parents]))
        is_probe = pair_counts > 0
        for batch in _split_by_cost(
            np.flatnonzero(is_probe), np.cumsum(pair_counts[is_probe])
        ):
            range_idx, b = _expand_ranges(buckets[batch], pair_counts[batch])
            a = batch[range_idx]
            is_candidate = (entries.place[a] < entries.partners[b]) & (
                (a < b) | ~is_probe[b]
            )
            self._compare(entries.row[a[is_candidate]], entries.row[b[is_candidate]])

    def _comparisons(self, entries: _Entries) -> np.ndarray:
        return entries.partners * (self.similarity[entries.row] == 0)

    def _with_longer_keys(self, entries: _Entries, buckets: np.ndarray) -> tuple:
        entry_idx, last = _expand_ranges(entries.last + 1, entries.choices)
        max_overlap = (entries.room + entries.last + 1)[entry_idx] - last
        return self._entries(
            buckets[entry_idx], entries.row[entry_idx], last, max_overlap
        )

    def _entries(
        self,
        parents: np.ndarray,
        row: np.ndarray,
        last: np.ndarray,
        max_overlap: np.ndarray,
    ) -> tuple[_Entries, np.ndarray]:
        """Group sets by parent bucket and ``last`` item; return the entries and their parents."""
        keys = parents << 32 | self.items[last]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        row = row[order]
        last = last[order]
        max_overlap = max_overlap[order]
        indices = np.arange(len(row))
        sizes = self.sizes[row]
        starts = np.maximum.accumulate(indices * (np.diff(keys, prepend=-1) != 0))
        max_size = np.maximum((max_overlap / self.share).astype(np.int64) - sizes, 0)
        pair_counts = (
            np.searchsorted(starts << 32 | sizes, starts << 32 | max_size, "right")
            - starts
        )
        extension_counts = self._choices(row, last, max_overlap, sizes[starts])
        return (
            _Entries(
                row, last, max_overlap, indices - starts, pair_counts, extension_counts
            ),
            keys >> 32,
        )

    def _choices(
        self,
        row: np.ndarray,
        last: np.ndarray,
        max_overlap: np.ndarray,
        min_size: np.ndarray,
    ) -> np.ndarray:
        sizes = self.sizes[row]
        min_overlap = np.ceil(
            np.maximum((sizes + min_size) * self.share, sizes * self.threshold)
        )
        return np.clip(
            max_overlap - min_overlap.astype(np.int64) + 1,
            0,
            self.stops[row] - last - 1,
        )

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Filter pairs by fingerprint, compute their similarity and update the best matches."""
        twice_max_overlap = self.lengths[a] + self.lengths[b]
        for word in self.prints:
            twice_max_overlap -= np.bitwise_count(word[a] ^ word[b])
        is_candidate = (a != b) & (
            twice_max_overlap >= 2 * self.share * (self.sizes[a] + self.sizes[b])
        )
        a, b = np.divmod(np.unique(a[is_candidate] << 32 | b[is_candidate]), 2**32)
        pair_idx, item_idx = _expand_ranges(self.starts[a], self.lengths[a])
        lookup_keys = b[pair_idx] << 32 | self.items[item_idx]
        is_shared = (
            self.held.take(np.searchsorted(self.held, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlap = np.bincount(pair_idx[is_shared], minlength=len(a))
        similarity = np.tile(overlap / (self.sizes[a] + self.sizes[b] - overlap), 2)
        is_match = similarity >= self.threshold
        row = np.append(a, b)[is_match]
        other_row = np.append(b, a)[is_match]
        similarity = similarity[is_match]
        self.match[row[similarity > self.similarity[row]]] = 0
        np.maximum.at(self.similarity, row, similarity)
        is_best = similarity == self.similarity[row]
        np.maximum.at(self.match, row[is_best], self.labels[other_row[is_best]])


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        indices,
        np.arange(len(indices)) + (starts + lengths - np.cumsum(lengths))[indices],
    )


def _split_by_cost(values: np.ndarray, running_cost: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.flatnonzero(np.diff(running_cost // _AT_ONCE)) + 1)
