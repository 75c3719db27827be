"""Suffix array over a shard's word codes, with vectorized binary search for multiple patterns."""

import numpy as np

from haulcast.llm.arrays import sizes_to_offsets, concat_ranges


def sort_suffixes(sequence: np.ndarray) -> np.ndarray:
    """Sort suffixes lexicographically by prefix doubling and return their start positions.

    Values must be non-negative, and the last must be a unique sentinel. Each iteration sorts only
    the suffixes that are still tied (Larsson and Sadakane, 2007), which are few in natural text.
    """
    size = len(sequence)
    bits = max(int(sequence.max()).bit_length(), 1)
    depth = 62 // bits
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits
        keys[: len(sequence[offset:])] |= sequence[offset:]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        keys, order[tied] = keys[sort_indices], order[tied][sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2
    return order


class SuffixArray:
    """Sorted suffixes of a sequence. Methods are vectorized over suffix ranges `[low, high)`."""

    def __init__(self, sequence: np.ndarray) -> None:
        self._sequence = sequence
        self._order = sort_suffixes(sequence)
        self._preceding = sequence[self._order - 1]
        self._changes = sizes_to_offsets(self._preceding[1:] != self._preceding[:-1])

    def __len__(self) -> int:
        return len(self._order)

    def starts(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the suffixes' start positions in the sequence, concatenated across ranges."""
        return self._order[concat_ranges(low, high - low)]

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow ranges with a common prefix of length `depth` to where `targets` comes next."""
        low = np.tile(low, 2)
        high = np.tile(high, 2)
        keys = np.concatenate([targets, targets + 1])
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self._sequence[self._order[mid] + depth] < keys[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low[: len(targets)], low[len(targets) :]

    def all_follow(
        self, low: np.ndarray, high: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        """Return, for each range, whether all of its suffixes are preceded by `value`."""
        return (self._preceding[low] == value) & (
            self._changes[low] == self._changes[high - 1]
        )

    def agreement(
        self, low: np.ndarray, high: np.ndarray, depth: int, patterns: np.ndarray
    ) -> int:
        """Return the match length after `depth` that is common to all ranges.

        Every suffix in a range must match that range's row of `patterns`.
        """
        positions = (
            self._order[[low, high - 1]][:, :, None]
            + depth
            + np.arange(patterns.shape[1])
        )
        matches = (self._sequence.take(positions, mode="clip") == patterns).all(
            axis=(0, 1)
        )
        return int(np.logical_and.accumulate(matches).sum())
