"""Exact intersection sizes for many pairs from the same collection of sets."""

import numpy as np

from tallyhouse.llm import tasks

WORD_BITS = 64
VALUES_PER_BATCH = 1 << 20


class SetTable:
    """Sorted sets of 64-bit values, indexed for pairwise intersection.

    Frequent values are stored in a bitmap per set, so text shared by many documents is cheap to
    compare. Values that occur in only one set are dropped, and the rest use binary search.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = counts > max(len(sets) // WORD_BITS, 1)

        common_mask = is_common[codes]
        word, bit = np.divmod((np.cumsum(is_common) - 1)[codes[common_mask]], WORD_BITS)
        self._bits = np.zeros((len(sets), is_common.sum() // WORD_BITS + 1), np.uint64)
        np.add.at(
            self._bits,
            (set_ids[common_mask], word),
            np.uint64(1) << bit.astype(np.uint64),
        )

        rare_mask = ~common_mask & (counts[codes] > 1)
        self._entries = set_ids[rare_mask] << 32 | codes[rare_mask]
        self._bounds = np.searchsorted(set_ids[rare_mask], np.arange(len(sets) + 1))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of set indices."""
        cumulative_cost = np.cumsum(np.diff(self._bounds)[left] + self._bits.shape[1])
        counts = np.zeros(len(left), np.int64)
        for start, stop in tasks.runs(cumulative_cost // VALUES_PER_BATCH):
            counts[start:stop] = self._count(left[start:stop], right[start:stop])
        return counts

    def _count(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common_counts = np.bitwise_count(self._bits[left] & self._bits[right]).sum(
            axis=1, dtype=np.int64
        )
        pair_ids, positions = tasks.expand_ranges(
            self._bounds[left], self._bounds[left + 1]
        )
        lookup_keys = self._entries[positions] + ((right - left) << 32)[pair_ids]
        is_match = (
            self._entries.take(self._entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return common_counts + np.bincount(pair_ids[is_match], minlength=len(left))
