"""An R-tree of count vectors for finding candidate pairs that may meet a Jaccard threshold.

Set elements are hashed into groups, and each set is represented by its vector of counts per group.
The overlap of two sets is at most the sum of their element-wise minimum counts. A bounding box's
upper corner bounds every set inside it, so entire pairs of boxes can be pruned (Zhang et al., "An
Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
PAIRS_PER_BATCH = 4096
SORT_AXES = 8


def meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold from two sets' overlap and total size, in integer arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (size_sum - overlap)


class _Boxes(NamedTuple):
    """One tree level: the tile range, set size range and upper corner of each bounding box."""

    first_tile: np.ndarray
    smallest: np.ndarray
    last_tile: np.ndarray
    largest: np.ndarray
    corner: np.ndarray

    def parents(self) -> "_Boxes":
        offsets = np.arange(0, len(self.corner), FANOUT)
        lower_bounds = [np.minimum.reduceat(values, offsets) for values in self[:2]]
        return _Boxes(
            *lower_bounds,
            *[np.maximum.reduceat(values, offsets) for values in self[2:]]
        )


class CountTree:
    """A packed R-tree over the rows of ``counts``. Only points in the same tile are paired.

    The tile is an extra coordinate, so thousands of small tiles can share one tree and traversal.
    """

    def __init__(self, tiles: np.ndarray, counts: np.ndarray, threshold: Fraction):
        sizes = counts.sum(axis=1, dtype=np.int64)
        widest_axes = np.argsort(np.ptp(counts, axis=0), kind="stable")[-SORT_AXES:]
        self._threshold = threshold
        self._order = np.lexsort((*counts[:, widest_axes].T, sizes, tiles))
        leaf_fields = [
            values[self._order] for values in (tiles, sizes, tiles, sizes, counts)
        ]
        self._levels = [_Boxes(*leaf_fields)]
        while len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def survivors(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all candidate pairs: points with different labels that the bound cannot prune.

        The caller may merge labels while iterating; box pairs with a single label are then skipped.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = self._promising(height, left, right, labels[self._order])
            if height == 0:
                yield from zip(self._order[left].tolist(), self._order[right].tolist())
                continue
            child_pairs = np.arange(FANOUT * FANOUT)
            left = (left[:, None] * FANOUT + child_pairs // FANOUT).ravel()
            right = (right[:, None] * FANOUT + child_pairs % FANOUT).ravel()
            is_valid = (left <= right) & (right < len(self._levels[height - 1].corner))
            left, right = left[is_valid], right[is_valid]
            for start in reversed(range(0, len(left), PAIRS_PER_BATCH)):
                batch = slice(start, start + PAIRS_PER_BATCH)
                stack.append((height - 1, left[batch], right[batch]))

    def connect(
        self, labels: np.ndarray, verify_pair: Callable[[int, int], bool]
    ) -> np.ndarray:
        """Merge verified candidate pairs and return the minimum label in each point's component."""
        unique_labels, components = np.unique(labels, return_inverse=True)
        min_label_idx = np.arange(len(unique_labels))
        members: list[list[int]] = [[] for _ in unique_labels]
        for point, component in enumerate(components.tolist()):
            members[component].append(point)
        for left, right in self.survivors(components):
            if components[left] != components[right] and verify_pair(left, right):
                smaller, larger = sorted(
                    components[[left, right]],
                    key=lambda component: len(members[component]),
                )
                components[members[smaller]] = larger
                members[larger] += members[smaller]
                min_label_idx[larger] = min(
                    min_label_idx[larger], min_label_idx[smaller]
                )
        return unique_labels[min_label_idx[components]]

    def _promising(
        self, height: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the box pairs that may contain a candidate pair, applying cheap filters first."""
        boxes = self._levels[height]
        offsets = np.arange(0, len(labels), FANOUT**height)
        min_labels = np.minimum.reduceat(labels, offsets)
        max_labels = np.maximum.reduceat(labels, offsets)
        size_sum = boxes.smallest[left] + boxes.smallest[right]
        size_bound = np.minimum(boxes.largest[left], boxes.largest[right])
        is_candidate = (
            (boxes.last_tile[left] >= boxes.first_tile[right])
            & (
                (min_labels[left] != max_labels[right])
                | (max_labels[left] != min_labels[right])
            )
            & meets_threshold(size_bound, size_sum, self._threshold)
        )
        left = left[is_candidate]
        right = right[is_candidate]
        overlap_bound = np.minimum(boxes.corner[left], boxes.corner[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = meets_threshold(
            overlap_bound, size_sum[is_candidate], self._threshold
        )
        return left[is_candidate], right[is_candidate]
