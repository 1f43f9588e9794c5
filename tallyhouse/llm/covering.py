"""Bucket dense clusters of count vectors with no false negatives (Pagh, "CoveringLSH", 2016).

Templated documents are so close together that R-tree bounding boxes prune few pairs. However, two
similar vectors differ in at most r coordinates. The coordinates are split into more than r / d
blocks, so in some block the vectors differ in fewer than d. Each coordinate has a d-bit *code*, and
any set of fewer than d codes has an orthogonal d-bit *mask*. The two vectors therefore agree on all
coordinates in that block whose codes are not orthogonal to that mask, so bucketing by each block
and mask in turn finds every similar pair.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import islice

import numpy as np

from tallyhouse.llm import tasks
from tallyhouse.llm.count_tree import CountTree

MIN_POINTS_TO_SPLIT = 256
MAX_CODE_BITS = 11
MASKS_PER_BATCH = 8
# Cost of gathering a pair into a round, relative to comparing a pair in an unsplit tile. The latter
# costs about the same as hashing one point with one mask.
PAIR_COST = 8

# Point indices and their bucket ids. Points are only paired within the same bucket.
Round = tuple[np.ndarray, np.ndarray]


def connect(
    tiles: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray,
    verify_pair: Callable[[int, int], bool],
) -> np.ndarray:
    """Run ``CountTree.connect`` with one tree per round. Points must be sorted by tile."""
    labels = labels.copy()
    for indices, buckets in generate_rounds(tiles, counts, threshold, labels):
        tree = CountTree(buckets, counts[indices], threshold)
        old_labels = labels[indices]
        min_labels = tree.connect(
            old_labels, lambda left, right: verify_pair(indices[left], indices[right])
        )
        unique_labels, first_indices = np.unique(old_labels, return_index=True)
        tasks.merge_labels(
            labels,
            indices,
            indices[first_indices[unique_labels.searchsorted(min_labels)]],
        )
    return labels


def generate_rounds(
    tiles: np.ndarray, counts: np.ndarray, threshold: Fraction, labels: np.ndarray
) -> Iterator[Round]:
    """Yield rounds so that every potentially similar pair in a tile shares a label or a bucket."""
    is_unsplit = np.ones(len(tiles), dtype=bool)
    for start, stop in tasks.runs(tiles):
        tile_counts = counts[start:stop]
        tile_labels = labels[start:stop]
        if len(tile_counts) >= MIN_POINTS_TO_SPLIT and (
            params := _choose_code_params(tile_counts, threshold, tile_labels)
        ):
            is_unsplit[start:stop] = False
            for keys in _keys(tile_counts, *params):
                indices, buckets = _find_mixed_label_buckets(keys, tile_labels)
                if len(indices):
                    yield start + indices, buckets
    if is_unsplit.any():
        yield np.flatnonzero(is_unsplit), tiles[is_unsplit]


def _choose_code_params(
    counts: np.ndarray, threshold: Fraction, labels: np.ndarray
) -> tuple[int, int] | None:
    """Return the cheapest (blocks, bits) based on sampled masks, or None if no split lowers cost."""
    radius = int(2 * int(counts.sum(axis=1).max()) * (1 - threshold) / (1 + threshold))
    best_params = None
    min_cost = len(labels) * (len(labels) - 1) / 2 - _count_equal_pairs(labels)
    for num_bits in range(1, MAX_CODE_BITS + 1):
        num_blocks = radius // num_bits + 1
        num_masks = num_blocks * (2**num_bits - 1)
        if num_masks * len(counts) < min_cost:
            sample_keys = islice(_keys(counts, num_blocks, num_bits), MASKS_PER_BATCH)
            cost = num_masks * (
                len(counts)
                + PAIR_COST * np.mean(list(map(_count_equal_pairs, sample_keys)))
            )
            best_params, min_cost = (
                ((num_blocks, num_bits), cost)
                if cost < min_cost
                else (best_params, min_cost)
            )
    return best_params


def _keys(counts: np.ndarray, num_blocks: int, num_bits: int) -> Iterator[np.ndarray]:
    """For each block and mask, yield every point's hash over the coordinates the mask selects."""
    rng = np.random.default_rng(num_bits)
    varying_axes = np.flatnonzero(np.ptp(counts, axis=0))
    # Keep sums below 2 ** 53 so float64 results are exact regardless of summation order.
    max_coefficient = 2**53 // int(counts.sum(axis=1).max() + 1)
    for block in range(num_blocks):
        values = counts[:, varying_axes[block::num_blocks]].astype(np.float64).T
        codes = np.resize(rng.permutation(2**num_bits - 1) + 1, len(values))
        coefficients = rng.integers(1, max_coefficient, len(values)).astype(np.float64)
        for start in range(1, 2**num_bits, MASKS_PER_BATCH):
            masks = np.arange(start, min(start + MASKS_PER_BATCH, 2**num_bits))
            yield from (
                np.bitwise_count(masks[:, None] & codes) % 2 * coefficients
            ) @ values


def _find_mixed_label_buckets(keys: np.ndarray, labels: np.ndarray) -> Round:
    """Return the indices and bucket ids of points whose key occurs with more than one label."""
    order = np.argsort(keys)
    is_start = tasks.mark_group_starts(keys[order])
    buckets = np.cumsum(is_start)
    is_mixed = np.zeros(len(keys) + 1, dtype=bool)
    is_mixed[buckets[~is_start & tasks.mark_group_starts(labels[order])]] = True
    return order[is_mixed[buckets]], buckets[is_mixed[buckets]]


def _count_equal_pairs(values: np.ndarray) -> float:
    sizes = np.unique(values, return_counts=True)[1]
    return (sizes * (sizes - 1)).sum() / 2
