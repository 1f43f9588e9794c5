"""b-bit MinHash signatures and LSH bands (Li and König, "b-Bit Minwise Hashing", 2010).

The probability that two sets have the same minimum under a random permutation equals their Jaccard
similarity. A *band* hashes several full MinHash values, so only similar sets are likely to collide.
The *signature* keeps b bits of each value. Different values then collide with probability
1 / 2 ** b, which the similarity estimate corrects for.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import SPLITMIX_GAMMA, flatten_strings, mix64

WORD_BITS = 64


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bits`` bits per permutation. ``permutations`` must be a multiple of 64.

    Banding and the estimate cutoff are tuned so that their combined false negative rate is at most
    ``miss_probability`` for a pair exactly at the threshold. The rate is much lower above it.
    """

    permutations: int = 384
    bits: int = 2
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.permutations < 1
            or self.permutations % WORD_BITS
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(f"no layout of a signature: {self}")

    def band_rows(self, threshold: float) -> int:
        """Return the maximum rows per band that meets the false negative bound at ``threshold``."""
        for rows in range(self.permutations, 0, -1):
            if (1 - threshold**rows) ** (
                self.permutations // rows
            ) <= self.miss_probability / 2:
                return rows
        raise ValueError(f"a threshold of {threshold} needs more permutations")

    def least_estimate(self, threshold: float) -> float:
        """Return the estimate cutoff that meets the false negative bound, using the binomial CDF."""
        n = self.permutations
        p_match = threshold + (1 - threshold) / 2**self.bits
        if p_match == 1:
            return 1.0
        log_pmf = (
            math.log(math.comb(n, k))
            + k * math.log(p_match)
            + (n - k) * math.log1p(-p_match)
            for k in range(n + 1)
        )
        min_matches = sum(
            tail <= self.miss_probability / 2
            for tail in accumulate(map(math.exp, log_pmf))
        )
        return self._corrected(n - min_matches + 0.5)

    def minima(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute a row of MinHash values per set of 64-bit hashes, mixed so all bits are unbiased."""
        sizes = np.array([len(hashes) for hashes in hash_sets])
        values = np.concatenate(hash_sets).astype(np.uint32) | np.uint32(1)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(values)
        minhashes = np.zeros((self.permutations, len(hash_sets)), np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        for row, factor in zip(
            minhashes, self._seeds.astype(np.uint32) | np.uint32(1), strict=True
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return mix64(np.ascontiguousarray(minhashes.T) + self._seeds)

    def bands(self, minhashes: np.ndarray, rows_per_band: int) -> np.ndarray:
        """Compute one LSH key per ``rows_per_band`` MinHash values. Keys differ across bands."""
        truncated = minhashes[:, : self.permutations // rows_per_band * rows_per_band]
        return (
            truncated.reshape(len(minhashes), -1, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, minhashes: np.ndarray) -> list[bytes]:
        """Pack MinHash values into signatures as bit planes, least significant bit first."""
        planes = (
            minhashes[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        )
        return [row.tobytes() for row in np.packbits(planes.astype(bool), axis=2)]

    def words(self, signatures: pa.Array) -> np.ndarray:
        """Return signatures as 64-bit words, indexed by (64-permutation block, bit plane, set)."""
        words = (
            flatten_strings(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        return np.ascontiguousarray(words.T)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities between two arrays returned by ``words``."""
        mismatches = np.zeros((left.shape[-1], right.shape[-1]), np.int32)
        for left_block, right_block in zip(left, right, strict=True):
            mismatch_mask = np.bitwise_or.reduce(
                left_block[:, :, None] ^ right_block[:, None, :]
            )
            mismatches += np.bitwise_count(mismatch_mask)
        return self._corrected(mismatches)

    def _corrected(self, mismatches):
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * SPLITMIX_GAMMA
        )
