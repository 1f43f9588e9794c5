"""Minimal perfect hashing by displacement (Belazzougui et al., "Hash, Displace, and Compress").

The n keys are hashed into n buckets. In descending order of size, each bucket is assigned a
*pilot*, a seed for a second hash that maps its keys to free slots. Single-key buckets store their
slot directly. Unknown keys also map to a slot, so keys are stored by slot and checked on lookup.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.words import SPLITMIX_GAMMA, mix64


class PerfectHash(NamedTuple):
    """One or more concatenated hash tables. Table i occupies slots ``bounds[i]:bounds[i + 1]``."""

    pilots: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build one table from distinct 64-bit keys. The result is independent of key order."""
        keys, size = np.sort(keys), len(keys)
        buckets = _hash_to_slots(keys, np.zeros(size, np.int32), np.array(size))
        bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        pilots = np.zeros(size, np.int32)
        slot_keys = keys.copy()
        is_free = np.ones(size, dtype=bool)
        for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == bucket_size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(
                -1, bucket_size
            )
            while len(pending):
                pilots[buckets[pending[:, 0]]] += 1
                slots = _hash_to_slots(
                    keys[pending], pilots[buckets[pending]], np.array(size)
                )
                _, inverse, slot_counts = np.unique(
                    slots, return_inverse=True, return_counts=True
                )
                fits = (is_free[slots] & (slot_counts[inverse] == 1)).all(axis=1)
                slot_keys[slots[fits]], is_free[slots[fits]] = (
                    keys[pending[fits]],
                    False,
                )
                pending = pending[~fits]
        slot_keys[is_free] = keys[bucket_sizes == 1]
        pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
        return cls(pilots, slot_keys, np.array([0, size]))

    @classmethod
    def from_bytes(
        cls, pilots: Sequence[bytes], keys: Sequence[bytes]
    ) -> "PerfectHash":
        """Deserialize and concatenate tables so that lookups across them take a single pass."""
        bounds = np.cumsum([0, *map(len, keys)]) // np.dtype(np.int64).itemsize
        arrays = np.frombuffer(b"".join(pilots), np.int32), np.frombuffer(
            b"".join(keys), np.int64
        )
        return cls(*arrays, bounds)

    def slots(self, keys: np.ndarray, table_ids: np.ndarray | int = 0) -> np.ndarray:
        """Look up the slot of each key in its table. Raises ``KeyError`` if any key is missing."""
        offset = self.bounds[table_ids]
        size = np.diff(self.bounds)[table_ids]
        if not len(keys):
            return np.zeros(0, np.int64)
        if np.all(size > 0):
            pilots = self.pilots[
                offset + _hash_to_slots(keys, np.zeros(1, np.int32), size)
            ]
            slots = offset + np.where(
                pilots < 0, ~pilots, _hash_to_slots(keys, pilots, size)
            )
            if (self.keys[slots] == keys).all():
                return slots
        raise KeyError("a key isn't among those that the hash was built for")


def _hash_to_slots(
    keys: np.ndarray, pilots: np.ndarray, size: np.ndarray
) -> np.ndarray:
    hashes = mix64(keys.view(np.uint64) + pilots.astype(np.uint64) * SPLITMIX_GAMMA)
    return ((hashes >> 32) * size.astype(np.uint64) >> 32).view(np.int64)
