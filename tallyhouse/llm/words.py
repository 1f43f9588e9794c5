"""Vectorized word splitting and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants: the increment and the finalizer's multipliers.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, starting at 0."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


class WordArray:
    """A flat array of the words in a batch of non-null texts, split on ASCII whitespace.

    Text i has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        self._data, offsets = flatten_strings(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self._edges = np.flatnonzero(np.diff(is_space(self._data), prepend=True))
        self.bounds = np.searchsorted(self._edges[::2], offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self._edges[1::2] - self._edges[::2]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        if not len(self):
            return np.empty(0, np.uint64)
        words = split_at_offsets(self._data, self._edges).take(
            np.arange(0, len(self._edges), 2)
        )
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the text's end."""
        return mix64(self._fold(self.hashes, size, SPLITMIX_GAMMA))

    def gram_lengths(self, size: int) -> np.ndarray:
        """Return the total byte length of the words in each n-gram of ``gram_hashes``."""
        return self._fold(self.lengths, size, 1)

    def _fold(self, values: np.ndarray, size: int, factor: int) -> np.ndarray:
        """Apply Horner's rule to each window of ``size`` values, truncated at the text's end."""
        last_word_indices = self.bounds[1:][self.counts > 0] - 1
        acc = values.copy()
        for _ in range(size - 1):
            acc[:-1] = values[:-1] + acc[1:] * factor
            acc[last_word_indices] = values[last_word_indices]
        return acc
