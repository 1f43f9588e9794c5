"""Convert documents to word shingle sets and build compact summaries for similarity joins.

A shingle is a 64-bit value: a high byte that decreases with its length, followed by a hash. Long
shingles therefore sort first, and they are the least likely to be shared by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm import tasks
from tallyhouse.llm.words import WordArray
from tallyhouse.session import get_shuffle_partitions

SUMMARY_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, counts binary, rarity int, "
    "prefix array<bigint>, lead int"
)
SKETCH_SLICES = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``threshold``) for a match.

    The other settings only affect performance: ``groups`` is the number of buckets in a count
    vector, and ``sketch_cells`` is the size of the sketch that estimates shingle frequencies.
    """

    words: int = 5
    threshold: float = 0.8
    groups: int = 256
    sketch_cells: int = 1 << 21

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"no measure of similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles. A text shorter than a shingle yields one."""
        words = WordArray(pc.ascii_lower(texts))
        inverted_lengths = (
            255 - np.minimum(words.gram_lengths(self.words), 255)
        ).astype(np.uint64)
        shingles = inverted_lengths << 56 | words.gram_hashes(self.words) >> 8
        sizes = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(words.bounds.tolist(), sizes)
        )
        return [
            doc_shingles[tasks.mark_group_starts(doc_shingles)]
            for doc_shingles in sorted_shingles
        ]

    def count_vector(self, shingles: np.ndarray) -> np.ndarray:
        """Count the shingles in each hash bucket, using the smallest dtype that fits."""
        return _downcast_counts(
            np.bincount(
                _to_sketch_cells(shingles >> 24, self.groups), minlength=self.groups
            )
        )

    def points(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Deserialize binary count vectors into a matrix."""
        serialized = vectors.to_pylist()
        return np.stack(
            [np.frombuffer(row, f"u{len(row) // self.groups}") for row in serialized]
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _to_sketch_cells(shingles: np.ndarray, num_cells: int) -> np.ndarray:
    return shingles.astype(np.uint32) % num_cells


def summarize(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle set's size, digest, count vector and prefix for each (doc_id, text).

    A prefix holds the set's first shingles in a global order, rarest first. If two sets are
    similar, the larger one's prefix overlaps the first ``lead`` shingles of the other
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). ``rarity`` is
    the fraction of rare shingles, scaled to 0-255.
    """
    frequency_levels = texts_df.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts_df, similarity)
    )
    return tasks.map_texts(
        texts_df,
        partial(_summarize_batch, similarity, frequency_levels),
        SUMMARY_SCHEMA,
    )


def _estimate_frequency_levels(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a level per sketch cell: the bit length of its scaled excess over the median, or 0."""
    schema = "slice int, width int, counts binary"
    # Each task emits a full sketch, so cap the task count at the number of shuffle partitions.
    coalesced_df = texts_df.coalesce(get_shuffle_partitions(texts_df.sparkSession))
    sketches_df = tasks.map_partitions(
        coalesced_df, partial(_count_cells, similarity), schema
    )
    counts = np.zeros(similarity.sketch_cells, np.int64)
    for row in tasks.map_groups(
        sketches_df, "slice", _sum_sketch_slices, schema
    ).collect():
        counts[row.slice :: SKETCH_SLICES] = np.frombuffer(row.counts, np.int64)
    median_count = np.median(counts)
    excess = np.maximum(counts - median_count, 0) // (4 * np.sqrt(median_count + 1))
    return np.frexp(excess)[1].astype(np.uint8)


def _count_cells(
    similarity: SimilarityConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    counts = np.zeros(similarity.sketch_cells, np.uint32)
    for batch in tasks.split_batches(batches):
        shingles = np.concatenate(similarity.sets(batch["text"]))
        np.add.at(counts, _to_sketch_cells(shingles, len(counts)), np.uint32(1))
    if counts.any():
        slices = [
            _downcast_counts(counts[offset::SKETCH_SLICES])
            for offset in range(SKETCH_SLICES)
        ]
        widths = [cells.itemsize for cells in slices]
        serialized = [cells.tobytes() for cells in slices]
        yield {"slice": range(SKETCH_SLICES), "width": widths, "counts": serialized}


def _sum_sketch_slices(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    total = np.int64(0)
    for batch in batches:
        for row in batch.to_pylist():
            total = total + np.frombuffer(row["counts"], f"u{row['width']}")
    yield {
        "slice": batch["slice"][:1],
        "width": [total.itemsize],
        "counts": [total.tobytes()],
    }


def _summarize_batch(
    similarity: SimilarityConfig, grades: Broadcast, batch: pa.RecordBatch
) -> tasks.Columns:
    shingle_sets = similarity.sets(batch["text"])
    threshold = similarity.ratio
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    prefixes, rarities = [], []
    for shingles in shingle_sets:
        frequency_levels = grades.value[
            _to_sketch_cells(shingles, similarity.sketch_cells)
        ]
        prefix_length = len(shingles) - ceil(threshold * len(shingles)) + 1
        prefixes.append(
            shingles[np.argsort(frequency_levels, kind="stable")[:prefix_length]].view(
                np.int64
            )
        )
        rarities.append(
            255 - 255 * np.count_nonzero(frequency_levels) // max(len(shingles), 1)
        )
    return {
        "doc_id": batch["doc_id"],
        "size": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "counts": [
            similarity.count_vector(shingles).tobytes() for shingles in shingle_sets
        ],
        "rarity": rarities,
        "prefix": prefixes,
        "lead": [
            len(shingles) - ceil(min_overlap_ratio * len(shingles)) + 1
            for shingles in shingle_sets
        ],
    }
