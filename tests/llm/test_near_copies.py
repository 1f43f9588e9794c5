"""Test b-bit MinHash and tiling against a brute-force all-pairs comparison on synthetic texts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_copies, tasks, tiles
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.overlaps import SetTable
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.sources.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    make_templated_texts,
    min_reachable_ids,
    random_text,
    shingle_set,
    brute_force_similar_pairs,
    with_conflicting_columns,
)

SIMILARITY = SimilarityConfig(words=3, threshold=0.85)


def reference_components(rows, similarity=SIMILARITY):
    ids = {doc_id for doc_id, _ in rows if doc_id is not None}
    component_ids = min_reachable_ids(
        ids, brute_force_similar_pairs(rows, similarity.words, similarity.threshold)
    )
    sizes = [len(shingle_set(text, similarity.words)) for _, text in rows]
    return Counter(
        (doc_id, size, component_ids.get(doc_id), component_ids.get(doc_id) == doc_id)
        for (doc_id, _), size in zip(rows, sizes)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(
    ("shared", "union"), [(17, 20), (170, 200), (6, 7), (0, 2), (50, 100)]
)
def test_jaccard_estimates_are_unbiased_and_within_theoretical_variance(
    bits, shared, union
):
    minhash = MinHash(bits=bits)
    jaccard = shared / union
    values = np.random.default_rng(union).integers(
        2**64, size=(1000, union), dtype=np.uint64
    )
    minima = minhash.minima(list(values[:, 1:])), minhash.minima(
        list(values[:, : shared + 1])
    )
    left, right = (
        minhash.words(pa.array(minhash.pack(signatures))) for signatures in minima
    )
    estimates = minhash.estimate(left, right).diagonal()
    collision_prob = jaccard + (1 - jaccard) / 2**bits
    expected_std = np.sqrt(
        collision_prob * (1 - collision_prob) / minhash.permutations
    ) / (1 - 2**-bits)
    assert left[..., 0].nbytes == minhash.permutations * bits // 8
    assert estimates.mean() == pytest.approx(jaccard, abs=expected_std / 8)
    assert estimates.std() < 1.1 * expected_std
    bands = [
        minhash.bands(signatures, minhash.band_rows(0.85)) for signatures in minima
    ]
    assert (bands[0] == bands[1]).mean() == pytest.approx(jaccard**8, abs=0.01)
    if jaccard >= 0.85:
        assert estimates.min() >= minhash.least_estimate(0.85)
        assert (bands[0] == bands[1]).any(axis=1).all()


def test_overlaps_are_exact_for_common_and_rare_values():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, n % 90)).astype(np.uint64) for n in range(300)]
    left, right = np.array(list(combinations(range(300), 2))).T
    expected = [len(set(a) & set(b)) for a, b in combinations(map(list, sets), 2)]
    assert list(SetTable(sets).overlaps(left, right)) == expected


def test_labels_merge_transitively():
    labels = np.array([9, 8, 7, 7, 3, 5, 1])
    tasks.merge_labels(labels, np.array([0, 1, 0]), np.array([1, 2, 4]))
    assert list(labels) == [3, 3, 3, 3, 3, 5, 1]


def test_skewed_bucket_tiling_pairs_only_singletons_with_all_members(spark, any_size):
    rows = [(bucket, n, max(n, 1989), 1, 0) for bucket in range(5) for n in range(2000)]
    rows += [(9, n, 0, 1, 0) for n in range(5000, 5100)]
    members = spark.createDataFrame(
        rows, ", ".join(f"{name} bigint" for name in tiles.MEMBER_COLUMNS)
    )
    members_by_tile = defaultdict(set)
    with Scratch(spark, "test") as scratch:
        for assignment in tiles.assign_pooled_tiles(
            scratch.keep(members), 100, scratch
        ).collect():
            members_by_tile[assignment.tile].add(assignment.member)
    assert max(map(len, members_by_tile.values())) < 200
    assert sum(map(len, members_by_tile.values())) < 2300
    for singleton_id in range(1990, 2000):
        assigned_tiles = [
            tile for tile in members_by_tile.values() if singleton_id in tile
        ]
        assert set().union(*assigned_tiles) == set(range(2000))


@pytest.mark.parametrize("chunk_weight", [near_copies.CHUNK_WEIGHT, 6000])
def test_components_near_threshold_match_brute_force(spark, large_tables, chunk_weight):
    rng = random.Random(4)
    texts = make_templated_texts(300, words=100, slots=7)
    for seed in range(12):
        words = random_text(30 + 25 * seed, seed).split()
        for _ in range(25):
            for _ in range(rng.randrange(2 + seed)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = near_copies.components(
        make_corpus(spark, rows), SIMILARITY, chunk_weight=chunk_weight
    )
    expected = reference_components(rows)
    assert bag(actual) == expected
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 300


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:85])),
        (3, " ".join(words[16:]).upper()),
    ]
    actual = near_copies.components(
        make_corpus(spark, rows), SimilarityConfig(words=1, threshold=0.85)
    )
    assert sorted(bag(actual)) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 84, 3, True),
    ]


def test_deduplication_handles_edge_case_texts_and_ids(spark):
    long_text = random_text(200_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"{long_text} more"),
        (None, long_text),
        (None, None),
    ]
    rows += [(30, random_text(50, 2))] * 3 + [
        (31, f"{random_text(50, 2)} x"),
        (31, "X"),
        (32, "two words"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    expected = reference_components(rows)
    assert bag(near_copies.components(docs, SIMILARITY)) == expected
    canonical_ids = {doc_id for doc_id, *_, is_canonical in expected if is_canonical}
    assert bag(near_copies.remove_near_duplicates(docs, SIMILARITY)) == {
        row: count for row, count in bag(docs).items() if row[0] in canonical_ids
    }


def test_accepts_empty_corpus_and_rejects_threshold_too_low_for_lsh(spark):
    assert near_copies.components(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more permutations"):
        near_copies.components(make_corpus(spark, []), SimilarityConfig(threshold=0.01))
