"""Test the Jaccard similarity join against an all-pairs comparison on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import covering, jaccard
from tallyhouse.llm.shingles import SimilarityConfig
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


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"new{rng.randrange(30)}"]
    return " ".join(words)


def make_near_duplicates():
    """Generate near-duplicates around each threshold, a transitive chain and shared-prefix texts."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(random_text(150, 0), rng.randrange(7), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(random_text(5 + 9 * (n // 3), n // 3 + 1), n % 3, rng)
        for n in range(90)
    ]
    texts += [
        f"{random_text(100, 77)} {random_text(rng.randrange(25), 100 + n)}"
        for n in range(60)
    ]
    texts += [random_text(rng.randrange(40), 200 + n, vocabulary=2) for n in range(60)]
    texts += [" ".join(random_text(400, 78).split()[3 * n :][:90]) for n in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected_components(rows, shingle_size, threshold):
    component_ids = min_reachable_ids(
        [doc_id for doc_id, _ in rows],
        brute_force_similar_pairs(rows, shingle_size, threshold),
    )
    return Counter(
        (doc_id, len(shingle_set(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("words", "threshold", "chunk_weight"),
    [(3, 0.9, 10**6), (3, 0.9, 2000), (5, 0.8, 5000)],
)
def test_components_match_brute_force(
    spark, large_tables, words, threshold, chunk_weight
):
    rows = make_near_duplicates()
    components_df = jaccard.components(
        make_corpus(spark, rows), SimilarityConfig(words, threshold), chunk_weight
    )
    assert bag(components_df) == expected_components(rows, words, threshold)


def reference_similar_pairs(texts, threshold_pct):
    """Return all similar pairs using one matrix product. Assumes few distinct shingles overall."""
    shingle_sets = [shingle_set(text, 3) for text in texts]
    incidence = np.array(
        [
            [shingle in shingles for shingles in shingle_sets]
            for shingle in set().union(*shingle_sets)
        ],
        np.float32,
    )
    intersections = incidence.T @ incidence
    sizes = incidence.sum(axis=0)
    is_similar = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    return list(map(tuple, np.argwhere(np.triu(is_similar, 1)).tolist()))


def test_templated_text_components_match_reference(spark):
    texts = make_templated_texts(3000, slots=16)
    edges = reference_similar_pairs(texts, 90)
    config = SimilarityConfig(3, 0.9)
    components_df = jaccard.components(make_corpus(spark, texts), config)
    assert len(edges) > 300
    assert dict(
        bag(components_df, "doc_id", "component_id").keys()
    ) == min_reachable_ids(range(3000), edges)


def test_covering_partitions_reduce_comparisons_without_missing_similar_pairs():
    texts = make_templated_texts(4000)
    config = SimilarityConfig(3, 0.9)
    counts = np.stack(list(map(config.count_vector, config.sets(pa.array(texts)))))
    uncovered_pairs, num_comparisons = set(reference_similar_pairs(texts, 90)), 0
    assert uncovered_pairs
    for points, partition_ids in covering.generate_rounds(
        np.zeros(4000), counts, config.ratio, np.arange(4000)
    ):
        partition_by_point, sizes = dict(
            zip(points, partition_ids, strict=True)
        ), np.bincount(partition_ids)
        uncovered_pairs = {
            (a, b)
            for a, b in uncovered_pairs
            if partition_by_point.get(a, -1) != partition_by_point.get(b, -2)
        }
        num_comparisons += (sizes * (sizes - 1)).sum() // 2
    assert not uncovered_pairs
    assert num_comparisons < 0.1 * 4000**2 / 2


def test_similar_pairs_link_distinct_shingle_sets_and_map_duplicates_to_first(spark):
    rows, first_id_by_set = make_near_duplicates(), {}
    canonical_pairs = [
        (first_id_by_set.setdefault(shingle_set(text, 3), doc_id), doc_id)
        for doc_id, text in rows
        if text
    ]
    expected = brute_force_similar_pairs(
        [rows[doc_id] for doc_id in first_id_by_set.values()], 3, 0.85
    )
    expected |= {
        (first_id, doc_id): 1.0
        for first_id, doc_id in canonical_pairs
        if first_id != doc_id
    }
    pairs_df = jaccard.find_similar_pairs(
        make_corpus(spark, rows), SimilarityConfig(3, 0.85), chunk_weight=9000
    )
    assert bag(pairs_df) == {(*pair, score): 1 for pair, score in expected.items()}


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    base_words = [f"t{n}" for n in range(12)]
    long_text = random_text(90_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\nWords",
        "two words",
        "two words more",
        "É",
        "é",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:-1]),
        " ".join(base_words[2:]),
        long_text,
        f"{long_text} end",
    ]
    rows = [
        *enumerate(texts),
        (None, "x"),
        (90, "twice"),
        (90, "twice"),
        (91, "y"),
        (91, "x"),
    ]
    components_df = jaccard.components(
        with_conflicting_columns(make_corpus(spark, rows)), SimilarityConfig(3, 0.9)
    )
    assert bag(components_df) == expected_components(rows, 3, 0.9)


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = random_text(100, 1)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = jaccard.deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df) == bag(
        docs.where("doc_id IS DISTINCT FROM 7").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.components(make_corpus(spark, [])).isEmpty()
