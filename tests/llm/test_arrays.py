"""Test executor-side array code against plain Python references. All text is synthetic."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm import tasks, tokenizing
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.multi_index import Quantiser
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.words import WordArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    random_text,
    load_tokenizers,
    sliding_windows,
    split_words,
)

FRAGMENTS = [
    *"abZ19 \t\n\r\x0b.,!'-é\u0301Σ\x85\xa0\u2003\u3000漢🎪",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)
PASSAGES = st.lists(
    st.tuples(st.text("abc", max_size=14), st.integers(1, 2)), max_size=5
)

fast_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1), 7)
    return [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])]


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    word_array = WordArray(pa.array(texts))
    words_by_text = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[start : start + size])
        for words in words_by_text
        for start in range(len(words))
    ]
    hashes = word_array.gram_hashes(size).tolist()
    assert word_array.counts.tolist() == [len(words) for words in words_by_text]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
    assert word_array.gram_lengths(size).tolist() == [
        len("".join(ngram).encode()) for ngram in ngrams
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file, monkeypatch):
    tokenizer, tokenizer_broadcast = load_tokenizers(spark, file)
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 500)
    encoder = tokenizing.Encoder(tokenizer_broadcast.value)
    assert encoder.cuts_words

    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            pack_token_ids(tokenizer, text, 7) for text in texts
        ]

    assert_matches_reference([*EDGE_CASE_TEXTS[1:], random_text(3000, 1)])
    fast_settings(given(TEXTS)(assert_matches_reference))()


def test_encodes_full_text_when_tokenizer_merges_across_words():
    vocabulary = {"1": 0, " ": 1, "2": 2, "1 ": 3}
    encoder = tokenizing.Encoder(
        Tokenizer(models.BPE(vocabulary, [("1", " ")])).to_str()
    )
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["1 2", ""]), 7)[0].tolist() == [3, 2, 7, 7]


@fast_settings
@given(PASSAGES, st.text("abcd", max_size=30), st.integers(1, 5))
def test_suffix_automaton_finds_repeated_spans(passages, query_text, size):
    ngram_counts = Counter(
        ngram
        for text, count in passages
        for ngram in sliding_windows(text, size) * count
    )
    automaton = SuffixAutomaton(passages)
    for text in (query_text, *[text for text, _ in passages]):
        ngrams = enumerate(sliding_windows(text, size))
        expected = {
            start + n
            for start, ngram in ngrams
            if ngram_counts[ngram] > 1
            for n in range(size)
        }
        bounds = automaton.repeated_spans(text, size)
        assert bounds == sorted(set(bounds))
        assert {
            n for span in zip(bounds[::2], bounds[1::2]) for n in range(*span)
        } == expected


@pytest.mark.parametrize("points", [1, 2, 9, 300])
def test_count_tree_candidate_pairs_match_brute_force(points):
    rng = np.random.default_rng(points)
    counts = rng.poisson(rng.integers(2, 6, (points, 1)), (points, 6)) + 1
    tiles = rng.integers(3, size=points)

    def is_candidate_pair(left, right):
        intersection = np.minimum(counts[left], counts[right]).sum()
        union = counts[[left, right]].sum() - intersection
        return tiles[left] == tiles[right] and 5 * intersection >= 4 * union

    candidate_pairs = CountTree(tiles, counts, Fraction(4, 5)).survivors(
        np.arange(points)
    )
    expected = [
        pair for pair in combinations(range(points), 2) if is_candidate_pair(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in candidate_pairs) == expected


def test_count_tree_connects_large_component_without_comparing_all_pairs():
    compared_pairs = []
    tree = CountTree(np.zeros(5000), np.ones((5000, 4), np.uint8), Fraction(1))
    component_ids = tree.connect(
        np.arange(5000) + 10, lambda *pair: not compared_pairs.append(pair)
    )
    assert (set(component_ids), len(compared_pairs)) == ({10}, 4999)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    quantiser = Quantiser.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(quantiser.first @ query[:4], quantiser.second @ query[4:])
    assert list(quantiser.traverse(query)) == np.argsort(distances, axis=None).tolist()


@pytest.mark.parametrize(
    ("back_scale", "depth", "entries", "visited"),
    [(1, 5, 0, 5), (1, 5, 23, 12), (1, 5, 1000, 81), (1, 1000, 0, 81), (0, 10, 0, 18)],
)
def test_search_radius_covers_exactly_the_visited_cells(
    back_scale, depth, entries, visited
):
    rng = np.random.default_rng(2)
    quantiser = Quantiser.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    # Zeroing the second subvector makes the query equidistant from all nine cells in a row.
    query[4:] *= back_scale
    cells, radius = quantiser.visit(query, depth, np.full(81, 2), entries)
    assert cells.tolist() == list(quantiser.traverse(query))[:visited]
    batched_distances = quantiser.distances(np.stack([-query, query]), np.arange(81))[
        :, 1
    ]
    assert np.flatnonzero(batched_distances <= radius).tolist() == sorted(cells)


def test_batch_size_is_bounded_and_groups_are_not_split(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 10_000)
    keys = np.repeat(np.arange(400), np.arange(400) % 37)
    batches = pa.table({"key": keys, "text": ["x" * 50] * len(keys)}).to_batches(1000)
    assert max(batch.num_rows for batch in tasks.split_batches(batches)) == 200
    keys_by_batch = [
        table["key"].to_pylist() for table in tasks.batch_by_group(iter(batches), "key")
    ]
    assert [key for batch_keys in keys_by_batch for key in batch_keys] == keys.tolist()
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
    assert max(map(len, keys_by_batch)) < 300
