"""Test spelling variant grouping against a brute-force all-pairs comparison on synthetic words."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest

from tallyhouse.llm import spelling
from tallyhouse.llm.spelling import PartEnumConfig, VocabularyConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    with_conflicting_columns,
)


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return shorter in (longer[:n] + longer[n + 1 :] for n in range(len(longer)))


def reference_variants(texts, min_length=6, min_count=5):
    tokens = (
        token
        for text in texts
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w), default=word)
        for word in vocab
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 5 * vocab[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return Counter(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(preferred_forms.get(word)),
        )
        for word, n in vocab.items()
    )


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnumConfig(),
        PartEnumConfig(1, 3),
        PartEnumConfig(2, 4),
        PartEnumConfig(3, 1),
    ],
)
@pytest.mark.parametrize("distance", [1, 2])
def test_at_least_one_signature_excludes_all_changed_parts(scheme, distance):
    for changed in combinations(range(scheme.partitions * scheme.parts), distance):
        assert any(
            set(changed).isdisjoint(subset) for subset in scheme.subsets(distance)
        )


def test_preferred_forms_roots_and_tie_breaking(spark):
    counts = {
        "Colour": 125,
        "colours": 25,
        "colourx": 25,
        "colourss": 5,
        "colourz": 4,
        "cloour": 5,
    }
    texts = [
        f"{word}, " * n for word, n in (counts | {"ÉLÈVES": 5, "élèves": 25}).items()
    ]
    assert sorted(bag(spelling.group_variants(make_corpus(spark, texts)))) == [
        ("cloour", None, "cloour", 5, 0, None),
        ("colour", None, "colour", 125, 2, None),
        ("colours", "colour", "colour", 25, 3, 125),
        ("colourss", "colours", "colour", 5, 1, 25),
        ("colourx", "colour", "colour", 25, 2, 125),
        ("ÉlÈves", None, "ÉlÈves", 5, 0, None),
        ("élèves", None, "élèves", 25, 0, None),
    ]


@pytest.mark.parametrize("scheme", [PartEnumConfig(), PartEnumConfig(2, 3, crowd=2)])
def test_finds_all_pairs_in_large_anagram_groups(spark, large_tables, scheme):
    rng = random.Random(3)
    words = ["".join(rng.choices("aabé×", k=rng.randrange(1, 7))) for _ in range(500)]
    words += ["stem" + "".join(letters) for letters in permutations("abcdé", 4)]
    texts = [f"{word} " * rng.choice([1, 1, 2, 5, 25, 125]) for word in words]
    vocab_config = VocabularyConfig(min_length=1, min_count=1)
    actual = spelling.group_variants(
        make_corpus(spark, texts), vocab_config, scheme=scheme
    )
    assert bag(actual) == reference_variants(texts, min_length=1, min_count=1)


def test_word_counts_include_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 4999,
        "letter better " * 50_000,
        "setter fetter",
    ] * 5
    docs = with_conflicting_columns(
        make_corpus(spark, [(None if n % 2 else 1, t) for n, t in enumerate(texts)])
    )
    actual = bag(spelling.group_variants(docs))
    assert actual == reference_variants(texts)
    assert ("setter", "better", "better", 5, 3, 250_000) in actual


def test_accepts_empty_corpus_and_rejects_invalid_config(spark):
    assert spelling.group_variants(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(make_corpus(spark, []), dominance=1)
    with pytest.raises(ValueError, match="no part"):
        PartEnumConfig(parts=2)
    with pytest.raises(ValueError, match="bits of a long"):
        PartEnumConfig(partitions=8, parts=8)
