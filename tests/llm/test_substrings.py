"""Test substring deduplication against a brute-force sliding-window count on synthetic texts."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.substrings import ShardingConfig, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    repeated_word_positions,
    random_text,
    with_conflicting_columns,
    split_words,
)

SHARDING_CONFIGS = {
    "broadcast": ShardingConfig(),
    "routed": ShardingConfig(shard_words=2000, max_broadcast_words=0),
    "crowded": ShardingConfig(
        shard_words=20_000, max_anchor_stretches=3, max_broadcast_words=0
    ),
}


def make_rows_with_repeats(window):
    rng = random.Random(window)
    passages = [
        random_text(length, -length)
        for length in (window - 1, window, window + 1, 4 * window)
    ]

    def make_text_with_passage(seed):
        parts = [
            random_text(rng.randrange(50), seed),
            rng.choice(passages),
            random_text(9, ~seed),
        ]
        return rng.choice([" ", "\n", " \t "]).join(split_words(" ".join(parts)))

    texts = [make_text_with_passage(seed) for seed in range(1000, 1060)]
    texts += [random_text(200, seed, vocabulary=2) for seed in range(8)]
    texts += [
        "echo " * window,
        "again " * (window + 1),
        "tick tock " * 300,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{random_text(window, 7)} between {random_text(window, 7)}",
        f"{random_text(80_000, 8)} {passages[1]}",
    ]
    edge_case_id_rows = [
        (None, random_text(50, 9)),
        (None, random_text(60, 9)),
        (0, random_text(50, 10)),
    ]
    return [*enumerate(texts), *edge_case_id_rows, *[(-1, random_text(40, 11))] * 2]


@pytest.mark.parametrize("window", [7, 35])
@pytest.mark.parametrize("sharding", SHARDING_CONFIGS)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, large_tables, window, sharding
):
    rows = make_rows_with_repeats(window)
    expected = Counter()
    for (doc_id, text), removed_positions in zip(
        rows, repeated_word_positions([text for _, text in rows], window)
    ):
        words = split_words(text)
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            remaining_words,
        ] += 1

    actual = Counter()
    for row in remove_duplicate_substrings(
        make_corpus(spark, rows), window, SHARDING_CONFIGS[sharding]
    ).collect():
        removed_positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_positions,
            tuple(split_words(row.text)),
        ] += 1
    assert actual == expected


@pytest.mark.parametrize("sharding", ["broadcast", "routed"])
def test_preserves_remaining_text_and_other_columns(spark, sharding):
    texts = [" One\ttwo  a b c\nthree\n", "four\n\na  b c \n", "a b c", " A b c ", None]
    docs = with_conflicting_columns(make_corpus(spark, texts))
    deduplicated = remove_duplicate_substrings(docs, 3, SHARDING_CONFIGS[sharding])
    assert sorted(bag(deduplicated, "doc_id", "text", "n_removed", "row", "`a.b`")) == [
        (0, " One\ttwo  three\n", 3, "mine", "mine"),
        (1, "four", 3, "mine", "mine"),
        (2, "", 3, "mine", "mine"),
        (3, " A b c ", 0, "mine", "mine"),
        (4, None, 0, "mine", "mine"),
    ]
    assert sorted(deduplicated.columns) == sorted(docs.columns)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_corpus_without_full_windows_is_unchanged(spark, texts):
    assert bag(remove_duplicate_substrings(make_corpus(spark, texts)), "text") == {
        (text,): 1 for text in texts
    }
