"""Test sequence packing by reconstructing synthetic documents from their packed pieces."""

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import packing
from tallyhouse.llm.packing import Packer, Piece, WindowConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    pack_token_ids,
    random_text,
    load_tokenizers,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return load_tokenizers(spark, "byte_bpe_50k.json")


def closed_and_open_lengths(config, *lengths):
    packer = Packer(config)
    closed_windows = list(packer.pack(Piece(0, 0, n, n, bytes(4 * n)) for n in lengths))
    window_groups = closed_windows, packer.leftovers()
    return [
        [[piece.length for piece in window] for window in group]
        for group in window_groups
    ]


def reference_best_fit(config, lengths):
    """Return the closed and open windows from best-fit packing with a linear scan per piece."""
    closed_windows, open_windows = [], []
    for length in lengths:
        closed_windows += [[config.length]] * (length // config.length)
        if not (length := length % config.length):
            continue
        candidates = [
            window for window in open_windows if sum(window) + length <= config.length
        ]
        target = (
            open_windows.pop(open_windows.index(max(candidates, key=sum)))
            if candidates
            else []
        )
        if not candidates and len(open_windows) == config.open:
            closed_windows.append(
                open_windows.pop(open_windows.index(max(open_windows, key=sum)))
            )
            if (
                free_space := config.length - sum(closed_windows[-1])
            ) > config.max_padding:
                closed_windows[-1].append(free_space)
                length -= free_space
        target.append(length)
        (closed_windows if sum(target) == config.length else open_windows).append(
            target
        )
    return [closed_windows, sorted(open_windows, key=sum, reverse=True)]


@pytest.mark.parametrize(
    "windows", [WindowConfig(), WindowConfig(32, 1, 0), WindowConfig(100, 5, 30)]
)
def test_packer_matches_reference_best_fit(windows):
    rng = random.Random(windows.length)
    lengths = [1 + int(rng.expovariate(2 / windows.length)) for _ in range(3000)]
    assert closed_and_open_lengths(windows, *lengths) == reference_best_fit(
        windows, lengths
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    assert closed_and_open_lengths(WindowConfig(10, 2, 10), 5, 7, 2, 6) == [
        [[7, 2]],
        [[6], [5]],
    ]
    assert closed_and_open_lengths(WindowConfig(10, 2, 10), 23, 7, 20) == [
        [[10], [10], [3, 7], [10], [10]],
        [],
    ]


def test_packer_splits_piece_to_avoid_exceeding_max_padding():
    assert closed_and_open_lengths(WindowConfig(10, 2, 2), 6, 7, 8) == [
        [[7, 3]],
        [[6], [5]],
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_packs_each_token_exactly_once_with_bounded_padding(
    spark, tokenizers, partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(40_000, 0),
        *[random_text(n % 70, n) for n in range(400)],
    ]
    config = WindowConfig(length=128, open=6, max_padding=2)
    docs = with_conflicting_columns(make_corpus(spark, texts, partitions))
    pieces = packing.pack(docs, tokenizers[1], 0, config).collect()

    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reconstructed[piece.doc_id]),
            len(piece.ids),
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: pack_token_ids(tokenizers[0], text, 0)
        for doc_id, text in enumerate(texts)
    }
    assert all(
        4 * piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert set(sorted(sequence_lengths.values())[1:]) <= {126, 127, 128}


def test_packs_documents_with_null_and_duplicate_ids(spark, tokenizers):
    pieces = packing.pack(
        make_corpus(spark, [(None, None), (4, "a"), (4, "a")]), tokenizers[1], 0
    )
    assert bag(pieces, "doc_id", "length") == {(None, 1): 1, (4, 2): 2}
    assert len(bag(pieces, "sequence_id")) == 1
    assert packing.pack(make_corpus(spark, []), tokenizers[1], 0).isEmpty()


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizers, text, padding
):
    config = WindowConfig(length=16)
    pieces = packing.pack(make_corpus(spark, [text]), tokenizers[1], 0, config)
    (sequence,) = packing.assemble_sequences(pieces, config, pad_id=258).collect()
    assert (
        sequence.ids
        == pack_token_ids(tokenizers[0], text, 0) + b"\x02\x01\0\0" * padding
    )
    assert sequence.offsets == [0]
