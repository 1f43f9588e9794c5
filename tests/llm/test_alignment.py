"""Test token alignment against both tokenizer libraries run on full texts. Texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, plans
from tallyhouse.llm.alignment import ShardingConfig
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_groups import Aligner
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")


@pytest.fixture(scope="module")
def tokenizers(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.broadcast_tokenizers(
        spark, "byte_bpe_50k.json", "piece_bpe_32k.model"
    )


def reference_groups(definitions, texts):
    """Return each text's alignment groups as (tokenizer A IDs, tokenizer B IDs) pairs."""
    tokenizer_a = Tokenizer.from_str(definitions[0])
    tokenizer_b = SentencePieceProcessor(model_proto=definitions[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        is_byte = tokenizer_b.is_byte(tokenizer_b.piece_to_id(piece))
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        piece_bytes = [
            piece_to_bytes(piece)
            for piece in tokenizer_b.encode(text or "", out_type=str)
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return []
        encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        end_offsets = [
            list(accumulate(map(len, tokens)))
            for tokens in (encoding_a.tokens, piece_bytes)
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = [([], []) for _ in shared_boundaries]
        for side, ids in enumerate((encoding_a.ids, tokenizer_b.encode(text))):
            group_index = 0
            for token_id, end in zip(ids, end_offsets[side], strict=True):
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return groups

    return list(map(align_text, texts))


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_results(definitions, texts):
    groups_by_doc = reference_groups(definitions, texts)
    links_by_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_by_doc
    ]
    counts = Counter(link for links in links_by_doc for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = [
        (
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            len(links),
            written(groups),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
        )
        for groups, links in zip(groups_by_doc, links_by_doc, strict=True)
    ]
    return rows, Counter(
        (*link, n, n == max_counts[link[0]]) for link, n in counts.items()
    )


def make_edge_case_texts(count):
    rng = random.Random(5)
    fragments = [
        *"  \n\r\t.,;:!?'\"-()1é\xa0　漢🎪\x00\x85",
        "'s",
        "the",
        "A",
        "<s>",
        "<0x41>",
        "ing",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(size) * 3
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert (PerfectHash.build(keys[::-1].copy()).keys == table.keys).all()
    with pytest.raises(KeyError):
        table.slots(np.array([1]))


@pytest.mark.parametrize("tidies_spaces", [False, True])
def test_piecewise_alignment_matches_full_text_alignment(tokenizers, tidies_spaces):
    # This protobuf suffix makes the model remove extra whitespace, so its input can't be pre-split.
    model = tokenizers.value.sentence_piece + b"\x1a\x02\x20\x01" * tidies_spaces
    definitions = tokenizers.value._replace(sentence_piece=model)
    texts = make_edge_case_texts(20_000)
    aligner = Aligner(definitions)
    assert aligner.cuts_words != tidies_spaces
    actual = aligner.align(pa.array(texts)).written().to_pylist()
    assert actual == list(map(written, reference_groups(definitions, texts)))


def test_counts_links_in_large_group_without_materializing_them(tokenizers):
    texts = ["s" + "bn" * 100_000]
    result = Aligner(tokenizers.value).align(pa.array(texts))
    (groups,) = reference_groups(tokenizers.value, texts)
    assert (
        result.sizes()["n_links"][0]
        == sum(len(a_ids) * len(b_ids) for a_ids, b_ids in groups)
        > 10**10
    )
    assert len(result.links.pairs) < 20


@pytest.mark.parametrize(
    "layout", [ShardingConfig(), ShardingConfig(3, 10, fan_in=2, max_broadcast_pairs=0)]
)
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, tokenizers, layout
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ sign",
        random_text(60_000, 1, 50),
        *make_edge_case_texts(40) * 3,
    ]
    texts += [random_text(200, seed, 50) for seed in range(60)]
    rows = [(None if n % 7 == 0 else n % 40, text) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(make_corpus(spark, rows, partitions=12))
    expected_rows, expected_pairs = reference_results(tokenizers.value, texts)
    aligned_df = alignment.align(docs, tokenizers, layout)
    assert aligned_df.columns == [
        *[name for name in docs.columns if name not in RESULT_COLUMNS],
        *RESULT_COLUMNS,
    ]
    assert bag(
        aligned_df, "doc_id", "text", CONFLICTING_COLUMN_NAMES[0], *RESULT_COLUMNS
    ) == Counter(
        (*row, "mine", *results)
        for row, results in zip(rows, expected_rows, strict=True)
    )
    assert (
        bag(alignment.count_pairs(docs, tokenizers, layout).pairs()) == expected_pairs
    )


def test_aggregates_partial_counts_across_multiple_levels(spark, tokenizers):
    docs = make_corpus(spark, ["one and the same"] * 40, partitions=10)
    counts = alignment.count_pairs(docs, tokenizers, ShardingConfig(shards=2, fan_in=2))
    assert bag(counts.pairs(), "documents", "is_best") == {(40, True): counts.size}


def test_handles_empty_input_and_texts_without_tokens(spark, tokenizers):
    assert alignment.align(make_corpus(spark, []), tokenizers).isEmpty()
    aligned_df = alignment.align(make_corpus(spark, [None, "", "▁"]), tokenizers)
    assert bag(aligned_df, *RESULT_COLUMNS) == {(0, 0, 0, 0, "", 0, 0): 3}


def test_token_alignments_plan_returns_group_digests(spark, tokenizers, data_root):
    source_data = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    rows, _ = reference_results(tokenizers.value, source_data["text"])
    assert bag(plans.token_alignments(spark, str(data_root / "sf0.001"))) == Counter(
        (
            doc_id,
            *sizes,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (*sizes, groups, n_best, count_sum) in zip(
            source_data["doc_id"], rows, strict=True
        )
    )
