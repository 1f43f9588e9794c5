"""Align the tokenizations of the same texts from a byte-level BPE (A) and SentencePiece (B).

A *group* ends at each byte offset where both tokenizers end a token. Within a group, every A token
is *linked* to every B token. Neither tokenizer merges across word boundaries, so texts are split
into *pieces* there. Each distinct piece in a batch is aligned once, then aggregated per text.
"""

import json
import struct
from functools import cached_property, lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import tasks, tokenizing
from tallyhouse.llm.words import split_at_offsets, flatten_strings

# A pair is packed into one integer: the B id in this many low bits, and the A id above them.
ID_BITS = 20
# SentencePiece's space marker, and the protobuf fragment that disables its leading space.
SPACE_MARKER = "▁"
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenizerDefinitions(NamedTuple):
    """The byte-level tokenizer's JSON (A) and the serialized SentencePiece model (B)."""

    byte_level: str
    sentence_piece: bytes


@lru_cache(maxsize=1)
def aligner_for(definitions: TokenizerDefinitions) -> "Aligner":
    """Return the per-process aligner, whose cache is reused across tasks."""
    return Aligner(definitions)


class Aligner:
    """Encodes space-prefixed texts with both tokenizers, treating special tokens as plain text.

    Both vocabularies share one id range: A ids come first, and B ids are offset by ``first_b``.
    """

    def __init__(self, definitions: TokenizerDefinitions):
        config = json.loads(definitions.byte_level) | {"added_tokens": []}
        self._a = tokenizing.Encoder(json.dumps(config))
        self._b = SentencePieceProcessor(model_proto=definitions.sentence_piece)
        self._bare = SentencePieceProcessor(
            model_proto=definitions[1] + NO_LEADING_SPACE
        )
        a_vocab = _byte_level_bytes(config["model"]["vocab"])
        b_vocab = _piece_bytes(self._b)
        if max(len(a_vocab), len(b_vocab)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
        self.first_b = len(a_vocab)
        self._bytes = a_vocab + b_vocab
        self.lengths = np.array(list(map(len, self._bytes)))
        self._known: dict[bytes, bytes] = {}

        data, bounds = flatten_strings(pa.array(b_vocab, pa.binary()))
        inner_offsets = np.setdiff1d(np.arange(len(data)), bounds)
        self._b_may_join = np.zeros((256, 256), dtype=bool)
        self._b_may_join[data[inner_offsets - 1], data[inner_offsets]] = True
        self.cuts_words = self._a.cuts_words and self._cutting_changes_nothing()

    def align(self, texts: pa.Array) -> "Alignment":
        """Align a batch of non-null texts."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        prefixed = pc.binary_join_element_wise(empty, texts, space)
        data, bounds = flatten_strings(
            pc.if_else(pc.equal(texts, empty), texts, prefixed)
        )
        splits = self._cuts(data, bounds) if self.cuts_words else np.unique(bounds)
        pieces = split_at_offsets(data, splits).dictionary_encode()
        packed, offsets = flatten_strings(self._recall(pieces.dictionary))
        piece_indices = pieces.indices.to_numpy()
        text_bounds = splits.searchsorted(bounds)
        return Alignment(
            self, packed.view("<i4"), offsets // 4, piece_indices, text_bounds
        )

    @cached_property
    def labels(self) -> pa.Array:
        """Two labels per token: its id plus a comma, and its id plus its side's terminator."""
        sides = (range(self.first_b), "|"), (
            range(len(self._bytes) - self.first_b),
            ";",
        )
        return pa.array(
            [f"{n}{sep}" for ids, end in sides for n in ids for sep in (",", end)]
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return A's word boundaries, except those that split a byte pair found in a B token."""
        splits = tokenizing.find_word_boundaries(data, bounds)
        is_safe = np.ones(len(splits), dtype=bool)
        is_safe[1:-1] = ~self._b_may_join[data[splits[1:-1] - 1], data[splits[1:-1]]]
        is_safe[splits.searchsorted(bounds)] = True
        return splits[is_safe]

    def _cutting_changes_nothing(self) -> bool:
        data, bounds = flatten_strings(pa.array([f" {tokenizing.PROBE}"]))
        pieces = split_at_offsets(data, self._cuts(data, bounds)).to_pylist()
        ids = [token for piece in pieces for token in self._bare.encode(piece.decode())]
        return ids == self._b.encode(tokenizing.PROBE)

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's packed tokens via the cache, which evicts newest first when full."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, pieces))
        misses = [i for i, tokens in enumerate(packed) if tokens is None]
        if len(self._known) + len(misses) > tokenizing.REMEMBERED_PIECES:
            self._known = dict(
                islice(self._known.items(), tokenizing.REMEMBERED_PIECES * 2 // 3)
            )
        model, prefix_len = (self._bare, 0) if self.cuts_words else (self._b, 1)
        b_ids = model.encode(
            [pieces[i][prefix_len:].decode() for i in misses], num_threads=1
        )
        for i, ids in zip(misses, b_ids, strict=True):
            packed[i] = self._pack(pieces[i], ids)
            if len(pieces[i]) <= tokenizing.REMEMBERED_BYTES:
                self._known[pieces[i]] = packed[i]
        return pa.array(packed, pa.large_binary())

    def _pack(self, piece: bytes, b_ids: list[int]) -> bytes:
        """Pack A's tokens, then B's. Return empty bytes unless both decode back to the piece."""
        a_packed = self._a.ask(piece)
        b_tokens = [self.first_b + token for token in b_ids]
        for tokens in (memoryview(a_packed).cast("I"), b_tokens):
            if b"".join([self._bytes[token] for token in tokens]) != piece:
                return b""
        return a_packed + struct.pack(f"<{len(b_tokens)}I", *b_tokens)


def _byte_level_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(PRINTABLE_BYTES)), 0x100)
    )
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    return token_bytes


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(n)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for n, piece in pieces
    ]


class TokenLinks(NamedTuple):
    """Linked id pairs and their occurrence counts, with ``bounds`` delimiting each piece."""

    pairs: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class Alignment:
    """Token groups for a batch of texts. A text has none if any of its pieces has no tokens."""

    def __init__(
        self,
        aligner: Aligner,
        tokens: np.ndarray,
        token_bounds: np.ndarray,
        piece_indices: np.ndarray,
        text_bounds: np.ndarray,
    ):
        """The bounds arrays delimit ``tokens`` by piece and ``piece_indices`` by text."""
        is_valid = (
            _segment_sums((np.diff(token_bounds) == 0)[piece_indices], text_bounds) == 0
        )
        self._uses = piece_indices[np.repeat(is_valid, np.diff(text_bounds))]
        self._use_bounds = np.cumulative_sum(
            np.diff(text_bounds) * is_valid, include_initial=True
        )

        self._aligner = aligner
        self._tokens = tokens
        self._token_bounds = token_bounds
        self._is_b = tokens >= aligner.first_b
        self._sides = tokens[~self._is_b], tokens[self._is_b]
        end_offsets = [np.cumsum(aligner.lengths[side]) for side in self._sides]
        end_counts = np.bincount(np.concatenate(end_offsets))
        self._closes = [end_counts[side] == 2 for side in end_offsets]
        self._groups = [
            np.cumsum(is_group_end) - is_group_end for is_group_end in self._closes
        ]
        a_bounds = np.cumulative_sum(~self._is_b, include_initial=True)[token_bounds]
        self._group_bounds = np.cumulative_sum(self._closes[0], include_initial=True)[
            a_bounds
        ]

    def sizes(self) -> tasks.Columns:
        """Return the token, group and link counts for each text."""
        return {
            "n_a": self._per_text(_segment_sums(~self._is_b, self._token_bounds)),
            "n_b": self._per_text(_segment_sums(self._is_b, self._token_bounds)),
            "n_groups": self._per_text(np.diff(self._group_bounds)),
            "n_links": self.sum_over_links(1),
        }

    @cached_property
    def links(self) -> TokenLinks:
        """Weighted links. Ids are deduplicated per group, so long runs of one letter stay cheap."""
        (a, a_counts), (b, b_counts) = (
            np.unique(groups << 32 | tokens, return_counts=True)
            for groups, tokens in zip(self._groups, self._sides, strict=True)
        )
        b_bounds = np.append(np.flatnonzero(tasks.mark_group_starts(b >> 32)), len(b))
        left, right = tasks.expand_ranges(b_bounds[a >> 32], b_bounds[(a >> 32) + 1])
        pairs = (a % 2**32 << ID_BITS)[left] | (b % 2**32 - self._aligner.first_b)[
            right
        ]
        bounds = (a >> 32)[left].searchsorted(self._group_bounds)
        return TokenLinks(pairs, a_counts[left] * b_counts[right], bounds)

    def sum_over_links(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values``, one per entry of ``links.pairs``, over all links in each text."""
        return self._per_text(
            _segment_sums(self.links.weights * values, self.links.bounds)
        )

    def links_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, pair, weight) arrays for all links. Pairs may repeat in a text."""
        text_ids = np.repeat(
            np.arange(len(self._use_bounds) - 1), np.diff(self._use_bounds)
        )
        keys, counts = np.unique(
            self._uses.astype(np.int64) << 32 | text_ids, return_counts=True
        )
        pairs, weights, bounds = self.links
        key_idx, link_idx = tasks.expand_ranges(
            bounds[keys >> 32], bounds[(keys >> 32) + 1]
        )
        return (
            keys.astype(np.int32)[key_idx],
            pairs[link_idx],
            weights[link_idx] * counts[key_idx],
        )

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs and their document frequencies."""
        text_ids, pairs, _ = self.links_by_text()
        text_bits = len(self._use_bounds).bit_length()
        keys = np.sort(pairs << text_bits | text_ids)
        keys = keys[tasks.mark_group_starts(keys)] >> text_bits
        starts = np.flatnonzero(tasks.mark_group_starts(keys))
        return keys[starts], np.diff(starts, append=len(keys))

    def written(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        (a_groups, b_groups), (a_is_end, b_is_end) = self._groups, self._closes
        b_before = np.append(0, np.flatnonzero(b_is_end) + 1)[a_groups]
        a_before = (np.flatnonzero(a_is_end) + 1)[b_groups]
        label_indices = np.empty_like(self._tokens)
        for side, is_group_end, offsets in zip(
            self._sides, self._closes, (b_before, a_before)
        ):
            label_indices[np.arange(len(side)) + offsets] = 2 * side + is_group_end
        pieces = _concat_segments(
            self._aligner.labels.take(label_indices), self._token_bounds
        )
        texts = _concat_segments(pieces.take(self._uses), self._use_bounds)
        return pc.binary_slice(texts, 0, -1).view(pa.large_string())

    def _per_text(self, piece_values: np.ndarray) -> np.ndarray:
        return _segment_sums(piece_values[self._uses], self._use_bounds)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def _concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    data, offsets = flatten_strings(values)
    return split_at_offsets(data, offsets[bounds])
