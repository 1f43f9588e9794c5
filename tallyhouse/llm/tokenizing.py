"""Tokenize texts with the ``tokenizers`` library, encoding each distinct word only once.

Word-level and byte-level BPE tokenizers never merge across word boundaries. Texts are split there,
the library encodes only pieces missing from the per-process cache, and the rest is vectorized.
This gives the same ids as encoding the whole text, for about a tenth of the work.
"""

import os
import re
import struct
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.words import split_at_offsets, flatten_strings, is_space

ID_TYPE = np.dtype("<u4")
FOLDER_VARIABLE = "TOKENIZER_DIR"

# Per-process cache limits (entries, and bytes per piece): about 100 MB at most.
REMEMBERED_PIECES = 650_000
REMEMBERED_BYTES = 40
# The alphabets below this code point have no letters that combine with each other.
PLAIN_LETTERS_END = 0x530

# Synthetic text that covers every kind of split point.
PROBE = "One, two.Three  it's\n\nfour: \n 5x;6 é!\tΣ ok?'s\r\nend.\nSo. \xa0 a.b(c)-d/e 1 2 \n"


def load_tokenizer(
    spark: SparkSession, file: str, folder: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer's JSON file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    path = (
        Path(file)
        if os.path.isabs(file)
        else Path(folder or os.environ[FOLDER_VARIABLE], file)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    Text matching a special token gets that token's id, as in the library's default behavior.
    Tokenizers that use context across word boundaries are detected and given unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._spellings = _spellings(self._tokenizer)
        letters = "".join(map(chr, self._spellings)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "").fullmatch
        self._tokenize = self._tokenizer.model.tokenize
        self.cuts_words = self._cutting_changes_nothing()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        if self.cuts_words:
            data, bounds = flatten_strings(texts)
            splits = find_word_boundaries(data, bounds)
            pieces = split_at_offsets(data, splits).dictionary_encode()
            packed, ends = flatten_strings(
                self._recall(pieces.dictionary).take(pieces.indices)
            )
            ends = ends[np.searchsorted(splits, bounds)]
        else:
            encoded = [self._whole(text) for text in texts.to_pylist()]
            packed, ends = flatten_strings(pa.array(encoded, pa.large_binary()))
        ends = ends // ID_TYPE.itemsize
        return np.insert(packed.view(ID_TYPE), ends[1:], end_id), ends + np.arange(
            len(ends)
        )

    def _cutting_changes_nothing(self) -> bool:
        """Check that splitting a probe text preserves its pre-tokenized words and token ids."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = PROBE + " x ".join([*added, ""])
        data, bounds = flatten_strings(pa.array([probe]))
        pieces = split_at_offsets(data, find_word_boundaries(data, bounds)).to_pylist()
        words = [
            word
            for piece in pieces
            for word in _pre_tokenize(self._tokenizer, piece.decode())
        ]
        words_match = words == _pre_tokenize(self._tokenizer, probe)
        return words_match and b"".join(map(self.ask, pieces)) == self._whole(probe)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids via the cache, which evicts newest first when full."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, pieces))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(misses) > REMEMBERED_PIECES:
            self._known = dict(islice(self._known.items(), REMEMBERED_PIECES * 2 // 3))
        for i in misses:
            packed[i] = self.ask(pieces[i])
            if len(pieces[i]) <= REMEMBERED_BYTES:
                self._known[pieces[i]] = packed[i]
        return pa.array(packed, pa.large_binary())

    def ask(self, piece: bytes) -> bytes:
        """Encode a piece as packed ids. Plain words go straight to the model, which is 4x faster."""
        text = piece.decode()
        if not self._is_plain(text):
            return self._whole(text)
        ids = [token.id for token in self._tokenize(text.translate(self._spellings))]
        return struct.pack(f"<{len(ids)}I", *ids)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and split a text into the words that the tokenizer's model receives."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that never splits a word, to its pre-tokenized form."""
    letters = filter(str.isalpha, map(chr, range(PLAIN_LETTERS_END)))
    probe_words = {
        ord(letter): _pre_tokenize(tokenizer, f"a{letter}a") for letter in letters
    }
    letter_map = {
        code: words[0][1:-1] for code, words in probe_words.items() if len(words) == 1
    }
    return {ord(" "): "".join(_pre_tokenize(tokenizer, " a"))[:-1]} | letter_map


def find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return split offsets between texts and after words followed by whitespace or punctuation.

    A word must end in a visible ASCII character or one from U+00C0 to U+07FF, since none of those
    is whitespace. Splits before punctuation or after a single newline require an adjacent ASCII
    letter.
    """

    def in_range(values: np.ndarray, first: str, last: str) -> np.ndarray:
        return values - np.uint8(ord(first)) <= ord(last) - ord(first)

    is_visible = in_range(data, "!", "~")
    is_visible[1:] |= in_range(data[:-1], "\xc3", "\xdf")
    is_letter = in_range(data | np.uint8(0x20), "a", "z")
    is_punct = in_range(data, "!", "/") | in_range(data, ":", ";") | (data == ord("?"))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space(data[1:]) | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
