"""Split JSON that exceeds Spark's parser limits into fragments that it can parse.

Spark allows at most 1,000 nesting levels, 1,000 digits per number, 20 million characters per string
and 128 MiB in total. This module validates a document without those limits and reserializes it with
only the keys that its format reads. Deeply nested or long arrays are extracted into *fragments* and
replaced with reference objects. Long strings are extracted whole and replaced with short
*placeholders*. The document's content is still interpreted in Spark.
"""

import json
import sys
from itertools import accumulate, groupby
from json.scanner import py_make_scanner
from typing import NamedTuple

FRAGMENT_LEVELS = 400
FRAGMENT_CHARACTERS = 1 << 20
LONG_TEXT_CHARACTERS = 1 << 16
# No format reads values nested this many levels below the nearest extractable array.
UNREAD_LEVELS = 100


class DocumentShape(NamedTuple):
    """The JSON keys that an export format reads.

    Values under ``lists`` keys can be extracted into fragments. Numbers under ``verbatim`` keys
    keep their original text; for numbers under ``others``, only the type matters.
    """

    lists: frozenset[str]
    verbatim: frozenset[str]
    others: frozenset[str]


class SplitDocument(NamedTuple):
    """A document and its fragments as JSON, plus its long strings in UTF-8 keyed by placeholder."""

    document: str
    fragments: list[str]
    long_texts: dict[str, bytes]


class _RawNumber(str):
    """The original text of a JSON number."""


def cut_up(body: str, shape: DocumentShape, mark: str) -> SplitDocument | None:
    """Split ``body``, which must not contain ``mark``. Return None unless it is one JSON value."""
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )
    original_limit = sys.getrecursionlimit()
    # Pure Python calls don't consume the C stack, so they can recurse as deep as the input needs.
    sys.setrecursionlimit(min(original_limit + 3 * len(body), 2**31 - 1))
    try:
        try:
            value = decoder.decode(body)
        except RecursionError:
            decoder.scan_once = py_make_scanner(decoder)
            value = decoder.decode(body)
        writer = _FragmentWriter(shape, mark)
        return SplitDocument(
            writer.text(value, "", 0), writer.fragments, writer.long_texts
        )
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


class _FragmentWriter:
    def __init__(self, shape: DocumentShape, mark: str):
        self.fragments: list[str] = []
        self.long_texts: dict[str, bytes] = {}
        self._shape, self._mark = shape, mark
        self._keys = shape.lists | shape.verbatim | shape.others

    def text(self, value: object, key: str, level: int) -> str:
        """Serialize the value under ``key`` to JSON. ``level`` is its depth within the fragment."""
        if not isinstance(value, list | dict):
            return self._scalar(value, key)
        if level > FRAGMENT_LEVELS + UNREAD_LEVELS:
            return "null"

        is_deep = key in self._shape.lists and level > FRAGMENT_LEVELS
        child_level = 1 if is_deep else level + 1
        if isinstance(value, dict):
            members = [
                f'"{k}":{self.text(v, k, child_level)}'
                for k, v in value.items()
                if k in self._keys
            ]
            serialized = f"{{{','.join(members)}}}"
        else:
            entries = [self.text(entry, "", child_level) for entry in value]
            if (
                key in self._shape.lists
                and sum(map(len, entries)) > FRAGMENT_CHARACTERS
            ):
                return self._moved_out(_chunk_entries(entries))
            serialized = f"[{','.join(entries)}]"
        return self._moved_out([serialized]) if is_deep else serialized

    def _scalar(self, value: object, key: str) -> str:
        if isinstance(value, _RawNumber) and key not in self._shape.verbatim:
            return "0"
        if isinstance(value, str) and len(value) > LONG_TEXT_CHARACTERS:
            placeholder = f"{len(self.long_texts)}_{self._mark}"
            self.long_texts[placeholder] = value.encode(errors="replace")
            return json.dumps(placeholder)
        return json.dumps(value)

    def _moved_out(self, parts: list[str]) -> str:
        offset = len(self.fragments)
        self.fragments += parts
        return json.dumps({self._mark: {"first": offset + 1, "count": len(parts)}})


def _chunk_entries(entries: list[str]) -> list[str]:
    """Chunk entries, in order, into JSON arrays of about ``FRAGMENT_CHARACTERS`` characters."""
    entries_with_offsets = zip(accumulate(map(len, entries)), entries, strict=True)
    chunks = groupby(entries_with_offsets, lambda pair: pair[0] // FRAGMENT_CHARACTERS)
    return [f"[{','.join(entry for _, entry in chunk)}]" for _, chunk in chunks]
