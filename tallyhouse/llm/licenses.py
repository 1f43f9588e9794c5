"""License detection using MinHash LSH over sliding windows.

Texts and templates are represented as sets of word shingles, ignoring case and punctuation. A
template *matches* a span at most ``MAX_SPAN_RATIO`` times its length that contains the configured
fraction of its shingles, including all those that state the license name and version.

Templates are bucketed by length. Each bucket's windows overlap enough that any matching span fits
entirely in one window, which gives a lower bound on that window's Jaccard similarity with the
template. The bucket uses enough bands to reach the target collision probability at that similarity.
Every candidate is then verified by exact containment, so there are no false positives.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm import tasks
from tallyhouse.llm.license_templates import (
    RESERVED,
    TERMS,
    Template,
    build_standard_templates,
)
from tallyhouse.llm.words import SPLITMIX_GAMMA, WordArray, mix64

RESULT_SCHEMA = (
    "licenses array<string>, terms string, "
    "matches array<struct<first:int,stop:int,license:string,containment:double>>"
)
MAX_SPAN_RATIO = 1.25
ROWS_PER_BAND = 2
HASHES_PER_BATCH = 1 << 22
FILTER_BITS = 22


@dataclass(frozen=True)
class MatchingConfig:
    """Containment threshold, false negative probability and shingle size for template matching."""

    containment: float = 0.8
    miss_probability: float = 1e-6
    shingle_words: int = 3

    def needed(self, num_shingles: int) -> int:
        return math.ceil(round(self.containment * num_shingles, 9))

    def bands_for(self, jaccard: float) -> int:
        """Return the number of bands needed to meet ``miss_probability`` at this similarity."""
        collision_probability = min(jaccard**ROWS_PER_BAND, 1 - self.miss_probability)
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


class Match(NamedTuple):
    """A template match over words [first, stop). ``evidence`` is matched minus missing shingles."""

    evidence: int
    containment: float
    template: int
    first: int
    stop: int


def _tokens(texts: pa.Array) -> WordArray:
    """Split texts into alphanumeric tokens. A number like 2.1 is one token, so 2 won't match it."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"([0-9])\.([0-9])", r"\1p\2"
    )
    return WordArray(pc.replace_substring_regex(normalized, r"[^\pL\pN ]+", " "))


def _hash_shingles(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    words = _tokens(pa.array(texts, pa.string()))
    if (words.counts < shingle_size).any():
        raise ValueError(
            f"a template and what it requires need at least {shingle_size} words"
        )
    hashes = words.gram_hashes(shingle_size)
    return [
        hashes[start : stop - shingle_size + 1]
        for start, stop in pairwise(words.bounds)
    ]


class WindowBandIndex:
    """LSH band index for templates whose matches span at most ``reach`` shingles."""

    def __init__(
        self, reach: int, shingle_sets: dict[int, np.ndarray], config: MatchingConfig
    ):
        self.stride = max(1, reach // 2)
        self.width = reach + self.stride - 1
        sizes = [
            (config.needed(len(shingles)), len(shingles))
            for shingles in shingle_sets.values()
        ]
        self.least_needed = min(sizes)[0]
        self.least_jaccard = min(
            min_overlap / (self.width + size - min_overlap)
            for min_overlap, size in sizes
        )
        self.bands = config.bands_for(self.least_jaccard)
        self.shingles = np.unique(np.concatenate(list(shingle_sets.values())))
        self._seeds = mix64(
            np.arange(1, self.bands * ROWS_PER_BAND + 1, dtype=np.uint64)
            * SPLITMIX_GAMMA
        )
        keys = np.concatenate(
            [self._band_keys(shingles[None])[0] for shingles in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self._keys, self._templates = (
            keys[order],
            np.repeat(list(shingle_sets), self.bands)[order],
        )

    def retrieve(
        self, shingles: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, template ID) for each window and template that share a band key.

        ``hit_positions`` locates the text's shingles that are in this index. Windows with too few
        hits are skipped without hashing.
        """
        starts = np.arange(0, len(shingles), self.stride)
        hit_counts = hit_positions.searchsorted(
            starts + self.width
        ) - hit_positions.searchsorted(starts)
        starts = starts[hit_counts >= self.least_needed]
        batch_size = max(1, HASHES_PER_BATCH // (self.width * len(self._seeds)))
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            windows = shingles.take(
                batch_starts[:, None] + np.arange(self.width), mode="clip"
            )
            keys = self._band_keys(windows)
            low = self._keys.searchsorted(keys)
            high = self._keys.searchsorted(keys, "right")
            collisions = zip(
                batch_starts[np.nonzero(high > low)[0]].tolist(),
                low[high > low],
                high[high > low],
            )
            yield from {
                (start, template_id)
                for start, lo, hi in collisions
                for template_id in self._templates[lo:hi].tolist()
            }

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        values, factors = (
            array.astype(np.uint32) | 1 for array in (windows, self._seeds)
        )
        minhashes = (values[:, :, None] * factors).min(axis=1) + self._seeds
        return (
            mix64(minhashes)
            .reshape(len(windows), self.bands, ROWS_PER_BAND)
            .sum(axis=2)
        )


class LicenseScanner:
    """Match texts against indexed license templates. Each template needs at least one shingle."""

    def __init__(self, templates: Sequence[Template], config: MatchingConfig):
        self._templates = templates
        self._matching = config
        shingle_sequences = _hash_shingles(
            [template.text for template in templates], config.shingle_words
        )
        shingle_sets = list(map(np.unique, shingle_sequences))
        self._sets = [frozenset(shingles.tolist()) for shingles in shingle_sets]
        self._reaches = [
            int(MAX_SPAN_RATIO * len(shingles)) for shingles in shingle_sequences
        ]
        passages = [passage for template in templates for passage in template.required]
        shingles_by_passage = dict(
            zip(passages, _hash_shingles(passages, config.shingle_words), strict=True)
        )
        self._required = [
            {
                shingle
                for passage in template.required
                for shingle in shingles_by_passage[passage].tolist()
            }
            for template in templates
        ]
        self._filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        length_buckets = defaultdict(dict)
        for template_id, (max_span, shingles) in enumerate(
            zip(self._reaches, shingle_sets, strict=True)
        ):
            length_buckets[1 << (max_span - 1).bit_length()][template_id] = shingles
            self._filter[shingles >> (64 - FILTER_BITS)] = True
        self.classes = [
            WindowBandIndex(max_span, bucket, config)
            for max_span, bucket in length_buckets.items()
        ]

    def scan(self, texts: pa.Array) -> tasks.Columns:
        """Return the ``RESULT_SCHEMA`` columns for a batch of texts."""
        matches_by_text = [
            self._standing(matches) for matches in self._matches(_tokens(texts))
        ]
        templates_by_text = [
            [self._templates[match.template] for match in matches]
            for matches in matches_by_text
        ]
        return {
            "licenses": [
                sorted({template.license for template in templates})
                for templates in templates_by_text
            ],
            "terms": [
                max((t.terms for t in templates), key=TERMS.index, default=None)
                for templates in templates_by_text
            ],
            "matches": [
                [
                    (m.first, m.stop, t.license, m.containment)
                    for m, t in zip(matches, templates)
                ]
                for matches, templates in zip(matches_by_text, templates_by_text)
            ],
        }

    def _matches(self, words: WordArray) -> list[set[Match]]:
        """Find all template matches in each text."""
        shingle_size = self._matching.shingle_words
        hashes = words.gram_hashes(shingle_size)
        matches_by_text = [set() for _ in words.counts]
        is_candidate = self._filter[hashes >> (64 - FILTER_BITS)] & (
            words.remaining >= shingle_size
        )
        candidate_positions = np.flatnonzero(is_candidate)
        for band_index in self.classes:
            hit_positions = candidate_positions[
                np.isin(hashes[candidate_positions], band_index.shingles)
            ]
            text_ids = words.bounds.searchsorted(hit_positions, "right") - 1
            for run_start, run_stop in tasks.runs(text_ids):
                text_start, text_stop = words.bounds[
                    text_ids[run_start] : text_ids[run_start] + 2
                ]
                shingles = hashes[text_start : text_stop - shingle_size + 1]
                for start, template_id in band_index.retrieve(
                    shingles, hit_positions[run_start:run_stop] - text_start
                ):
                    window = shingles[start : start + band_index.width]
                    matches_by_text[text_ids[run_start]].update(
                        self._verify(template_id, window, start)
                    )
        return matches_by_text

    def _verify(
        self, template_id: int, window: np.ndarray, start: int
    ) -> Iterator[Match]:
        """Yield the window's matching spans, each starting and ending on a template shingle."""
        template_shingles = self._sets[template_id]
        max_span = self._reaches[template_id]
        shingles = window.tolist()
        counts = Counter()
        left = 0
        min_overlap = self._matching.needed(len(template_shingles))
        if len(template_shingles.intersection(shingles)) < min_overlap:
            return
        hits = [
            hit for hit in enumerate(shingles, start) if hit[1] in template_shingles
        ]
        for position, shingle in hits:
            counts[shingle] += 1
            while position - hits[left][0] >= max_span or counts[hits[left][1]] > 1:
                evicted, left = hits[left][1], left + 1
                counts[evicted] -= 1
                if not counts[evicted]:
                    del counts[evicted]
            if (
                len(counts) >= min_overlap
                and self._required[template_id] <= counts.keys()
            ):
                span = hits[left][0], position + self._matching.shingle_words
                evidence = 2 * len(counts) - len(template_shingles)
                yield Match(
                    evidence, len(counts) / len(template_shingles), template_id, *span
                )

    def _standing(self, matches: set[Match]) -> list[Match]:
        """Resolve overlaps in favor of the highest ``evidence`` and sort the result by position.

        A full license text therefore suppresses the other licenses it mentions. However, a partial
        match whose heading names a different license is attributed to that license. Matches that
        reserve all rights are kept only if no license is granted.
        """
        selected, covered_positions = [], set()
        for match in sorted(matches, key=lambda m: (-m.evidence, m.stop - m.first, m)):
            if covered_positions.isdisjoint(range(match.first, match.stop)):
                headings = (
                    self._headings(match, matches) if match.containment < 1 else []
                )
                name_match = max(headings, default=match)
                covered_positions.update(range(name_match.first, match.stop))
                selected.append(
                    match._replace(template=name_match.template, first=name_match.first)
                )
        grants = [
            match
            for match in selected
            if self._templates[match.template].terms != RESERVED
        ]
        return sorted(grants or selected, key=lambda match: match.first)

    def _headings(self, body: Match, matches: set[Match]) -> list[Match]:
        """Return the license name statements that start before ``body`` and overlap it."""
        leading = (match for match in matches if match.first < body.first < match.stop)
        return [
            match
            for match in leading
            if self._required[match.template] == self._sets[match.template]
        ]


def scan(
    docs_df: DataFrame,
    templates: Sequence[Template] | None = None,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Add columns for each text's ``licenses``, their strictest ``terms``, and the ``matches``.

    Match offsets are in alphanumeric tokens. Overlaps are resolved by highest score (matched minus
    missing shingles), then shortest span, then template order. "All rights reserved" is reported
    only if the text grants no license.

    Null, empty and unmatched texts get empty lists and null terms. Each result depends only on the
    row's text, and empty input gives empty output. Existing columns with the same names are
    overwritten. Texts are never truncated, and each needs about 30 times its size in task memory.
    """
    scanner = LicenseScanner(
        build_standard_templates() if templates is None else templates, config
    )
    scanner_bc = docs_df.sparkSession.sparkContext.broadcast(scanner)
    return tasks.annotate(
        docs_df, lambda texts: scanner_bc.value.scan(texts), RESULT_SCHEMA
    )
