"""Corpus-wide exact substring deduplication using suffix automata.

1. Each sliding window of words gets an *anchor* (a minimizer): the minimum hash of its n-grams.
   Identical windows have the same anchor, and adjacent windows usually do too, so each text splits
   into a small number of *segments*.
2. Segments whose anchor occurs more than once form the *reference*, which is sharded by anchor.
   All occurrences of a window land in the same shard.
3. A suffix automaton is built per shard. Text is streamed through it to compute matching
   statistics, and maximal spans covered by duplicate substrings of at least one window are removed.

If the reference fits under the broadcast threshold, its automata are broadcast and whole documents
are matched without a shuffle. For a larger reference that would cost O(shards * documents), so each
segment is instead routed to the only automaton that can match it. Both strategies find the same spans.
"""

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.llm.documents import ROW_KEY
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.words import WordArray, is_space
from tallyhouse.operators.joins import join_null_safe, lookup_join, prefilter_by_keys
from tallyhouse.sources.scratch import Scratch, materialize

POSITION_SCHEMA = "doc_id bigint, fingerprint bigint, first int"
SEGMENT_SCHEMA = f"{POSITION_SCHEMA}, windows int, anchor bigint, sightings int"
PASSAGE_SCHEMA = f"{POSITION_SCHEMA}, anchor bigint, digest bigint, passage binary, reference_words int"
RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<first:int,stop:int>>"

# Automaton memory per word, excluding the word's text. Longer words count as multiple words.
WORD_BYTES = 400
MAX_SEGMENT_WINDOWS = 64
MAX_CACHED_PASSAGES = 1 << 18


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound memory usage without affecting the result.

    An anchor with more than ``max_anchor_stretches`` segments is a hot key that would overload its
    shard, so each of its windows is sharded by its own hash instead.
    """

    shard_words: int = 1 << 15
    max_anchor_stretches: int = 2048
    max_broadcast_words: int = 1 << 19
    broadcast_shards: int = 4


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Words are compared byte for byte, ignoring the whitespace between them.
    Adds ``n_words``, ``n_removed`` and the removed ``spans`` as word offsets. The remaining text is
    preserved verbatim, and null texts and texts without duplicates are unchanged.

    Each row is treated as a document, even with a null or duplicate id, so duplicate rows match
    each other. Empty input gives empty output. The added columns overwrite existing columns of the
    same name. Each text is loaded whole regardless of length, and needs roughly 30x its size in
    task memory.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    passthrough_cols = documents.columns_except(docs, "n_words", "n_removed", "spans")
    docs = docs.select(*passthrough_cols)
    texts = docs.select(*documents.row_key(), documents.text())
    with tasks.working_tables(spark, "repeats") as scratch:
        passages = _find_candidate_passages(texts, window, sharding, scratch)
        reference = passages.where(F.isnotnull("passage")).select(
            "anchor", "digest", "passage"
        )
        total_words = passages.agg(F.sum("reference_words")).first()[0] or 0
        if total_words <= sharding.max_broadcast_words:
            automata = _broadcast_automata(reference, sharding.broadcast_shards)
            match_batch = partial(_match_documents, automata, window)
            rows = docs.select(F.struct("*").alias("row"), "text")
            marked_docs = tasks.annotate(rows, match_batch, "bounds array<int>")
        else:
            num_shards = -(-total_words // sharding.shard_words)
            bounds = _match_passages(passages, reference, num_shards, window, scratch)
            marked_docs = documents.join_results(
                docs, materialize(bounds, "repeated-spans")
            )
    return _remove_marked_spans(marked_docs)


def _find_candidate_passages(
    texts: DataFrame, window: int, sharding: ShardingConfig, scratch: Scratch
) -> DataFrame:
    """Return passages that may contain duplicates. Each task emits a passage's text only twice."""
    segments = scratch.keep(
        tasks.map_texts(texts, partial(_find_anchor_segments, window), SEGMENT_SCHEMA)
    )
    agg_exprs = F.sum("sightings").alias("seen"), F.count("*").alias("n")
    repeated_anchors = scratch.keep(
        segments.groupBy("anchor").agg(*agg_exprs).where("seen > 1").drop("seen")
    )
    is_hot_anchor = (F.col("n") > sharding.max_anchor_stretches).cast("bigint")
    segment_specs = F.flatten(
        F.collect_set(F.array("first", "windows", "anchor", is_hot_anchor))
    )
    candidates = lookup_join(
        prefilter_by_keys(segments, repeated_anchors, ["anchor"]),
        repeated_anchors,
        "anchor",
        frequency="n",
    )
    segments_by_doc = scratch.keep(
        candidates.groupBy(ROW_KEY).agg(segment_specs.alias("wanted"))
    )
    candidate_docs = join_null_safe(
        prefilter_by_keys(texts, segments_by_doc, ROW_KEY), segments_by_doc, ROW_KEY
    )
    return scratch.keep(
        tasks.map_partitions(
            candidate_docs, partial(_materialize_passages, window), PASSAGE_SCHEMA
        )
    )


def _find_anchor_segments(window: int, batch: pa.RecordBatch) -> tasks.Columns:
    """Group consecutive windows into segments by anchor, counting the anchor's occurrences in each."""
    words = WordArray(batch["text"])
    ngram_size = -(-window // 3)
    hashes = words.gram_hashes(ngram_size)
    # Pack the position into the low bits so that the minimum also gives the argmin.
    packed_hashes = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
    window_starts = np.flatnonzero(words.remaining >= window)
    anchor_positions = _sliding_minima(packed_hashes, window - ngram_size + 1)[
        window_starts
    ].astype(np.uint32)
    anchors, row_indices = hashes[anchor_positions], words.owners[window_starts]

    is_segment_start = tasks.mark_group_starts(anchors) | tasks.mark_group_starts(
        row_indices
    )
    window_indices = np.arange(len(window_starts))
    is_segment_start |= (
        window_indices - np.maximum.accumulate(window_indices * is_segment_start)
    ) % MAX_SEGMENT_WINDOWS == 0
    segment_starts = np.flatnonzero(is_segment_start)
    row_indices = row_indices[segment_starts]
    return {
        **{name: batch[name].take(row_indices) for name in ROW_KEY},
        "first": window_starts[segment_starts] - words.bounds[row_indices],
        "windows": np.diff(segment_starts, append=len(window_starts)),
        "anchor": anchors[segment_starts].view(np.int64),
        "sightings": np.add.reduceat(
            is_segment_start | tasks.mark_group_starts(anchor_positions),
            segment_starts,
            dtype=np.int32,
        ),
    }


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _materialize_passages(
    window: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    seen_counts: dict[tuple[int, int], int] = {}
    for batch in tasks.split_batches(batches):
        if len(seen_counts) > MAX_CACHED_PASSAGES:
            seen_counts.clear()
        rows = []
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            segments = (
                batch["wanted"][row_index].values.to_numpy().reshape(-1, 4).tolist()
            )
            for start, num_words, anchor, passage in _extract_passages(
                text.split(), segments, window
            ):
                digest = _signed_hash(passage, anchor)
                count = seen_counts[anchor, digest] = (
                    seen_counts.get((anchor, digest), 0) + 1
                )
                payload = (
                    (passage, num_words + len(passage) // WORD_BYTES)
                    if count <= 2
                    else (None, 0)
                )
                rows.append((row_index, start, anchor, digest, *payload))
        row_indices, *columns = zip(*rows)
        yield {
            **{name: batch[name].take(pa.array(row_indices)) for name in ROW_KEY},
            **dict(
                zip(
                    ("first", "anchor", "digest", "passage", "reference_words"), columns
                )
            ),
        }


def _extract_passages(
    words: list[bytes], segments: list[list[int]], window: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (start, num_words, anchor, passage) per segment, or per window for hot anchors."""
    for segment_start, num_windows, anchor, is_hot_anchor in segments:
        if is_hot_anchor:
            for start in range(segment_start, segment_start + num_windows):
                passage = b" ".join(words[start : start + window])
                yield start, window, _signed_hash(passage, 0), passage
        else:
            num_words = num_windows + window - 1
            yield segment_start, num_words, anchor, b" ".join(
                words[segment_start : segment_start + num_words]
            )


def _signed_hash(passage: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(passage, seed) - (1 << 63)


def _assign_shards(reference: DataFrame, num_shards: int) -> DataFrame:
    return reference.withColumn("shard", F.pmod("anchor", F.lit(num_shards)))


def _count_shard_passages(batches: tasks.Batches) -> Counter[tuple[int, int, bytes]]:
    """Count the occurrences of each (anchor, digest, passage) in a shard."""
    passage_counts: Counter[tuple[int, int, bytes]] = Counter()
    for batch in batches:
        columns = [batch[name] for name in ("anchor", "digest", "passage")]
        passage_counts.update(
            zip(*[column.to_numpy(zero_copy_only=False).tolist() for column in columns])
        )
    return passage_counts


def _broadcast_automata(reference: DataFrame, num_shards: int) -> Broadcast:
    def build_automaton(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        passage_counts = _count_shard_passages(batches).items()
        automaton = SuffixAutomaton(
            (passage.split(), count) for (*_, passage), count in passage_counts
        )
        yield {"automaton": [pickle.dumps(automaton)]}

    serialized_automata = tasks.map_groups(
        _assign_shards(reference, num_shards),
        "shard",
        build_automaton,
        "automaton binary",
    )
    automata = [pickle.loads(row.automaton) for row in serialized_automata.collect()]
    return reference.sparkSession.sparkContext.broadcast(automata)


def _match_documents(
    automata: Broadcast, window: int, texts: pa.Array
) -> tasks.Columns:
    def find_span_bounds(words: list[bytes]) -> list[int]:
        return [
            bound
            for automaton in automata.value
            for bound in automaton.repeated_spans(words, window)
        ]

    return {
        "bounds": [
            find_span_bounds(text.split())
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    }


def _match_passages(
    passages: DataFrame,
    reference: DataFrame,
    num_shards: int,
    window: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the bounds of each document's duplicate spans, matching each distinct passage once."""

    def match_shard(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        passage_counts = _count_shard_passages(batches)
        anchors, digests, passage_texts = zip(*passage_counts)
        passage_words = [passage.split() for passage in passage_texts]
        automaton = SuffixAutomaton(zip(passage_words, passage_counts.values()))
        spans = [automaton.repeated_spans(words, window) for words in passage_words]
        yield {"anchor": anchors, "digest": digests, "inside": spans}

    schema = "anchor bigint, digest bigint, inside array<int>"
    matches = tasks.map_groups(
        _assign_shards(reference, num_shards), "shard", match_shard, schema
    )
    matches = scratch.keep(matches.where(F.size("inside") > 0))
    occurrences = passages.select(*ROW_KEY, "first", "anchor", "digest")
    bounds = F.transform("inside", lambda bound: bound + F.col("first"))
    return (
        lookup_join(occurrences, matches, ["anchor", "digest"])
        .groupBy(ROW_KEY)
        .agg(F.flatten(F.collect_set(bounds)).alias("bounds"))
    )


def _remove_marked_spans(marked_docs: DataFrame) -> DataFrame:
    """Remove the spans listed in ``bounds`` from each document and unpack the ``row`` struct."""
    texts = marked_docs.select("row", "bounds", F.col("row.text").alias("text"))
    deduplicated = tasks.annotate(texts, _remove_spans_batch, RESULT_SCHEMA, "bounds")
    text = F.coalesce("text", F.col("row.text"))
    results = deduplicated.withColumn("row", F.col("row").withField("text", text))
    return results.select("row.*", "n_words", "n_removed", "spans")


def _remove_spans_batch(texts: pa.Array, bounds: pa.Array) -> tasks.Columns:
    """Remove spans and return the ``RESULT_SCHEMA`` columns. ``text`` is null if unchanged."""
    spans = [
        _merge_spans(doc_bounds.values.to_numpy()) if doc_bounds.is_valid else []
        for doc_bounds in bounds
    ]
    return {
        "text": [
            _remove_spans_from_text(text, doc_spans) if doc_spans else None
            for text, doc_spans in zip(texts, spans)
        ],
        "n_words": WordArray(texts).counts,
        "n_removed": [
            sum(stop - start for start, stop in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
    }


def _merge_spans(bounds: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into maximal (start, stop) intervals."""
    starts = np.sort(bounds[::2])
    stops = np.sort(bounds[1::2])
    merge_indices = np.flatnonzero(starts[1:] <= stops[:-1])
    return list(
        zip(
            np.delete(starts, merge_indices + 1).tolist(),
            np.delete(stops, merge_indices).tolist(),
        )
    )


def _remove_spans_from_text(text: pa.Scalar, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span's words and their trailing whitespace from the text."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    word_offsets = np.append(
        np.flatnonzero(np.diff(is_space(data), prepend=True))[::2], len(data)
    )
    remaining_text = b"".join(np.split(data, word_offsets[np.ravel(spans)])[::2])
    return (
        remaining_text.rstrip()
        if spans[-1][1] == len(word_offsets) - 1
        else remaining_text
    )
