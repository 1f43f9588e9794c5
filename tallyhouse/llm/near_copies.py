"""Near-duplicate detection using b-bit MinHash LSH, with exact verification of every match.

Documents with identical shingle sets are deduplicated to one representative. Representatives that
share an LSH band form a bucket. Within a bucket, similarity is estimated from packed signatures,
text is fetched only for candidate pairs, and an edge is added only after an exact comparison.

Buckets are never exploded into all pairs or truncated. The first pass compares each document with
one *leader*, the member that leads most of its buckets, which connects nearly every duplicate
cluster. The second pass compares only the members outside a bucket's largest component with the
rest of that bucket, in tiles of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks, tiles
from tallyhouse.llm.count_tree import meets_threshold
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.overlaps import SetTable
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.operators.graphs import connected_components, merge_components
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.sources.scratch import Scratch, materialize

SIGNATURE_SCHEMA = (
    "doc_id bigint, member bigint, size bigint, digest binary, signature binary, "
    "bands array<bigint>"
)
# Approximate maximum number of shingles per tile chunk. Each document adds a fixed overhead.
CHUNK_WEIGHT = 1 << 19
DOCUMENT_WEIGHT = 64
ESTIMATES_PER_BATCH = 1 << 15

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    minhash: MinHash = MinHash(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for each row.

    ``component_id`` is the minimum id in the connected component. There are no false positives, and
    a match is missed with probability at most ``minhash.miss_probability``. Words are compared with
    ASCII letters lowercased, and the threshold is inclusive. A text shorter than one shingle counts
    as a single shingle. A text that is null or has no words matches nothing and is kept.

    Rows with the same id form one node with all their edges. A row with a null id is excluded from
    matching, gets a null component and is kept. Other columns are ignored regardless of name, and
    empty input gives empty output. Each text is loaded in full, however long, and uses about 30
    times its size in task memory.
    """
    comparer = _Comparer(similarity, minhash)
    texts = docs.select(documents.doc_id(), documents.text())
    texts = texts.withColumn("member", F.xxhash64("doc_id", "text"))
    with tasks.working_tables(docs.sparkSession, "near-copies") as scratch:
        signatures = scratch.keep(
            tasks.map_texts(texts, comparer.sign, SIGNATURE_SCHEMA)
        )
        labels = _DuplicateSearch(
            texts, signatures, comparer, chunk_weight, scratch
        ).components()
        sizes = signatures.selectExpr("doc_id AS node", "size")
        result = lookup_join(sizes, labels, "node", "left").selectExpr(
            "node AS doc_id",
            "size AS n_shingles",
            "coalesce(component, node) AS component_id",
            "component IS NULL AS kept",
        )
        return materialize(result, "groups")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the rows that ``components`` marks as kept, with all columns unchanged."""
    duplicate_ids = (
        components(docs, similarity, minhash)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = docs.select(documents.doc_id(), F.struct("*").alias("row"))
    return lookup_join(
        rows, materialize(duplicate_ids, "copies"), "doc_id", "left_anti"
    ).select("row.*")


class _DuplicateSearch:
    """Two-pass duplicate search over materialized intermediate tables."""

    def __init__(
        self,
        texts: DataFrame,
        doc_signatures: DataFrame,
        comparer: "_Comparer",
        chunk_weight: int,
        scratch: Scratch,
    ):
        self._comparer = comparer
        self._chunk_weight = chunk_weight
        self._scratch = scratch
        valid_docs = doc_signatures.where("size > 0 AND doc_id IS NOT NULL")
        first = F.min_by(
            F.struct(*valid_docs.drop("digest").columns), F.struct("doc_id", "member")
        )
        sets = valid_docs.groupBy("digest").agg(
            first.alias("first"), F.count("*").alias("copies")
        )
        sets = scratch.keep(sets.select("digest", "copies", "first.*"))
        duplicates = sets.where("copies > 1").selectExpr(
            "digest", "copies", "doc_id AS low"
        )
        digests = valid_docs.selectExpr("digest", "doc_id AS high")
        self._copies = lookup_join(
            digests, duplicates, "digest", frequency="copies"
        ).select("high", "low")

        self._members = scratch.keep(self._shared_buckets(sets))
        self._followers = scratch.keep(self._choose_leaders())
        candidate_texts = prefilter_by_keys(
            texts.drop("doc_id"), self._followers, ["member"]
        )
        signatures = sets.select("member", "signature").join(
            self._followers, "member", "left_semi"
        )
        self._contents = scratch.keep(
            candidate_texts.dropDuplicates(["member"]).join(signatures, "member")
        )

    def components(self) -> DataFrame:
        """Return (node, component) for every document except each component's minimum id."""
        scratch = self._scratch
        first_pass = connected_components(
            self._confirmed(self._stars()).union(self._copies), scratch
        )
        labels = lookup_join(
            self._followers,
            first_pass.withColumnRenamed("node", "label"),
            "label",
            "left",
        )
        labels = labels.selectExpr(
            "member", "coalesce(component, label) AS label", "anchor"
        )
        members = (
            self._members.drop("label")
            .join(labels, "member")
            .select(tiles.MEMBER_COLUMNS)
        )
        assignments = tiles.assign_pooled_tiles(
            scratch.keep(members), self._chunk_weight, scratch
        )
        return merge_components(
            first_pass, self._confirmed(self._screened(assignments)), scratch
        )

    def _shared_buckets(self, sets: DataFrame) -> DataFrame:
        """Return the members of LSH buckets with multiple sets. The minimum id is the leader."""
        weight = (F.col("size") + DOCUMENT_WEIGHT).alias("weight")
        bucket = F.explode("bands").alias("bucket")
        label = F.col("doc_id").alias("label")
        postings = sets.select(bucket, "member", label, weight)
        buckets = postings.groupBy("bucket").agg(
            F.min_by("member", "label").alias("leader"),
            F.min("label").alias("leader_id"),
            F.count("*").alias("holders"),
        )
        shared = self._scratch.keep(buckets.where("holders > 1"))
        return lookup_join(
            prefilter_by_keys(postings, shared, ["bucket"]),
            shared,
            "bucket",
            frequency="holders",
        )

    def _choose_leaders(self) -> DataFrame:
        """Assign each member its most frequent bucket leader, preferring one other than itself.

        ``anchor`` is the minimum leader id across the member's buckets.
        """
        member_cols = ["member", "label", "weight"]
        leader_counts = self._members.repartition("member").groupBy(
            *member_cols, "leader", "leader_id"
        )
        leader_counts = leader_counts.agg(
            F.count("*").alias("bands"), F.max("holders").alias("holders")
        )
        priority = F.expr("struct(member <> leader, bands, ~leader_id, leader)")
        best_leader = F.max_by(
            F.struct("leader", "leader_id", "holders"), priority
        ).alias("choice")
        assigned = leader_counts.groupBy(member_cols).agg(
            best_leader, F.min("leader_id").alias("anchor")
        )
        return assigned.select(*member_cols, "anchor", "choice.*")

    def _stars(self) -> DataFrame:
        """Build small tiles that each contain a leader and a subset of its followers."""
        num_salts = F.ceil(
            F.expr("holders * weight") * (tiles.FINEST_SPLIT / self._chunk_weight)
        )
        tile = F.xxhash64("leader", F.pmod("member", num_salts))
        followers = self._followers.where("member <> leader").withColumn("tile", tile)
        leaders = followers.selectExpr("tile", "0L", "leader", "leader_id").distinct()
        return followers.selectExpr("tile", "1L AS chunk", "member", "label").union(
            leaders
        )

    def _screened(self, assignments: DataFrame) -> DataFrame:
        """Filter tile assignments by estimated similarity before fetching their text."""
        with_signatures = assignments.join(
            self._contents.drop("text").hint("merge"), "member"
        )
        schema = ", ".join(f"{name} bigint" for name in tiles.ASSIGNMENT_COLUMNS)
        return tiles.map_tile_batches(with_signatures, self._comparer.screen, schema)

    def _confirmed(self, assignments: DataFrame) -> DataFrame:
        """Return (high, low) edges between labels connected by verified pairs in these tiles."""
        with_text = assignments.join(self._contents.hint("merge"), "member")
        return tiles.map_tile_batches(
            with_text, self._comparer.confirm, "high bigint, low bigint"
        )


class _Comparer:
    """Executor-side logic for computing signatures and comparing documents within tiles."""

    def __init__(self, similarity: SimilarityConfig, minhash: MinHash):
        self._similarity = similarity
        self._minhash = minhash
        self._band_rows = minhash.band_rows(similarity.threshold)
        self._least_estimate = minhash.least_estimate(similarity.threshold)

    def sign(self, batch: pa.RecordBatch) -> tasks.Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns for a batch of documents."""
        sets = self._similarity.sets(batch["text"])
        min_hashes = self._minhash.minima(sets)
        return {
            "doc_id": batch["doc_id"],
            "member": batch["member"],
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": self._minhash.pack(min_hashes),
            "bands": list(self._minhash.bands(min_hashes, self._band_rows)),
        }

    def screen(self, rows: pa.Table) -> tasks.Columns:
        """Return the rows that belong to at least one candidate pair in their tile."""
        is_candidate = np.zeros(len(rows), dtype=bool)
        for left, right in self._promising(rows, rows["label"].to_numpy()):
            is_candidate[left] = is_candidate[right] = True
        return {
            name: rows[name].to_numpy()[is_candidate]
            for name in tiles.ASSIGNMENT_COLUMNS
        }

    def confirm(self, rows: pa.Table) -> tasks.Columns:
        """Verify candidates on full sets and map each merged label to its component's minimum."""
        batches = tasks.split_batches(rows.to_batches())
        sets = SetTable(
            [
                shingles
                for batch in batches
                for shingles in self._similarity.sets(batch["text"])
            ]
        )
        labels = rows["label"].to_numpy()
        min_labels = labels.copy()
        for left, right in self._promising(rows, min_labels):
            sizes = sets.sizes[left] + sets.sizes[right]
            is_match = meets_threshold(
                sets.overlaps(left, right), sizes, self._similarity.ratio
            )
            tasks.merge_labels(min_labels, left[is_match], right[is_match])
        return {
            "high": labels[min_labels != labels],
            "low": min_labels[min_labels != labels],
        }

    def _promising(self, rows: pa.Table, labels: np.ndarray) -> Pairs:
        """Yield candidate pairs with different labels and high estimated similarity.

        The caller may merge ``labels`` in place during iteration.
        """
        words = self._minhash.words(rows["signature"].combine_chunks())
        for left_rows, right_rows in _iter_pair_blocks(
            rows["tile"].to_numpy(), rows["chunk"].to_numpy()
        ):
            if (labels[left_rows] == labels[left_rows[0]]).all():
                right_rows = right_rows[labels[right_rows] != labels[left_rows[0]]]
            estimates = self._minhash.estimate(
                words.take(left_rows, -1), words.take(right_rows, -1)
            )
            is_new = (left_rows[:, None] < right_rows) & (
                labels[left_rows, None] != labels[right_rows]
            )
            left, right = np.nonzero(is_new & (estimates >= self._least_estimate))
            yield left_rows[left], right_rows[right]


def _iter_pair_blocks(tile_ids: np.ndarray, chunk_ids: np.ndarray) -> Pairs:
    """Yield (left, right) blocks of row indices to compare within each tile.

    Each batch of the first chunk is paired with the second chunk or, in a single-chunk tile, with
    all rows from the start of that batch onward.
    """
    for first, stop in tasks.runs(tile_ids):
        split = first + int(
            chunk_ids[first:stop].searchsorted(chunk_ids[first], "right")
        )
        step = max(ESTIMATES_PER_BATCH // (stop - split or stop - first), 1)
        for start, end in pairwise([*range(first, split, step), split]):
            yield np.arange(start, end), np.arange(
                split if split < stop else start, stop
            )
