"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Similar sets share a prefix shingle, and all sets with that shingle are assigned the same
   *leader*. Sets sharing a leader form a *neighbourhood*, which is split into task-sized *tiles*.
3. Each tile's count vectors are indexed in an R-tree, whose overlap bound prunes most pairs. Texts
   are fetched only for documents in a candidate pair, and only candidate pairs are verified.

When computing components, pairs that are already connected are skipped. A large neighbourhood is
first linked within its tiles, then only members outside its largest component are compared with all
others. The cost of a near-duplicate cluster is thus roughly linear rather than quadratic, and no
link is missed. If many members remain unlinked, as with templated documents, ``covering`` splits
the tiles further.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import covering, documents, tasks, tiles
from tallyhouse.llm.count_tree import CountTree, meets_threshold
from tallyhouse.llm.shingles import SimilarityConfig, summarize
from tallyhouse.llm.words import mix64
from tallyhouse.operators.graphs import connected_components, merge_components
from tallyhouse.operators.joins import lookup_join, may_match, prefilter_by_keys
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize

# Approximate number of shingles and counts per chunk; a tile holds one or two chunks. Chunks shrink,
# down to the minimum, if a tile would otherwise exceed the average partition size.
CHUNK_WEIGHT = 1 << 19
MIN_CHUNK_WEIGHT = 1 << 13
# First-pass tiles of a large neighbourhood only need to find its largest component.
FIRST_TILE_MEMBERS = 64
# Weight of one count vector, in shingles, when sizing chunks that contain no texts.
VECTOR_WEIGHT = 32
CANDIDATE_SCHEMA = ", ".join(f"{name} bigint" for name in tiles.MEMBER_COLUMNS)
LINK_SCHEMA = "high bigint, low bigint"


def components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row; component_id is the smallest connected id.

    Words are compared after ASCII lowercasing, and the threshold is inclusive. A text shorter than
    the shingle size forms a single shingle. A text that is null or has no words is never linked.

    Rows sharing an id form one node with all their links. Rows with a null id are not matched and
    get a null component. Other columns are ignored regardless of name, and empty input gives empty
    output. Each text is loaded in full, and needs roughly thirty times its size in task memory.
    """
    with tasks.working_tables(docs.sparkSession, "jaccard") as scratch:
        similarity_join = _SimilarityJoin(docs, similarity, chunk_weight, scratch)
        doc_components = similarity_join.components().withColumnRenamed(
            "node", "doc_id"
        )
        joined = lookup_join(
            similarity_join.summaries.select("doc_id", "size"),
            doc_components,
            "doc_id",
            "left",
        )
        columns = (
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )
        return materialize(joined.selectExpr(*columns), "groups")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return (low_id, high_id, jaccard) for each link between representatives of distinct sets.

    Other documents with the same set are paired only with their representative, at 1.0. Edge cases
    are handled as in ``components``, which is preferable when there are very many near-duplicates.
    """
    with tasks.working_tables(docs.sparkSession, "jaccard") as scratch:
        pairs = _SimilarityJoin(docs, similarity, chunk_weight, scratch).pairs()
        id_cols = F.col("low").alias("low_id"), F.col("high").alias("high_id")
        return materialize(
            pairs.groupBy(*id_cols).agg(F.max("jaccard").alias("jaccard")), "pairs"
        )


def deduplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each of the ``components``, unchanged.

    If several rows share that id, the one with the smallest hash is kept. Rows with a null id belong
    to no component and are all kept. Only potential duplicates are shuffled.
    """
    is_duplicate = F.bool_or(F.col("doc_id") > F.col("component_id")).alias("is_later")
    id_stats = (
        components(docs, similarity)
        .groupBy("doc_id")
        .agg(is_duplicate, F.count("doc_id").alias("n"))
    )
    duplicate_ids = materialize(id_stats.where("is_later OR n > 1"), "doubtful-ids")
    keyed = docs.select(documents.doc_id(), F.struct("*").alias("row"))
    is_candidate = F.isnotnull("doc_id") & may_match(keyed, duplicate_ids, ["doc_id"])
    representatives = keyed.where(is_candidate).join(
        duplicate_ids.where("is_later"), "doc_id", "left_anti"
    )
    deduplicated = top_per_group(
        representatives,
        ["doc_id"],
        [F.xxhash64(F.col("row").cast("string"))],
        1,
        "place",
    )
    return deduplicated.drop("place").union(keyed.where(~is_candidate)).select("row.*")


class _SimilarityJoin:
    """The materialized intermediate tables of a similarity join and the passes that read them."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        chunk_weight: int,
        scratch: Scratch,
    ):
        self._similarity = similarity
        self._scratch = scratch
        self._texts = docs.select(documents.doc_id(), documents.text())
        self.summaries = scratch.keep(summarize(self._texts, similarity))

        eligible = self.summaries.where("size > 0 AND doc_id IS NOT NULL")
        representative = F.min_by(
            F.struct(*eligible.drop("digest").columns), "doc_id"
        ).alias("first")
        distinct_sets = eligible.groupBy("digest").agg(
            representative, F.count("*").alias("copies")
        )
        self._sets = scratch.keep(distinct_sets.select("digest", "copies", "first.*"))
        duplicate_sets = self._sets.where("copies > 1").selectExpr(
            "digest", "copies", "doc_id AS low"
        )
        doc_digests = eligible.selectExpr("digest", "doc_id AS high")
        duplicate_pairs = lookup_join(
            doc_digests, duplicate_sets, "digest", frequency="copies"
        )
        self._copies = duplicate_pairs.where("high > low").select("high", "low")

        self._members = scratch.keep(self._neighbourhoods())
        self._chunk_weight = chunk_weight

    def components(self) -> DataFrame:
        """Return (node, component) for all documents except the smallest id in each component."""
        members, scratch = self._members, self._scratch
        total_weight = members.agg(F.sum("weight")).first()[0] or 0
        balanced_weight = total_weight // (2 * get_shuffle_partitions(scratch.spark))
        chunk_weight = min(self._chunk_weight, max(balanced_weight, MIN_CHUNK_WEIGHT))
        agg_exprs = F.sum("weight").alias("total"), F.count("*").alias("members")
        oversized = scratch.keep(
            members.groupBy("leader").agg(*agg_exprs).where(f"total > {chunk_weight}")
        )
        sized_members = lookup_join(
            members, oversized, "leader", "left", frequency="members"
        )
        num_chunks = F.expr(
            f"ceil(greatest(total / {chunk_weight}, members / {FIRST_TILE_MEMBERS}, 1))"
        )
        candidates = self._screened(
            _assign_chunk_tiles(sized_members.withColumn("chunks", num_chunks))
        )
        assignments = candidates.selectExpr(
            "bucket AS tile", "0L AS chunk", "member", "label"
        )
        links = self._verify(
            assignments, candidates, _spanning_links, LINK_SCHEMA
        ).union(self._copies)
        initial_components = connected_components(links, scratch)
        if oversized.isEmpty():
            return initial_components

        labels = initial_components.withColumnRenamed("node", "doc_id")
        second_pass_members = (
            sized_members.dropna(subset="total")
            .join(labels, "doc_id", "left")
            .selectExpr(
                "leader AS bucket",
                "doc_id AS member",
                "coalesce(component, doc_id) AS label",
                f"{VECTOR_WEIGHT}L AS weight",
                "min(leader) OVER (PARTITION BY doc_id) AS anchor",
            )
        )
        second_pass_members = scratch.keep(second_pass_members)
        candidates = self._screened(
            tiles.assign_pooled_tiles(second_pass_members, self._chunk_weight, scratch)
        )
        if candidates.isEmpty():
            return initial_components
        assignments = tiles.assign_tiles(candidates, self._chunk_weight, scratch)
        new_links = self._verify(assignments, candidates, _spanning_links, LINK_SCHEMA)
        return merge_components(initial_components, new_links, scratch)

    def pairs(self) -> DataFrame:
        """Return (high, low, jaccard) for all links, possibly with duplicates."""
        members = self._members.select("leader", "doc_id", "doc_id", "weight", "leader")
        assignments = tiles.assign_tiles(
            members.toDF(*tiles.MEMBER_COLUMNS), self._chunk_weight, self._scratch
        )
        candidates = self._screened(assignments)
        assignments = candidates.selectExpr(
            "bucket AS tile", "0L AS chunk", "member", "label"
        )
        links = self._verify(
            assignments, candidates, _all_links, f"{LINK_SCHEMA}, jaccard double"
        )
        return links.union(self._copies.withColumn("jaccard", F.lit(1.0)))

    def _neighbourhoods(self) -> DataFrame:
        """Return (leader, doc_id, weight, leads) such that any two similar sets share a leader.

        A shingle's leader is the document containing it that has the fewest rare shingles. This is
        the original in a near-duplicate cluster, so even a long prefix yields few leaders.
        """
        rank = F.col("rarity") * 2**55 + F.pmod(F.xxhash64("doc_id"), 2**55)
        postings = self._sets.select(
            "doc_id",
            "lead",
            (F.col("size") + self._similarity.groups).alias("weight"),
            rank.alias("rank"),
            F.posexplode("prefix").alias("place", "shingle"),
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("rank").alias("leader"),
            F.count("*").alias("holders"),
            F.bool_or(F.col("place") < F.col("lead")).alias("is_leading"),
        )
        shared_shingles = self._scratch.keep(
            shingle_stats.where("holders > 1 AND is_leading")
        )
        prefiltered = prefilter_by_keys(
            postings.select("shingle", "doc_id", "weight", "rank"),
            shared_shingles,
            ["shingle"],
        )
        with_leaders = lookup_join(
            prefiltered, shared_shingles, "shingle", frequency="holders"
        )
        members = with_leaders.selectExpr(
            "leader", "doc_id", "weight", "rank = leader AS leads"
        )
        return members.distinct()

    def _screened(self, assignments: DataFrame) -> DataFrame:
        """Materialize the tile members in candidate pairs, bucketed by connected component."""
        vectors = prefilter_by_keys(
            self._sets.select("doc_id", "counts"), self._members, ["doc_id"]
        )
        tiled_vectors = assignments.join(
            vectors.withColumnRenamed("doc_id", "member"), "member"
        )
        filter_fn = partial(_filter_candidates, self._similarity)
        return self._scratch.keep(
            tiles.map_tile_batches(tiled_vectors, filter_fn, CANDIDATE_SCHEMA)
        )

    def _verify(
        self,
        assignments: DataFrame,
        candidates: DataFrame,
        report: Callable,
        schema: str,
    ) -> DataFrame:
        """Verify pairs of materialized candidates per tile and return the links ``report`` emits."""
        texts = prefilter_by_keys(
            self._texts.withColumnRenamed("doc_id", "member"), candidates, ["member"]
        )
        verify_fn = partial(_verify_candidates, self._similarity, report)
        return tiles.map_tile_batches(
            assignments.join(texts, "member"), verify_fn, schema
        )


def _assign_chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per chunk, replicating the leader to all and some members to a second one."""
    member_hash = F.xxhash64("doc_id", "leader")
    primary = F.pmod(member_hash, "chunks")
    secondary = F.pmod(F.xxhash64(member_hash), "chunks")
    chunk_ids = (
        F.when(F.col("leads"), F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1))
        .when(
            (F.shiftrightunsigned(member_hash, 60) == 0) & (primary != secondary),
            F.array(primary, secondary),
        )
        .otherwise(F.array(primary))
    )
    assignments = members.withColumn("chunk", F.explode(chunk_ids))
    tile_expr = "xxhash64(leader, chunk) AS tile"
    return assignments.selectExpr(
        tile_expr, "chunk", "doc_id AS member", "doc_id AS label"
    )


def _filter_candidates(similarity: SimilarityConfig, rows: pa.Table) -> tasks.Columns:
    """Split tiles into clusters connected by candidate pairs, dropping members with no such pair."""
    tile = rows["tile"].to_numpy()
    labels = rows["label"].to_numpy()
    tile_labels = mix64(mix64(labels.view(np.uint64)) + tile.view(np.uint64)).view(
        np.int64
    )
    points = similarity.points(rows["counts"])
    clusters = covering.connect(
        tile, points, similarity.ratio, tile_labels, lambda left, right: True
    )
    is_candidate = np.isin(clusters, clusters[clusters != tile_labels])
    weights = points.sum(axis=1, dtype=np.int64) + similarity.groups
    columns = clusters, rows["member"].to_numpy(), labels, weights, clusters
    return {
        name: values[is_candidate]
        for name, values in zip(tiles.MEMBER_COLUMNS, columns, strict=True)
    }


def _verify_candidates(
    similarity: SimilarityConfig, report: Callable, rows: pa.Table
) -> tasks.Columns:
    batches = tasks.split_batches(rows.to_batches())
    shingle_sets = [
        shingles for batch in batches for shingles in similarity.sets(batch["text"])
    ]
    points = np.stack([similarity.count_vector(shingles) for shingles in shingle_sets])
    ratio = similarity.ratio

    def compute_jaccard(left: int, right: int) -> float:
        """Return the Jaccard similarity of two sets, or 0 if it is below the threshold."""
        merged = np.sort(
            np.concatenate([shingle_sets[left], shingle_sets[right]]), kind="stable"
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            overlap / (len(merged) - overlap)
            if meets_threshold(overlap, len(merged), ratio)
            else 0.0
        )

    return report(
        rows["tile"].to_numpy(),
        points,
        ratio,
        rows["label"].to_numpy(),
        compute_jaccard,
    )


def _spanning_links(
    tile: np.ndarray,
    points: np.ndarray,
    ratio: Fraction,
    labels: np.ndarray,
    jaccard: Callable,
) -> tasks.Columns:
    min_labels = covering.connect(tile, points, ratio, labels, jaccard)
    return {
        "high": labels[min_labels != labels],
        "low": min_labels[min_labels != labels],
    }


def _all_links(
    tile: np.ndarray,
    points: np.ndarray,
    ratio: Fraction,
    labels: np.ndarray,
    jaccard: Callable,
) -> tasks.Columns:
    candidate_pairs = {
        tuple(sorted(indices[list(pair)]))
        for indices, buckets in covering.generate_rounds(tile, points, ratio, labels)
        for pair in CountTree(buckets, points[indices], ratio).survivors(
            labels[indices]
        )
    }
    scored_pairs = ((labels[list(pair)], jaccard(*pair)) for pair in candidate_pairs)
    links = [
        (doc_ids.max(), doc_ids.min(), score)
        for doc_ids, score in scored_pairs
        if score
    ]
    return {
        name: [link[i] for link in links]
        for i, name in enumerate(("high", "low", "jaccard"))
    }
