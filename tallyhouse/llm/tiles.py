"""Partition the pairwise comparisons within arbitrarily large buckets into size-bounded tiles.

A *bucket* holds *members* that may be similar, each with a ``weight`` giving its memory footprint.
Members with the same ``label`` are already in the same connected component and need no comparison.
The label with the largest total weight is the bucket's *dominant* label, and only *minority*
members, those with any other label, must be compared with all the rest. A large cluster of
near-duplicates with a few minority members therefore has roughly linear rather than quadratic cost.

A family of similar documents shares many buckets, so its pairs would be compared in each of them.
To avoid this, buckets with the same minimum ``anchor`` are *pooled*, unless that adds too many pairs.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import Columns, map_partitions, batch_by_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch

ASSIGNMENT_COLUMNS = ["tile", "chunk", "member", "label"]
MEMBER_COLUMNS = ["bucket", "member", "label", "weight", "anchor"]
# Maximum factor by which chunks may shrink below their weight limit to keep every partition busy.
FINEST_SPLIT = 64
# Maximum growth factor in pair count that pooling may cause. In exchange, each member is shuffled
# once instead of once per bucket.
POOLING_ALLOWANCE = 2


def assign_tiles(
    members: DataFrame, max_chunk_weight: int, scratch: Scratch
) -> DataFrame:
    """Assign tiles so that each minority member is compared with its whole bucket.

    ``members`` must be materialized and have ``MEMBER_COLUMNS``. Returns (tile, chunk, member, label).
    """
    return _build_tile_assignments(
        members, scratch.keep(_compute_bucket_stats(members)), max_chunk_weight
    )


def assign_pooled_tiles(
    members: DataFrame, max_chunk_weight: int, scratch: Scratch
) -> DataFrame:
    """Like ``assign_tiles``, but pool overlapping buckets. May add extra pairs within a family."""
    bucket_stats = scratch.keep(_compute_bucket_stats(members))
    members_with_stats = lookup_join(
        members, bucket_stats, "bucket", frequency="members"
    )
    pooled_members = scratch.keep(
        members_with_stats.withColumn("bucket", F.col("family"))
        .select(MEMBER_COLUMNS)
        .distinct()
    )
    agg_exprs = F.sum("pairs").alias("pairs_apart"), F.count("*").alias("buckets")
    pool_stats = _compute_bucket_stats(pooled_members).join(
        bucket_stats.groupBy("family").agg(*agg_exprs), "family"
    )
    pool_stats = scratch.keep(
        pool_stats.where(F.col("pairs") <= POOLING_ALLOWANCE * F.col("pairs_apart"))
    )
    unpooled_stats = lookup_join(
        bucket_stats, pool_stats, "family", "left_anti", frequency="buckets"
    )
    combined_stats = scratch.keep(
        unpooled_stats.union(pool_stats.select(unpooled_stats.columns))
    )
    return _build_tile_assignments(
        members.select(MEMBER_COLUMNS).union(pooled_members),
        combined_stats,
        max_chunk_weight,
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Compute statistics for each bucket that has minority members.

    ``settled`` and ``strays`` are the total weights of the dominant and minority members.
    """
    label_size = F.col("size").cast("double")
    min_anchor = F.min("anchor")
    label_stats = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("size"),
        min_anchor.alias("anchor"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.max_by("label", "weight").alias("heaviest"),
        F.max("weight").alias("settled"),
        (F.sum("weight") - F.max("weight")).alias("strays"),
        F.sum("size").alias("members"),
        ((F.sum(label_size) ** 2 - F.sum(label_size**2)) / 2).alias("pairs"),
        F.xxhash64(min_anchor).alias("family"),
    )
    return bucket_stats.where("strays > 0")


def _build_tile_assignments(
    members: DataFrame, bucket_stats: DataFrame, max_chunk_weight: int
) -> DataFrame:
    """Hash each bucket's members into chunks and pair the chunks into tiles.

    Dominant members fill the first chunks and minority members the rest. A tile is a minority chunk
    on its own or paired with an earlier chunk. Subject to ``max_chunk_weight``, chunks are sized so
    that each bucket's tile count roughly matches its share of the shuffle partitions.
    """
    total_weight = bucket_stats.agg(F.expr("sum(settled + strays)")).first()[0] or 0
    target_weight = max(
        total_weight / get_shuffle_partitions(members.sparkSession) / 2,
        max_chunk_weight / FINEST_SPLIT,
    )
    chunk_weight = F.least(
        F.sqrt(F.greatest("strays", F.lit(target_weight)) * target_weight),
        F.lit(max_chunk_weight),
    )
    dominant_chunks = F.col("settled") / chunk_weight
    chunk_counts = {
        "settled": F.when(dominant_chunks > 0.5, F.ceil(dominant_chunks)).otherwise(0),
        "strays": F.least(F.ceil(F.col("strays") / chunk_weight), "members"),
    }
    is_minority = (F.col("settled") == 0) | (F.col("label") != F.col("heaviest"))
    member_hash = F.xxhash64("member", "bucket")
    chunk_id = F.when(is_minority, F.col("settled") + F.pmod(member_hash, "strays"))
    chunk_id = chunk_id.otherwise(F.pmod(member_hash, F.greatest("settled", F.lit(1))))
    first_paired_chunk = F.when(is_minority, 0).otherwise(F.col("settled"))
    paired_chunks = F.explode(
        F.sequence(first_paired_chunk, F.col("settled") + F.col("strays") - 1)
    )
    tile_id = F.xxhash64(
        "bucket", F.least(chunk_id, "other"), F.greatest(chunk_id, "other")
    )
    members_with_stats = lookup_join(
        members, bucket_stats, "bucket", frequency="members"
    ).withColumns(chunk_counts)
    return members_with_stats.withColumn("other", paired_chunks).select(
        tile_id.alias("tile"), chunk_id.alias("chunk"), "member", "label"
    )


def map_tile_batches(
    rows: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of one or more complete tiles, sorted by tile and chunk."""
    partitioned = rows.repartition("tile").sortWithinPartitions("tile", "chunk")
    return map_partitions(
        partitioned, lambda batches: map(func, batch_by_group(batches, "tile")), schema
    )
