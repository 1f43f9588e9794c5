"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import estimate_size_bytes, is_broadcastable
from tallyhouse.session import get_shuffle_partitions

# A key is hot if it has at least MIN_HOT_ROWS rows and is among the MAX_HOT_KEYS most frequent.
MIN_HOT_ROWS = 500
MAX_HOT_KEYS = 4_000
# Map lookups are linear scans, so the hot keys are sharded across this many small maps.
HOT_KEY_MAPS = 256
# Maximum size of the ``prefilter_by_keys`` bitmap in 64-bit words (8 MiB).
MAX_BITMAP_WORDS = 1 << 20
# Maximum stored bytes per task on the build side of a hash join. The hash table can't spill.
MAX_HASHED_BYTES = 16 << 20

LANE = "_lane"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    **salt_options,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key: inner, left, semi or anti.

    A small table is broadcast. A larger one uses ``salted_join``, which receives ``salt_options``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, **salt_options).drop(LANE)


def with_hash_join_hint(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a materialised table with few rows per key, avoiding a sort.

    Each task builds a hash table from its own partition. The table is returned unchanged if it can
    be broadcast or if its partitions might not fit in memory.
    """
    task_bytes = estimate_size_bytes(dimension) // get_shuffle_partitions(
        dimension.sparkSession
    )
    if is_broadcastable(dimension) or task_bytes > MAX_HASHED_BYTES:
        return dimension
    return dimension.hint("shuffle_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    counted_in: DataFrame | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Join with one shuffle per side, salting hot keys to spread their rows across partitions.

    Lookup rows for a hot key are replicated for each salt value. The result includes the salt
    column ``LANE``, which is 0 for other keys. Salts are hash-based, so task retries assign the same
    values. By default the hash covers all columns and the partition id, which spreads even
    duplicate rows. Passing a unique column in ``spread_by`` instead preserves predicate pushdown.

    Detecting hot keys costs one scan of the keys of ``rows``, or of ``counted_in`` if that has the
    same keys and is cheaper to read. The scan is skipped if ``frequency`` names a lookup column
    holding each key's row count. Only 64-bit hashes of the hot keys are sent to the tasks.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    if frequency:
        counts = lookup.select(
            key_hash.alias("digest"), F.col(frequency).alias("count")
        )
    else:
        count_source = rows if counted_in is None else counted_in
        counts = count_source.groupBy(key_hash.alias("digest")).count()
    map_shard = F.get(
        _hot_key_salt_counts(counts), F.pmod(key_hash, HOT_KEY_MAPS).cast("int")
    )
    num_salts = F.try_element_at(map_shard, key_hash)

    row_hash = F.hash(*spread_by) if spread_by else F.hash("*", F.spark_partition_id())
    salt = F.coalesce(F.pmod(row_hash, num_salts) + 1, F.lit(0))
    all_salts = F.explode(F.coalesce(F.sequence(F.lit(1), LANE), F.array(F.lit(0))))
    replicated = lookup.withColumn(LANE, num_salts).withColumn(LANE, all_salts)
    return rows.withColumn(LANE, salt).join(replicated, [*keys, LANE], how)


def _hot_key_salt_counts(counts: DataFrame) -> Column:
    """Return a scalar subquery of sharded maps from hot key hash to number of salt buckets.

    The most frequent key may span every partition, and the other keys get buckets of the same size.
    """
    max_salts = 4 * get_shuffle_partitions(counts.sparkSession)
    hot_keys = counts.where(F.col("count") >= MIN_HOT_ROWS)
    return (
        hot_keys.orderBy(F.desc("count"), "digest")
        .limit(MAX_HOT_KEYS)
        .groupBy("digest")
        .agg(F.max("count").alias("count"))
        .selectExpr(
            "collect_list(struct(digest, count)) AS hot",
            f"greatest(max(count) / {max_salts}, {MIN_HOT_ROWS // 2}) AS per_lane",
        )
        .selectExpr(
            f"""transform(sequence(0, {HOT_KEY_MAPS - 1}), slot -> transform_values(
                    map_from_entries(filter(hot, key -> pmod(key.digest, {HOT_KEY_MAPS}) = slot)),
                    (digest, count) -> int(ceil(count / per_lane))))"""
        )
        .scalar()
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may exist in a materialised lookup table, without shuffling them.

    This reduces the data shuffled by a selective join. The keys are hashed into a bitmap of bounded
    size (a single-hash Bloom filter), so false positives increase as it fills up.
    """
    return rows.where(may_match(rows, lookup, keys))


def may_match(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Return the ``prefilter_by_keys`` predicate. It is never null and has no false negatives."""
    lookup_keys = lookup.select(
        *[F.col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    num_words = min(max(estimate_size_bytes(lookup_keys) // 8, 1024), MAX_BITMAP_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), num_words).cast("int")
    bit_index = key_hash.bitwiseAND(63).cast("int")
    masks = lookup_keys.select(
        word_index, F.call_function("shiftleft", F.expr("1L"), bit_index)
    )
    zero_words = rows.sparkSession.range(0, num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    by_word = zero_words.union(masks).toDF("word", "bits").groupBy("word")
    merged = by_word.agg(F.bit_or("bits").alias("bits"))
    bitmap = merged.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.getbit(F.get(bitmap, word_index), bit_index) == 1


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality: inner, left, semi or anti."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )
