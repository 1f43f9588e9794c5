"""Exact similarity joins that generate candidates from shared signatures to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import repartition_if_small, with_columns_once
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.sources.scratch import Scratch

# A token that occurs in more sets than this is too common to be a signature by itself.
COMMON_TOKEN_SETS = 200


def generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into the original string and all its single-character deletions.

    ``rest`` holds the variant and ``place`` the deleted position, or 0 for the original.
    """
    text, position = F.col("text"), F.col("place")
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
    positions = F.explode(F.sequence(F.lit(0), F.length(text)))
    return (
        repartition_if_small(texts)
        .withColumn("place", positions)
        .withColumn("rest", variant)
    )


def one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return (high, low) edges connecting distinct (id, block, text) rows at edit distance 1.

    Uses the symmetric delete algorithm. Two texts differ by one substitution if deleting the same
    position gives the same variant, and by one insertion if a deletion variant of one equals the
    other. Matching texts are linked to one representative rather than pairwise, which gives the
    same connected components with fewer edges. The number of texts sharing a variant is bounded by
    the number of ways to insert one character into it.
    """
    # Replace each variant with two hashes to avoid shuffling a long text once per character.
    variants = generate_deletion_variants(texts).selectExpr(
        "id", "place", "xxhash64(block, rest) AS a", "xxhash64(rest, block) AS b"
    )
    original_id = F.min(F.when(F.col("place") == 0, F.col("id"))).over(
        Window.partitionBy("a", "b")
    )
    substitution_id = F.min("id").over(Window.partitionBy("a", "b", "place"))
    return (
        variants.withColumn("hub", F.coalesce(original_id, substitution_id))
        .where("id <> hub")
        .selectExpr("greatest(id, hub) AS high", "least(id, hub) AS low")
    )


def jaccard_pairs(
    token_sets: DataFrame,
    threshold: float,
    scratch: Scratch,
    max_token_freq: int = COMMON_TOKEN_SETS,
) -> DataFrame:
    """Return all (left_id, right_id, similarity) with a Jaccard similarity of at least ``threshold``.

    ``token_sets`` has the columns id, block, is_left and tokens, an array of distinct values. Each
    pair consists of a left and a right set from the same block.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With tokens sorted by ascending frequency, two similar sets must share a
    prefix token. If that token is too common, the signature combines it with the next shared token.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    sorted_sets = scratch.keep(sort_tokens_by_frequency(token_sets, scratch))
    small, large = F.col("small"), F.col("large")
    total_size = small["size"] + large["size"]
    hamming_distance = F.bit_count(small["bitmap"].bitwiseXOR(large["bitmap"]))
    may_match = (
        (small["size"] + F.col("is_left").cast("int") <= large["size"])
        & (small["size"] * ratio.denominator >= large["size"] * ratio.numerator)
        & (
            hamming_distance * (ratio.denominator + ratio.numerator)
            <= total_size * (ratio.denominator - ratio.numerator)
        )
    )
    candidates = (
        generate_candidate_pairs(sorted_sets, ratio, max_token_freq)
        .where(may_match)
        .selectExpr(
            "if(is_left, small.id, large.id) AS left_id",
            "if(is_left, large.id, small.id) AS right_id",
        )
        .distinct()
    )

    pairs = id_pairs = scratch.keep(candidates)
    for side in ("left", "right"):
        tokens = sorted_sets.selectExpr(
            f"id AS {side}_id", f"tokens.token AS {side}_tokens"
        )
        pairs = lookup_join(
            pairs, tokens, f"{side}_id", spread_by=id_pairs.columns, counted_in=id_pairs
        )
    intersection_size = F.size(F.array_intersect("left_tokens", "right_tokens"))
    similarity = (
        "shared / (size(left_tokens) + size(right_tokens) - shared) AS similarity"
    )
    scored = with_columns_once(pairs, shared=intersection_size).selectExpr(
        "left_id", "right_id", similarity
    )
    return scored.where(F.col("similarity") >= threshold)


def generate_candidate_pairs(
    sorted_sets: DataFrame, threshold: Fraction, max_token_freq: int
) -> DataFrame:
    """Return (``small``, ``large``) pairs of sets from opposite sides, one row per shared signature.

    A frequent signature has few input bytes but a large join fan-out, a skew that adaptive query
    execution can't detect. Its smaller sets are therefore salted, and its larger sets are
    replicated to every salt bucket.
    """
    # The smaller set of a pair shares at least 2t / (1 + t) of its tokens, the larger at least t.
    small_signatures = _prefix_signatures(
        sorted_sets, 2 * threshold / (1 + threshold), max_token_freq
    )
    large_signatures = _prefix_signatures(sorted_sets, threshold, max_token_freq)
    return salted_join(
        small_signatures.withColumnRenamed("set", "small"),
        large_signatures.selectExpr(
            "signature", "NOT is_left AS is_left", "set AS large"
        ),
        ["signature", "is_left"],
    )


def sort_tokens_by_frequency(token_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each set's tokens as (count, token) structs, rarest first, with a 64-bit token bitmap.

    Tokens are replaced by 64-bit hashes, which are faster to sort and intersect than strings. The
    Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """
    # With a plain explode, Spark would evaluate the tokens two more times just to filter out empty sets.
    exploded = (
        repartition_if_small(token_sets)
        .withColumn("token", F.explode_outer("tokens"))
        .dropna(subset="token")
        .selectExpr(
            "id", "xxhash64(block) AS block", "is_left", "xxhash64(token) AS token"
        )
    )
    token_counts = scratch.keep(exploded.groupBy("token").count())
    return (
        lookup_join(exploded, token_counts, "token", frequency="count")
        .groupBy("id", "block", "is_left")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).alias("tokens"),
            F.expr("bit_or(shiftleft(1L, int(xxhash64(token) & 63)))").alias("bitmap"),
        )
    )


def _prefix_signatures(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction, max_token_freq: int
) -> DataFrame:
    """Generate a signature for each token or token pair that could be a set's first overlap with a match."""
    size = F.size("tokens")
    unshared_ratio = 1 - min_overlap_ratio
    max_unshared = F.floor(
        size * unshared_ratio.numerator / unshared_ratio.denominator
    ).cast("int")
    prefix_tokens = repartition_if_small(sorted_sets).select(
        "*",
        F.posexplode(F.slice("tokens", 1, max_unshared + 1)).alias("skipped", "first"),
    )
    single_token = F.array(F.col("first"))
    next_tokens = F.slice(
        "tokens", F.col("skipped") + 2, max_unshared + 1 - F.col("skipped")
    )
    second_tokens = (
        F.when(F.col("first.count") <= max_token_freq, single_token)
        .when(size - max_unshared < 2, F.concat(single_token, next_tokens))
        .otherwise(next_tokens)
    )
    return prefix_tokens.withColumn("second", F.explode(second_tokens)).select(
        F.xxhash64("block", "first.token", "second.token").alias("signature"),
        "is_left",
        F.struct("id", size.alias("size"), "bitmap").alias("set"),
    )
