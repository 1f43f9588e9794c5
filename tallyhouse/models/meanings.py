"""Cluster semantically equivalent accounts from the chart of accounts, without a dictionary.

1. Correct typos by replacing each with a similar, far more frequent word.
2. Drop words that occur across account types or categories, as they are only qualifiers: branch
   labels, "North", "(old)". The resulting normalized name is the account's ``wording``.
3. Find synonyms. A branch uses one wording per concept, so two wordings under the same heading are
   synonyms if many branches use either but none uses both, such as "Raw Materials" and "Materials
   Bought". Each connected component of synonyms is one cluster.
4. Merge clusters further using accountants' verdicts on reviewed account pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import is_broadcastable
from tallyhouse.functions import money
from tallyhouse.functions.text import words
from tallyhouse.models import pair_reviews
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.hierarchy import resolve_parent_links
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import amount_desc_order, rank_rows
from tallyhouse.operators.similarity import generate_deletion_variants
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import Scratch, materialize

# A typo must be at least this long and have a near match at least this many times as frequent.
MIN_TYPO_LENGTH = 4
TYPO_RATIO = 6
# A word is meaningful if at least these fractions of its accounts share one type and one category.
MIN_TYPE_SHARE = 0.95
MIN_CATEGORY_SHARE = 0.4
# Any other word is a branch label if this fraction of its accounts inherit it from their parent.
MIN_INHERITED_SHARE = 0.3
# Two wordings count as mutually exclusive only if they would share this many branches by chance.
MIN_EXPECTED_BRANCHES = 2.5


def cluster_accounts(star: Star, verdicts: DataFrame | None = None) -> DataFrame:
    """Return each account's cluster, with the cluster's most common name, size and total amount.

    Verdicts from ``pair_reviews.get_latest_verdicts`` apply to all accounts with the same wordings.
    """
    with Scratch(star.accounts.sparkSession, "wordings") as scratch:
        return materialize(_build_clusters(star, verdicts, scratch), "meanings")


def _build_clusters(
    star: Star, verdicts: DataFrame | None, scratch: Scratch
) -> DataFrame:
    normalized = scratch.keep(_normalize_account_names(star.accounts, scratch))
    headings = _headings(normalized, resolve_parent_links(star.accounts))
    synonyms = scratch.keep(_find_synonyms(normalized, scratch.keep(headings), scratch))
    members = lookup_join(normalized, synonyms, "wording", "left").withColumn(
        "meaning", F.coalesce("synonym", "wording")
    )
    if verdicts is not None:
        members = scratch.keep(members.withColumnRenamed("meaning", "cluster"))
        merges = pair_reviews.find_cluster_merges(members, verdicts, scratch).toDF(
            "cluster", "merged"
        )
        members = lookup_join(members, merges, "cluster", "left")
        members = members.withColumn("meaning", F.coalesce("merged", "cluster"))
    clusters = (
        members.join(star.account_totals(), "account_key", "left")
        .groupBy("meaning", "short_name")
        .agg(
            F.count("*").alias("count"),
            F.min("account_key").alias("account_key"),
            money.total("total_amount").alias("amount"),
        )
        .groupBy("meaning")
        .agg(
            F.min("account_key").alias("cluster_key"),
            F.min_by("short_name", F.struct(-F.col("count"), "short_name")).alias(
                "cluster_name"
            ),
            F.sum("count").alias("cluster_size"),
            money.zero_if_null(money.total()).alias("cluster_amount"),
        )
    )
    return lookup_join(members, scratch.keep(clusters), "meaning").select(
        "account_key", "account_name", "account_type", *clusters.drop("meaning").columns
    )


def _find_spelling_corrections(tokens: DataFrame) -> DataFrame:
    """Map each misspelled ``word`` to its ``correction``, matching on shared deletion variants."""
    word_counts = tokens.groupBy(F.col("word").alias("text")).count()
    variants = generate_deletion_variants(
        word_counts.where(F.length("text") >= MIN_TYPO_LENGTH)
    )
    most_frequent = variants.groupBy("rest").agg(
        F.max(F.struct("count", "text")).alias("best")
    )
    return (
        variants.join(most_frequent, "rest")
        .where(F.col("best.count") >= F.col("count") * TYPO_RATIO)
        .groupBy(F.col("text").alias("word"))
        .agg(F.max("best")["text"].alias("correction"))
    )


def _classify_words(tokens: DataFrame) -> DataFrame:
    """Flag whether each ``word`` is meaningful (``has_meaning``) or a branch label (``is_label``)."""
    attribute_cols = ["account_type", "account_category"]
    count = F.col("count")

    def largest_share(attribute: str) -> Column:
        value_count = F.when(F.col("aspect") == attribute, count)
        return F.coalesce(F.max(value_count) / F.sum(value_count), F.lit(1.0))

    has_meaning = (largest_share("account_type") >= MIN_TYPE_SHARE) & (
        largest_share("account_category") >= MIN_CATEGORY_SHARE
    )
    is_inherited = F.sum("inherited") / F.sum(count) >= MIN_INHERITED_SHARE
    return (
        tokens.unpivot(["word", "is_inherited"], attribute_cols, "aspect", "value")
        .dropna(subset="value")
        .groupBy("word", "aspect", "value")
        .agg(F.count("*").alias("count"), F.count_if("is_inherited").alias("inherited"))
        .groupBy("word")
        .agg(
            has_meaning.alias("has_meaning"),
            (~has_meaning & is_inherited).alias("is_label"),
        )
    )


def _normalize_account_names(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Derive each account's ``wording``, ``branch`` and ``short_name`` (without branch labels)."""
    raw_tokens = accounts.select(
        "account_key",
        "account_type",
        "account_category",
        F.lower("parent_account_name").alias("parent"),
        F.posexplode(words("account_name")).alias("place", "word"),
    ).withColumn("is_inherited", F.col("parent").contains(F.col("word")))
    tokens = lookup_join(
        raw_tokens, scratch.keep(_find_spelling_corrections(raw_tokens)), "word", "left"
    )
    tokens = scratch.keep(
        tokens.withColumn("word", F.coalesce("correction", "word")).drop("parent")
    )

    word = F.col("word")
    keywords = F.sort_array(F.collect_set(F.when(F.col("has_meaning"), word)))
    name_words = F.sort_array(
        F.collect_list(F.when(~F.col("is_label"), F.struct("place", word)))
    )
    names = (
        lookup_join(tokens, scratch.keep(_classify_words(tokens)), "word")
        .groupBy("account_key")
        .agg(
            F.nullif(F.array_join(keywords, " "), F.lit("")).alias("gist"),
            F.nullif(F.array_join(name_words["word"], " "), F.lit("")).alias(
                "short_name"
            ),
            F.min(F.when(F.col("is_label"), word)).alias("branch"),
        )
    )
    short_name = F.coalesce("short_name", F.lower("account_name"))
    return accounts.join(names, "account_key", "left").select(
        "account_key",
        "account_name",
        "account_type",
        "branch",
        short_name.alias("short_name"),
        F.concat_ws(":", "account_type", F.coalesce("gist", short_name)).alias(
            "wording"
        ),
    )


def _headings(normalized: DataFrame, parent_links: DataFrame) -> DataFrame:
    """Return each wording's ``heading``: its most frequent parent wording, excluding itself."""
    children = normalized.selectExpr("account_key AS node", "wording").join(
        parent_links, "node"
    )
    parents = normalized.selectExpr("account_key AS parent", "wording AS heading")
    return (
        lookup_join(children, parents, "parent")
        .where("wording <> heading")
        .groupBy("wording", "heading")
        .count()
        .groupBy("wording")
        .agg(F.max(F.struct("count", "heading"))["heading"].alias("heading"))
    )


def _find_synonyms(
    normalized: DataFrame, headings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each non-canonical ``wording`` in a synonym group to the group's canonical ``synonym``.

    A wording's candidate is the most frequent wording under its heading that never co-occurs with
    it in a branch. The two are linked if they are mutual candidates, or if the wording never
    co-occurs with the candidate's own candidate either.
    """
    usage = normalized.select("wording", "branch").dropna().distinct()
    frequent = (
        usage.groupBy("wording").count().where(F.col("count") > MIN_EXPECTED_BRANCHES)
    )
    order = amount_desc_order("count", "wording")
    siblings = frequent.join(headings, "wording")
    ranked = rank_rows(
        siblings, ["heading"], order, "rank", is_broadcastable(normalized)
    )
    bit_indices = scratch.keep(
        ranked.selectExpr("wording", "count", "heading", "rank - 1 AS seat")
    )
    indexed_usage = scratch.keep(
        lookup_join(usage, bit_indices, "wording", frequency="count")
    )
    wordings = scratch.keep(_with_synonym_candidates(indexed_usage))
    wordings = lookup_join(
        wordings, scratch.keep(_estimate_branch_counts(indexed_usage)), "heading"
    )

    candidates = wordings.selectExpr(
        "heading",
        "seat AS choice",
        "wording AS other",
        "count AS other_count",
        "choice AS third",
    )
    third_cooccurs = (
        "getbit(coalesce(try_element_at(seen, third div 64), 0), int(third % 64)) = 1"
    )
    edges = (
        lookup_join(wordings, candidates, ["heading", "choice"], spread_by=["wording"])
        .where(f"third = seat OR NOT {third_cooccurs}")
        .where(f"count * other_count >= branches * {MIN_EXPECTED_BRANCHES}")
        .selectExpr("greatest(wording, other) AS high", "least(wording, other) AS low")
    )
    return connected_components(edges, scratch).toDF("wording", "synonym")


def _estimate_branch_counts(indexed_usage: DataFrame) -> DataFrame:
    """Estimate the effective number of ``branches`` for each heading.

    This is the number of equal-sized branches that would give the same co-occurrence rate.
    Branches without the heading are excluded, or every co-occurrence would look unlikely.
    """
    sizes = indexed_usage.groupBy("heading", "branch").count()
    return sizes.groupBy("heading").agg(
        F.expr("pow(sum(count), 2) / sum(count * count) branches")
    )


def _with_synonym_candidates(indexed_usage: DataFrame) -> DataFrame:
    """Return each wording's co-occurrence bitset (``seen``) and its first unset bit (``choice``).

    ``seat`` is a wording's bit index. Bitsets use as many 64-bit masks as the heading needs. OR-ing
    the bitsets of all branches that use a wording gives its co-occurrences without listing pairs.
    """
    masks = indexed_usage.groupBy(
        "heading", "branch", F.expr("seat div 64 AS number")
    ).agg(F.expr("bit_or(shiftleft(1L, int(seat % 64))) AS mask"))
    wording_cols = ["wording", "count", "heading", "seat"]
    bitset = F.sort_array(F.collect_list(F.struct("number", "mask")))
    return (
        indexed_usage.join(masks, ["heading", "branch"])
        .groupBy(*wording_cols, "number")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy(wording_cols)
        .agg(
            F.map_from_entries(bitset).alias("seen"),
            F.size(
                F.filter(bitset, lambda x, i: (x.number == i) & (x.mask == -1))
            ).alias("full"),
        )
        .withColumn("mask", F.expr("coalesce(try_element_at(seen, bigint(full)), 0)"))
        .selectExpr(
            *wording_cols,
            "seen",
            "64L * full + filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)[0] AS choice",
        )
    )
