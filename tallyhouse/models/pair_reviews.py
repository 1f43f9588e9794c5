"""Merge and evaluate account clusters using accountants' pairwise reviews of account equivalence.

Some verdicts are wrong, so the transitive closure of all matches would merge unrelated clusters.
Instead, verdicts are aggregated per cluster pair, and two clusters merge only if positive votes
outnumber negative ones and reach a minimum share of the votes expected between two halves of one
cluster. A single verdict can thus assign a rare name, but can't merge two well-reviewed clusters.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import merge_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

PAIR_KEYS = ["account_key", "other_account_key"]
# To merge, two clusters need this share of the positive votes expected if they were one cluster.
MIN_EXPECTED_SHARE = 0.4


class AgreementMetrics(NamedTuple):
    """Pair counts: reviewed as matching (``same``), in one cluster (``together``), and ``both``."""

    same: int
    together: int
    both: int

    @property
    def precision(self) -> float | None:
        return self.both / self.together if self.together else None

    @property
    def recall(self) -> float | None:
        return self.both / self.same if self.same else None


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``same_meaning`` per pair of distinct accounts, lower key first.

    Timestamp ties are broken by the highest review id.
    """
    decided_reviews = reviews.where(
        "same_meaning IS NOT NULL AND account_key <> other_account_key"
    )
    latest = F.max_by("same_meaning", F.struct("reviewed_at", "review_id"))
    by_pair = decided_reviews.groupBy(F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS))
    return by_pair.agg(latest).toDF(*PAIR_KEYS, "same_meaning")


def evaluate_agreement(clusters: DataFrame, verdicts: DataFrame) -> AgreementMetrics:
    """Evaluate ``cluster_key`` assignments against ``verdicts``, ideally a held-out set."""
    votes = _count_votes(
        clusters.selectExpr("account_key", "cluster_key AS cluster"), verdicts
    )
    counts = (
        "same",
        "if(cluster = other, same + different, 0)",
        "if(cluster = other, same, 0)",
    )
    return AgreementMetrics(
        *votes.selectExpr([f"coalesce(sum({n}), 0)" for n in counts]).first()
    )


def find_cluster_merges(
    members: DataFrame, verdicts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (node, component) for each ``cluster`` that merges into one with a lower key.

    ``members`` should be materialised. Each iteration merges every cluster with its best candidate
    of the same ``account_type`` and re-aggregates the votes. Only the first aggregation reads the
    reviews; reviews of unknown accounts are ignored.
    """
    types = scratch.keep(members.select("cluster", "account_type").distinct())
    votes = scratch.keep(
        _count_votes(members.select("account_key", "cluster"), verdicts)
    )
    merges = votes.selectExpr("cluster AS node", "other AS component").limit(0)
    while not (
        edges := scratch.keep(_best_merge_candidates(votes, types, scratch))
    ).isEmpty():
        merges = scratch.keep(merge_components(merges, edges, scratch))
        for endpoint in ("cluster", "other"):
            joined = lookup_join(
                votes, merges.toDF(endpoint, "component"), endpoint, "left"
            )
            votes = joined.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
                "component"
            )
        votes = scratch.keep(_sum_votes(votes))
    return merges


def _count_votes(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the ``same`` and ``different`` verdicts for each (cluster, other) pair."""
    joined = lookup_join(verdicts, members, "account_key")
    joined = lookup_join(
        joined, members.toDF("other_account_key", "other"), "other_account_key"
    )
    same = F.col("same_meaning").cast("int")
    return _sum_votes(joined.withColumns({"same": same, "different": 1 - same}))


def _sum_votes(votes: DataFrame) -> DataFrame:
    by_pair = votes.groupBy(F.least("cluster", "other"), F.greatest("cluster", "other"))
    return by_pair.sum("same", "different").toDF(
        "cluster", "other", "same", "different"
    )


def _best_merge_candidates(
    votes: DataFrame, types: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return a (high, low) edge between each cluster and its highest-scoring merge candidate."""
    symmetric = votes.union(votes.select("other", "cluster", "same", "different"))
    degrees = symmetric.groupBy("cluster").agg(
        F.sum("same").cast("double").alias("ends")
    )
    stats = scratch.keep(degrees.join(types, "cluster"))
    pairs = lookup_join(
        symmetric.where("cluster <> other AND same > different"), stats, "cluster"
    )
    other_stats = stats.toDF("other", "other_ends", "account_type")
    share = F.expr("same * (ends + other_ends) / (ends * other_ends)")
    score = F.struct(F.col("same") - F.col("different"), share, "other")
    return (
        lookup_join(pairs, other_stats, ["other", "account_type"])
        .where(share >= MIN_EXPECTED_SHARE)
        .groupBy("cluster")
        .agg(F.max_by("other", score).alias("other"))
        .selectExpr("greatest(cluster, other) AS high", "least(cluster, other) AS low")
    )
