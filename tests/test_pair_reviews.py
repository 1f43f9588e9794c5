"""Tests for clustering with reviewed account pairs, on synthetic verdicts and held-out reviews."""

from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from tallyhouse import schemas
from tallyhouse.models import meanings, pair_reviews
from tallyhouse.operators.star import Star
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.scratch import Scratch
from tests.support import NOON, make_account, make_fact, frame, make_star, values

MEMBERS_SCHEMA = {
    "account_key": "bigint",
    "cluster": "bigint",
    "account_type": "string",
}


def make_verdicts(spark, matches=(), non_matches=()):
    pairs = [
        *[(*pair, True) for pair in matches],
        *[(*pair, False) for pair in non_matches],
    ]
    reviews = [(review_id, *pair, NOON) for review_id, pair in enumerate(pairs)]
    return pair_reviews.get_latest_verdicts(
        frame(spark, schemas.MEANING_REVIEWS, reviews)
    )


def compute_merges(spark, matches=(), non_matches=()):
    """Return the merges that the given verdicts produce among ten clusters.

    Cluster n holds the ten account keys starting at 10 * n. The last cluster is revenue and the
    rest are expense.
    """
    members = [
        (key, key // 10, "expense" if key < 90 else "revenue") for key in range(100)
    ]
    with Scratch(spark, "test") as scratch:
        members_df = scratch.keep(frame(spark, MEMBERS_SCHEMA, members))
        return dict(
            values(
                pair_reviews.find_cluster_merges(
                    members_df, make_verdicts(spark, matches, non_matches), scratch
                )
            )
        )


def test_keeps_latest_non_null_verdict_per_unordered_pair(spark):
    later = NOON + timedelta(days=1)
    reviews = [
        (9, 1, 2, True, NOON),
        (2, 2, 1, False, later),
        (3, 1, 2, None, later),
        (4, 4, 3, False, NOON),
        (5, 3, 4, True, NOON),
        (6, 5, 5, False, NOON),
    ]
    verdicts = pair_reviews.get_latest_verdicts(
        frame(spark, schemas.MEANING_REVIEWS, reviews)
    )
    assert sorted(values(verdicts)) == [(1, 2, False), (3, 4, True)]


def test_single_verdict_merges_rare_variant_but_not_established_clusters(
    spark, any_size
):
    intra_cluster_pairs = [
        pair for start in (0, 10) for pair in combinations(range(start, start + 4), 2)
    ]
    assert compute_merges(spark, [*intra_cluster_pairs, (0, 10), (11, 20)]) == {2: 1}


def test_no_merge_for_conflicting_verdicts_mixed_types_or_unknown_accounts(spark):
    assert (
        compute_merges(spark, [(0, 10), (20, 90), (30, 777), (40, 777)], [(1, 11)])
        == {}
    )


def test_verdicts_are_reaggregated_after_merge(spark):
    first_round_matches = [
        (start + n, start + 10 + n) for start in (0, 20, 40, 60) for n in range(2)
    ]
    matches = [*first_round_matches, (2, 22), (12, 32), (42, 62), (52, 72)]
    assert compute_merges(spark, matches, [(43, 73), (53, 63)]) == {
        1: 0,
        2: 0,
        3: 0,
        5: 4,
        7: 6,
    }


def test_merges_are_transitive(spark):
    assert compute_merges(spark, pairwise(range(0, 30, 10))) == {1: 0, 2: 0}


@pytest.mark.parametrize(
    ("same", "expected"), [([], [(1, 1, 5)]), ([(1, 2)], [(1, 3, 12)] * 3)]
)
def test_verdict_propagates_to_unreviewed_accounts_with_same_name(
    spark, same, expected
):
    names = ["Postage", "Couriers", "COURIERS", "Rent"]
    accounts = [make_account(key, name) for key, name in enumerate(names, 1)]
    star = make_star(
        spark, accounts, [make_fact(1, "2024-01", 5), make_fact(3, "2024-01", 7)]
    )
    cluster = meanings.cluster_accounts(star, make_verdicts(spark, same)).where(
        "cluster_key = 1"
    )
    assert values(cluster, "cluster_key", "cluster_size", "cluster_amount") == expected


def test_agreement_counts_pairs_of_known_accounts(spark):
    schema = {"account_key": "bigint", "cluster_key": "bigint"}
    clusters = frame(spark, schema, [(1, 1), (2, 1), (3, 1), (4, 4)])
    verdicts = make_verdicts(spark, [(1, 2), (1, 4), (2, 4), (3, 4), (1, 9)], [(1, 3)])
    metrics = pair_reviews.evaluate_agreement(clusters, verdicts)
    assert (metrics, metrics.precision, metrics.recall) == ((4, 2, 1), 0.5, 0.25)
    assert (
        pair_reviews.evaluate_agreement(clusters, make_verdicts(spark)).recall is None
    )


@pytest.mark.parametrize(("learns", "least_recall"), [(False, 0.75), (True, 0.92)])
def test_clusters_agree_with_held_out_reviews(spark, data_root, learns, least_recall):
    reviews = read_table(spark, data_root / "sf0.1", "meaning_reviews")
    train_verdicts = pair_reviews.get_latest_verdicts(
        reviews.where("reviewed_at < '2025-04-01'")
    )
    held_out = pair_reviews.get_latest_verdicts(reviews).join(
        train_verdicts, pair_reviews.PAIR_KEYS, "left_anti"
    )
    star = Star.read(spark, data_root / "sf0.1")
    clusters = meanings.cluster_accounts(star, train_verdicts if learns else None)
    assert clusters.count() == star.accounts.count()
    metrics = pair_reviews.evaluate_agreement(clusters, held_out)
    assert metrics.precision >= 0.94
    assert metrics.recall >= least_recall
