"""Tests that joins and rankings stay correct and evenly partitioned under data skew."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins, ranking, similarity
from tallyhouse.session import using_settings
from tallyhouse.sources.scratch import Scratch
from tests.support import make_account, make_fact, frame, make_star, values

SCORES_SCHEMA = {"team": "string", "score": "bigint", "name": "string"}


@pytest.fixture
def fixed_partitions(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_size(df):
    return max(Counter(values(df, F.spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    num_rows = 30 * joins.MIN_HOT_ROWS
    key_expr = "CASE WHEN id % 3 = 0 THEN 2 WHEN id > 9 THEN id END AS k"
    skewed_df = spark.range(num_rows).selectExpr("id", key_expr)
    lookup_df = spark.range(0, num_rows, 2).selectExpr("id AS k", "-id AS v")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "k", how)
    assert Counter(values(joined_df)) == Counter(
        values(skewed_df.join(lookup_df, "k", how))
    )


@pytest.mark.parametrize("spread_by", [None, ["id"]])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, large_tables, fixed_partitions, spread_by
):
    ids_df = spark.range(0, 80_000, numPartitions=80)
    skewed_df = ids_df.selectExpr("if(id % 4 = 0, id, 7) AS k", *(spread_by or []))
    joined_df = joins.lookup_join(
        skewed_df, ids_df.selectExpr("id AS k"), "k", spread_by=spread_by
    )
    assert max_partition_size(joined_df) <= 2 * 80_000 / 8


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 7) AS k")
    with Scratch(spark, "test") as scratch:
        lookup_df = scratch.keep(
            df.where("k IS NULL OR k % 100 = 0").selectExpr("int(k) AS k")
        )
        candidate_keys = set(values(joins.prefilter_by_keys(df, lookup_df, ["k"])))
        assert candidate_keys >= set(values(lookup_df))
    assert len(candidate_keys) < 1500


def test_hot_account_is_split_across_partitions_and_counted_once_at_month_grain(
    spark, large_tables, fixed_partitions
):
    accounts = [make_account(key, f"A{key}") for key in range(50)]
    facts = [
        make_fact(0 if n % 5 else n // 5 % 50, "2024-01", 1) for n in range(10_000)
    ]
    skewed_star = make_star(spark, accounts, facts)
    assert max_partition_size(skewed_star.booked("month")) <= 2 * 10_000 / 8
    assert values(skewed_star.summaries("month"), "account_count", "fact_count") == [
        (50, 10_000)
    ]


def test_candidate_pairs_of_hot_signature_are_distributed_across_partitions(
    spark, large_tables, fixed_partitions
):
    columns = ("id", "0 AS block", "id < 100 AS is_left", "array('t') AS tokens")
    token_sets_df = spark.range(4100).selectExpr(*columns)
    with Scratch(spark, "test") as scratch:
        sorted_tokens_df = scratch.keep(
            similarity.sort_tokens_by_frequency(token_sets_df, scratch)
        )
        pairs_df = similarity.generate_candidate_pairs(
            sorted_tokens_df, Fraction(4, 5), 200
        ).where("NOT is_left")
        partition_sizes = values(
            pairs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(count for (count,) in partition_sizes) == 4000 * 100
    assert max(partition_sizes) <= (4000 * 100 / 3,)


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    teams = ["big"] * 8 + ["small", None]
    choice = rng.choice
    rows = [(choice(teams), choice([0, 0, n]), f"é{n}") for n in range(-700, 2000)]
    rows += [("big", 0, None), ("alone", 1, "🎪")]
    return sorted(rows, key=lambda row: (-row[1], row[2] is None, row[2]))


def add_row_numbers(rows):
    group_counts = Counter()
    for row in rows:
        group_counts[row[0]] += 1
        yield (*row, group_counts[row[0]])


@pytest.mark.parametrize("groups_are_small", [True, False])
def test_rank_rows_matches_reference_sort(spark, scores, groups_are_small):
    scores_df = frame(spark, SCORES_SCHEMA, scores).repartition(5)
    order = ranking.amount_desc_order("score", "name")
    ranked_df = ranking.rank_rows(scores_df, ["team"], order, "rank", groups_are_small)
    assert Counter(values(ranked_df)) == Counter(add_row_numbers(scores))


@pytest.mark.parametrize("limit", [3, ranking.TOP_ROWS_PER_TASK + 1])
def test_top_per_group_and_top_n_match_reference_sort(spark, scores, limit):
    scores_df = frame(spark, SCORES_SCHEMA, scores).repartition(5)
    order = ranking.amount_desc_order("score", "name")
    per_team_df = ranking.top_per_group(scores_df, ["team"], order, limit, "rank")
    assert Counter(values(per_team_df)) == Counter(
        row for row in add_row_numbers(scores) if row[3] <= limit
    )
    expected_top_n = [(rank, *row) for rank, row in enumerate(scores[:limit], 1)]
    assert values(ranking.top_n(scores_df, order, limit)) == expected_top_n


def test_single_group_of_tied_scores_is_ranked_across_partitions(
    spark, fixed_partitions
):
    scores_df = spark.range(40_000).selectExpr(
        "'all' AS team", "0 * id AS score", "string(id) AS name"
    )
    ranked_df = ranking.rank_rows(
        scores_df, ["team"], ranking.amount_desc_order("score", "name"), "rank"
    )
    rows = values(ranked_df, "rank", F.spark_partition_id())
    assert sorted(rank for rank, _ in rows) == list(range(1, 40_001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 40_000 / 3


def test_rank_rows_handles_empty_input(spark):
    empty_df = frame(spark, SCORES_SCHEMA, [])
    assert ranking.rank_rows(empty_df, ["team"], [F.col("score")], "rank").isEmpty()
