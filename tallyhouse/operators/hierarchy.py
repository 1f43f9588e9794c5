"""Rebuild the account tree from direct parent names, the only hierarchy data a load stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.operators import graphs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import Scratch, materialize

PATH_SEPARATOR = " > "


def resolve_parent_links(accounts: DataFrame) -> DataFrame:
    """Return the (node, parent) keys of each account whose parent exists.

    Parents are matched by case-insensitive name within the same source system and account type.
    If several accounts match, the lowest key is used.
    """
    scope_cols = ["source_system", "account_type"]
    parents = accounts.groupBy(
        *scope_cols, F.lower("account_name").alias("parent_name")
    ).agg(F.min("account_key").alias("parent"))
    children = accounts.select(
        *scope_cols,
        F.col("account_key").alias("node"),
        F.lower("parent_account_name").alias("parent_name"),
    ).dropna()
    return lookup_join(children, parents, [*scope_cols, "parent_name"]).select(
        "node", "parent"
    )


def _build_forest(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, parent, label, in_loop) for every account. Accounts on a cycle become roots."""
    edges = scratch.keep(resolve_parent_links(accounts))
    cycle_nodes = graphs.find_cycle_nodes(edges, scratch).withColumn(
        "in_loop", F.lit(True)
    )
    return scratch.keep(
        accounts.selectExpr("account_key AS node", "account_name AS label")
        .join(edges, "node", "left")
        .join(cycle_nodes, "node", "left")
        .fillna({"in_loop": False})
        .withColumn("parent", F.when(~F.col("in_loop"), F.col("parent")))
    )


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Return each account's parent, root, depth and name path, at any depth, flagging cycles."""
    keys = ("node AS account_key", "parent AS parent_key", "root AS root_key")
    with Scratch(accounts.sparkSession, "hierarchy-passes") as scratch:
        paths = graphs.with_root_paths(
            _build_forest(accounts, scratch), PATH_SEPARATOR, scratch
        )
        return materialize(
            paths.selectExpr(*keys, "depth", "path", "in_loop"), "hierarchy"
        )


def hierarchy_rollup(star: Star) -> DataFrame:
    """Return each account's yearly total, both excluding and including its sub-accounts."""
    with Scratch(star.accounts.sparkSession, "rollup-passes") as scratch:
        return materialize(_compute_rollup(star, scratch), "rollup")


def _compute_rollup(star: Star, scratch: Scratch) -> DataFrame:
    edges = _build_forest(star.accounts, scratch).select("node", "parent").dropna()
    totals = scratch.keep(
        star.totals("account_key", "year").withColumnRenamed("account_key", "node")
    )
    subtrees = graphs.sum_subtrees(
        totals, edges, ["year"], ["total_amount", "fact_count"], scratch
    )
    own_amounts = totals.selectExpr("node", "year", "total_amount AS own_amount")
    return subtrees.join(own_amounts, ["node", "year"], "left").select(
        F.col("node").alias("account_key"),
        "year",
        money.zero_if_null("own_amount").alias("own_amount"),
        F.col("total_amount").alias("subtree_amount"),
        F.col("fact_count").alias("subtree_facts"),
    )
