"""Fuzzy matching of account names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.text import normalize_text, trigrams
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.similarity import jaccard_pairs, one_edit_edges
from tallyhouse.operators.star import Star
from tallyhouse.sources import column_reports, period_statements
from tallyhouse.sources.scratch import Scratch, materialize


def group_name_variants(star: Star) -> DataFrame:
    """Cluster accounts by name and return each with its group's key, name, size and total amount.

    Accounts of the same type are linked if their normalized names (letters and digits only) are
    within edit distance 1. Groups are the connected components of those links. Names are
    deduplicated before comparison.
    """
    with Scratch(star.accounts.sparkSession, "spellings") as scratch:
        return materialize(_group_name_variants(star, scratch), "name-groups")


def _group_name_variants(star: Star, scratch: Scratch) -> DataFrame:
    normalized = star.accounts.select(
        "account_key",
        "account_name",
        F.col("account_type").alias("block"),
        normalize_text("account_name").alias("text"),
    )
    distinct_names = scratch.keep(
        normalized.where("text <> ''")
        .groupBy("block", "text")
        .agg(F.min("account_key").alias("id"))
    )
    components = connected_components(one_edit_edges(distinct_names), scratch)
    name_groups = distinct_names.join(
        components, F.col("id") == F.col("node"), "left"
    ).selectExpr("block", "text", "coalesce(component, id) AS group_key")
    members = scratch.keep(
        lookup_join(
            normalized, scratch.keep(name_groups), ["block", "text"], "left"
        ).selectExpr(
            "account_key",
            "account_name",
            "coalesce(group_key, account_key) AS group_key",
        )
    )
    groups = (
        members.join(star.account_totals(), "account_key", "left")
        .groupBy("group_key")
        .agg(
            F.min_by("account_name", "account_key").alias("group_name"),
            F.count("*").alias("group_size"),
            money.zero_if_null(money.total("total_amount")).alias("group_amount"),
        )
    )
    return lookup_join(members, scratch.keep(groups), "group_key").select(
        "account_key", *groups.columns
    )


def match_names(accounts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of report and statement accounts with the same type and similar names.

    Names are compared by trigram Jaccard similarity. The join is exact, with no false negatives.
    """
    with Scratch(accounts.sparkSession, "spellings") as scratch:
        return materialize(_match_names(accounts, threshold, scratch), "name-matches")


def _match_names(accounts: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    source = F.col("source_system")
    normalized = accounts.where(
        source.isin(column_reports.SOURCE_SYSTEM, period_statements.SOURCE_SYSTEM)
    ).select(
        "account_key",
        F.col("account_type").alias("block"),
        (source == column_reports.SOURCE_SYSTEM).alias("is_left"),
        normalize_text("account_name", " ").alias("text"),
    )
    name_keys = ["block", "is_left", "text"]
    distinct_names = scratch.keep(
        normalized.groupBy(name_keys).agg(F.min("account_key").alias("id"))
    )
    token_sets = distinct_names.withColumn("tokens", trigrams(F.col("text")))
    members = scratch.keep(
        lookup_join(normalized, distinct_names, name_keys).select("id", "account_key")
    )
    report_accounts = members.toDF("left_id", "report_account_key")
    statement_accounts = members.toDF("right_id", "statement_account_key")
    return (
        jaccard_pairs(token_sets, threshold, scratch)
        .join(report_accounts, "left_id")
        .join(statement_accounts, "right_id")
        .select("report_account_key", "statement_account_key", "similarity")
    )
