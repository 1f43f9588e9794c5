"""Deduplication by source priority when several sources report the same account and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources import column_reports, period_statements

SOURCE_PRIORITY = (column_reports.SOURCE_SYSTEM, period_statements.SOURCE_SYSTEM)
PERIOD_KEYS = ["period_start_key", "period_end_key"]


def with_trusted_flag(
    totals: DataFrame, accounts: DataFrame, source_priority: Sequence[str]
) -> DataFrame:
    """Inner join ``totals`` to accounts, adding the account type, source and ``is_trusted`` flag.

    For each period, account type and name (ignoring case and surrounding whitespace), the source
    that comes first in ``source_priority`` is trusted. Unlisted sources rank last, ordered by name.
    ``totals`` must be pre-aggregated to a few rows per account and period to avoid skew in the
    join and the window.
    """
    name_window = Window.partitionBy("account_type", F.lower(strip("account_name")))
    name_key = F.min("account_key").over(name_window).alias("name_key")
    keyed_accounts = accounts.select(
        "account_key", "account_type", "source_system", name_key
    )
    source = F.col("source_system")
    priority = F.array_append(
        F.lit(list(source_priority)).cast("array<string>"), source
    )
    window = Window.partitionBy("name_key", *PERIOD_KEYS).orderBy(
        F.array_position(priority, source), source
    )
    flagged = totals.join(keyed_accounts, "account_key").withColumn(
        "is_trusted", F.rank().over(window) == 1
    )
    return flagged.drop("name_key")


def judge_parts(star: Star, source_priority: Sequence[str]) -> DataFrame:
    """Count and sum facts per account and period, then apply ``with_trusted_flag``."""
    aggregates = F.count("*").alias("fact_count"), money.total().alias("amount")
    totals = star.facts.groupBy("account_key", *PERIOD_KEYS, "year_quarter").agg(
        *aggregates
    )
    return with_trusted_flag(totals, star.accounts, source_priority)


def filter_trusted_facts(facts: DataFrame, flagged_totals: DataFrame) -> DataFrame:
    """Keep facts whose account and period are trusted in the materialized ``judge_parts`` output."""
    trusted = flagged_totals.where("is_trusted")
    keys = ["account_key", *PERIOD_KEYS]
    filtered = lookup_join(
        facts,
        trusted,
        keys,
        "left_semi",
        spread_by=["fact_key"],
        frequency="fact_count",
    )
    return filtered.select(facts.columns)


def overlap_totals(flagged_totals: DataFrame) -> DataFrame:
    """Count and sum the kept and dropped facts per quarter, account type and source."""
    measures = []
    for outcome, condition in {
        "kept": F.col("is_trusted"),
        "dropped": ~F.col("is_trusted"),
    }.items():
        count = money.zero_if_null(F.sum(F.when(condition, F.col("fact_count"))))
        amount = money.zero_if_null(money.total(F.when(condition, F.col("amount"))))
        measures += [count.alias(f"{outcome}_count"), amount.alias(f"{outcome}_amount")]
    return flagged_totals.groupBy("year_quarter", "account_type", "source_system").agg(
        *measures
    )
