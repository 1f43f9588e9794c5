"""Profit and loss cut by date range, level of detail, currency, month and cause."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all, with_columns_once
from tallyhouse.functions import money, periods
from tallyhouse.operators.categories import CategoryRules, categorize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.reports import views
from tallyhouse.sources.scratch import Scratch, materialize


def relative_date_ranges(as_of: date) -> dict[str, tuple[date, date]]:
    """The first and last day of 'last quarter', 'year to date' and the like, seen from a date."""

    def months_back(count: int) -> date:
        year, month = divmod(as_of.year * 12 + as_of.month - 1 - count, 12)
        return date(year, month + 1, 1)

    def whole_months(skipped: int, length: int) -> tuple[date, date]:
        return months_back(skipped + length), months_back(skipped) - timedelta(days=1)

    into_quarter = (as_of.month - 1) % 3
    into_year = as_of.month - 1
    return {
        "last_month": whole_months(0, 1),
        "last_quarter": whole_months(into_quarter, 3),
        "last_year": whole_months(into_year, 12),
        "last_12_months": whole_months(0, 12),
        "quarter_to_date": (months_back(into_quarter), as_of),
        "year_to_date": (months_back(into_year), as_of),
    }


def relative_period_totals(star: Star, as_of: date) -> DataFrame:
    """Each account type's total in each of the ``relative_ranges``, by the day a fact starts on.

    The ranges overlap. Each day is labelled with the list of its ranges, facts are totalled once
    per list, and only those few totals are then copied to every range.
    """
    bounds = relative_date_ranges(as_of)
    names = F.array(
        *[F.when(F.col("date").between(*span), name) for name, span in bounds.items()]
    )
    days = star.dates.withColumn("ranges", F.concat_ws(",", names)).where(
        F.col("ranges") != ""
    )

    def bound(side: int) -> Column:
        asked = F.col("range_name")
        return F.coalesce(
            *[F.when(asked == name, span[side]) for name, span in bounds.items()]
        )

    return (
        star.starting_between(min(first for first, _ in bounds.values()), as_of)
        .using(dates=days)
        .with_start_day("ranges")
        .totals("ranges", "account_type")
        .withColumn("range_name", F.explode(F.split("ranges", ",")))
        .withColumns({"range_start": bound(0), "range_end": bound(1)})
        .groupBy("range_name", "account_type", "range_start", "range_end")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def drilldown(star: Star) -> DataFrame:
    """Each year by account type, category and account, with every line's share of the one above.

    Facts are read once. One category may hold most accounts, so the total above a line comes from
    a ``lookup`` rather than from a window over its siblings.
    """
    scratch = Scratch(star.facts.sparkSession, "drilldown")
    by_type = ["year", "account_type"]
    by_category = [*by_type, "account_category"]
    sums = [F.sum(name).alias(name) for name in ("total_amount", "fact_count")]
    accounts = scratch.keep(star.totals(*by_category, "account_name"))
    categories = scratch.keep(accounts.groupBy(by_category).agg(*sums))
    types = categories.groupBy(by_type).agg(*sums)

    def with_share(lines: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
        # As part of a struct, a null category is equal to itself.
        line_above = F.struct(*keys).alias("line_above")
        wholes = above.select(line_above, F.col("total_amount").alias("whole"))
        share = money.percent("total_amount", "whole")
        joined = lookup_join(lines.select("*", line_above), wholes, "line_above")
        return joined.withColumn("share_percent", share).drop("line_above", "whole")

    levels = {
        "type": types,
        "category": with_share(categories, types, by_type),
        "account": with_share(accounts, categories, by_category),
    }
    lines = [rows.withColumn("level", F.lit(level)) for level, rows in levels.items()]
    return union_all(lines, fill_missing=True).select(
        "year",
        "level",
        "account_type",
        "account_category",
        "account_name",
        "fact_count",
        "total_amount",
        "share_percent",
    )


def profit_loss_by_currency(star: Star) -> DataFrame:
    """Quarterly profit and loss per currency. Case and padding are ignored; empty means USD."""
    lines = (
        views.aggregate_income(star, "year_quarter", "currency")
        .groupBy("year_quarter", money.normalize_currency_code().alias("currency"))
        .agg(*[F.sum(name).alias(name) for name in views.INCOME_COLUMNS])
    )
    return views.with_profit(lines).drop("gross_profit")


def monthly_statements(star: Star) -> DataFrame:
    """Each month's lines and net profit, with the year to date and the same month a year before."""
    amount = F.col("total_amount")
    own_line = F.struct(
        F.col("account_type").alias("section"), "account_category", amount
    )
    profit_line = F.struct(
        F.lit("net_profit").alias("section"),
        F.lit(None).cast("string").alias("account_category"),
        F.when(F.col("account_type") == "revenue", amount)
        .otherwise(-amount)
        .alias("total_amount"),
    )
    lines = (
        star.of_type("revenue", "cogs", "expense")
        .totals("year", "month", "account_type", "account_category")
        .select("year", "month", F.inline(F.array(own_line, profit_line)))
        .groupBy("section", "account_category", "year", "month")
        .agg(F.sum("total_amount").alias("amount"))
    )
    line = ["section", "account_category"]
    this_year = Window.partitionBy(*line, "year").orderBy("month")
    a_year_before = (
        Window.partitionBy(line).orderBy(periods.month_index()).rangeBetween(-12, -12)
    )
    return lines.withColumn(
        "prior_year_amount", F.sum("amount").over(a_year_before)
    ).select(
        periods.month_label().alias("year_month"),
        *line,
        "amount",
        F.sum("amount").over(this_year).alias("year_to_date"),
        "prior_year_amount",
    )


def expense_change_drivers(star: Star) -> DataFrame:
    """Each quarter's change in expenses, and the category and the account in it that moved most.

    An account's quarter is entered twice: as its own total, and as the next quarter's previous
    one. The winners then fall out of two aggregations, with no join and no sort of a whole quarter.
    """
    amount = F.col("amount")
    now = periods.quarter_index()
    no_amount = F.when(F.lit(False), amount)
    entries = F.array(
        F.struct(
            now.alias("number"), amount.alias("current"), no_amount.alias("previous")
        ),
        F.struct(
            (now + 1).alias("number"),
            no_amount.alias("current"),
            amount.alias("previous"),
        ),
    )
    sums = [money.total(name).alias(name) for name in ("current", "previous")]
    change = (money.zero_if_null("current") - money.zero_if_null("previous")).alias(
        "change"
    )

    def moved_most(key: str, *details: str) -> Column:
        order = F.struct(-F.abs(change), F.isnull(key), key)
        return F.min_by(F.struct(F.col(key).alias("key"), change, *details), order)

    quarters = (
        star.of_type("expense")
        .booked("year", "quarter", "account_category")
        .select("account_category", "account_key", F.inline(entries))
        .groupBy("number", "account_category", "account_key")
        .agg(*sums)
        .groupBy("number", "account_category")
        .agg(*sums, moved_most("account_key").alias("account"))
        .groupBy("number")
        .agg(*sums, moved_most("account_category", "account").alias("category"))
    )
    year, quarter = periods.year_and_quarter(F.col("number"))
    return quarters.dropna(subset=["current", "previous"]).select(
        year.alias("year"),
        quarter.alias("quarter"),
        F.col("current").alias("expenses"),
        money.percent("current - previous", "previous").alias("change_percent"),
        F.col("category.key").alias("driver_category"),
        F.col("category.change").alias("category_change"),
        F.col("category.account.key").alias("driver_account_key"),
        F.col("category.account.change").alias("account_change"),
    )


def recategorize_impact(star: Star, rules: CategoryRules) -> DataFrame:
    """How much money would move between categories if the rules replaced the stored ones."""
    stored = star.accounts.withColumnRenamed("account_category", "old_category")
    proposed = categorize(stored, rules)
    changed = proposed.withColumnRenamed("account_category", "new_category").where(
        ~F.col("old_category").eqNullSafe(F.col("new_category"))
    )
    groups = ("year", "account_type", "old_category", "new_category")
    return (
        star.using(accounts=changed)
        .summaries(*groups)
        .select(
            *groups,
            "account_count",
            "fact_count",
            F.col("total_amount").alias("moved_amount"),
        )
    )


def search_accounts(star: Star, terms: Sequence[str]) -> DataFrame:
    """Each term's accounts and what was booked on them. Terms are literal text, in any case."""
    wanted = F.lit(list(dict.fromkeys(terms))).cast("array<string>")
    found = F.filter(wanted, lambda term: F.col("lowered").contains(F.lower(term)))
    lowered = with_columns_once(star.accounts, lowered=F.lower("account_name"))
    searched = lowered.select(
        "account_key", "account_name", "account_type", found.alias("terms")
    )
    # Once stored, the matches have a known size, and a few of them are broadcast to the facts.
    matches = materialize(searched.where(F.size("terms") > 0), "matches")
    booked = star.using(accounts=matches).totals("account_key")
    return matches.join(booked, "account_key", "left").select(
        F.explode("terms").alias("term"),
        "account_key",
        "account_name",
        "account_type",
        money.zero_if_null("fact_count").alias("fact_count"),
        money.zero_if_null("total_amount").alias("total_amount"),
    )
