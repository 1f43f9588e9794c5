"""Common financial analyses, computed with exact decimal amounts.

Period and account type filters are applied before the join so they are pushed down to the scans.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import gathered
from tallyhouse.functions import money
from tallyhouse.functions.periods import month_label
from tallyhouse.operators.ranking import amount_desc_order, top_n
from tallyhouse.operators.star import Star
from tallyhouse.reports import views

COST_TYPES = ("expense", "cogs")
YEARS_BACK = {"this": 0, "last": 1}


def _filter_quarter(star: Star, year: int, quarter: int) -> Star:
    return star.where((F.col("year") == year) & (F.col("quarter") == quarter))


def quarter_profit(star: Star, year: int, quarter: int) -> DataFrame:
    """Return a quarter's net profit, which is null unless it has both revenue and costs."""
    totals = (
        _filter_quarter(star, year, quarter)
        .booked("account_type")
        .agg(
            money.sum_by_account_types("revenue").alias("total_revenue"),
            money.sum_by_account_types(*COST_TYPES).alias("total_costs"),
        )
    )
    return totals.selectExpr("total_revenue - total_costs AS net_profit", "*")


def signed_profit(star: Star, year_quarter: str) -> DataFrame:
    """Return a quarter's profit as revenue minus the amounts of all other account types."""
    amount = F.col("amount")
    signed_amount = F.when(F.col("account_type") == "revenue", amount).otherwise(
        -amount
    )
    has_facts = F.count("*") > 0
    return (
        star.in_quarters(year_quarter)
        .booked("account_type")
        .agg(
            F.when(
                has_facts, money.zero_if_null(money.sum_by_account_types("revenue"))
            ).alias("revenue"),
            F.when(
                has_facts, money.zero_if_null(money.sum_by_account_types(*COST_TYPES))
            ).alias("costs"),
            money.total(signed_amount).alias("profit"),
        )
    )


def period_total(
    star: Star, year: int, quarter: int, account_type: str | None = None
) -> DataFrame:
    """Return a quarter's total in the wide ledger, which is null if no facts match."""
    facts = (
        _filter_quarter(star, year, quarter)
        .of_type(account_type)
        .fully_linked()
        .booked()
    )
    return facts.agg(money.total().alias("total_amount"))


def monthly_revenue(star: Star, year: int) -> DataFrame:
    """Return a year's revenue per calendar month, in chronological order."""
    month_cols = ("year_month", "month_name")
    totals = (
        star.in_year(year)
        .of_type("revenue")
        .with_start_day(*month_cols)
        .totals(*month_cols)
    )
    return (
        gathered(totals)
        .selectExpr(*month_cols, "total_amount AS revenue")
        .orderBy("year_month")
    )


def monthly_margin(star: Star, year: int) -> DataFrame:
    """Return a year's revenue, costs, profit and margin per month, in chronological order."""
    monthly_profit = views.with_profit(
        views.aggregate_income(star.in_year(year), "year", "month")
    )
    margins = monthly_profit.select(
        month_label().alias("year_month"),
        "revenue",
        (F.col("cogs") + F.col("expenses")).alias("costs"),
        F.col("net_profit").alias("profit"),
        "profit_margin_percent",
    )
    return gathered(margins).orderBy("year_month")


def quarterly_revenue_change(star: Star, year: int) -> DataFrame:
    """Return the quarter-over-quarter revenue change within a year, null for its first quarter."""
    percent_change = money.percent(
        "revenue - previous_quarter_revenue", "previous_quarter_revenue"
    )
    quarter_window = Window.partitionBy("year").orderBy("year_quarter")
    quarterly_revenue = (
        star.in_year(year)
        .of_type("revenue")
        .totals("year", "year_quarter")
        .select(
            "year_quarter",
            F.col("total_amount").alias("revenue"),
            F.lag("total_amount")
            .over(quarter_window)
            .alias("previous_quarter_revenue"),
        )
    )
    return quarterly_revenue.withColumn("percent_change", percent_change).orderBy(
        "year_quarter"
    )


def _compare_periods(
    star: Star, group_col: str, period_col: str, first: object, second: object
) -> DataFrame:
    """Return each group's totals for two periods as ``before`` and ``after``, null if it has no facts."""
    return (
        star.where(F.col(period_col).isin(first, second))
        .booked(group_col, period_col)
        .groupBy(group_col)
        .agg(
            money.total(F.when(F.col(period_col) == first, F.col("amount"))).alias(
                "before"
            ),
            money.total(F.when(F.col(period_col) == second, F.col("amount"))).alias(
                "after"
            ),
        )
    )


def compare_quarters(star: Star, first: str, second: str) -> DataFrame:
    """Compare the totals of two quarters for each account type."""
    before = money.zero_if_null("before")
    after = money.zero_if_null("after")
    filtered_star = star.in_quarters(first, second)
    return _compare_periods(
        filtered_star, "account_type", "year_quarter", first, second
    ).select(
        "account_type",
        before.alias("q1_amount"),
        after.alias("q2_amount"),
        (after - before).alias("change"),
        money.percent("coalesce(after, 0) - before", "before").alias("percent_change"),
    )


def _compare_category_years(
    star: Star, year: int, previous_year: int, account_type: str
) -> DataFrame:
    filtered_star = star.of_type(account_type).categorized()
    return _compare_periods(
        filtered_star, "account_category", "year", previous_year, year
    )


def category_increase(
    star: Star,
    year: int,
    previous_year: int,
    account_type: str = "expense",
    limit: int = 10,
) -> DataFrame:
    """Return the categories with the largest increases. New categories have a baseline of zero."""
    before = money.zero_if_null("before")
    after = F.col("after")
    increases = (
        _compare_category_years(star, year, previous_year, account_type)
        .where(after.isNotNull())
        .select(
            "account_category",
            after.alias("current_amount"),
            before.alias("previous_amount"),
            (after - before).alias("absolute_increase"),
            money.percent("after - before", "before").alias("percent_increase"),
        )
    )
    return top_n(
        increases, amount_desc_order("absolute_increase", "account_category"), limit
    )


def top_growing_category(
    star: Star, year: int, previous_year: int, account_type: str = "expense"
) -> DataFrame:
    """Return the category with the largest increase among those with facts in both years."""
    return (
        _compare_category_years(star, year, previous_year, account_type)
        .select(
            "account_category", (F.col("after") - F.col("before")).alias("increase")
        )
        .where(F.isnotnull("increase"))
        .orderBy(F.desc("increase"), "account_category")
        .limit(1)
    )


def category_by_quarter(star: Star, year: int) -> DataFrame:
    """Summarize a year by quarter and category across account types, in quarter order, largest first."""
    group_cols = ("year_quarter", "account_category")
    quarterly_summary = (
        star.in_year(year)
        .categorized()
        .summaries(*group_cols)
        .select(
            *group_cols,
            "account_count",
            "total_amount",
            money.mean().alias("avg_transaction"),
        )
    )
    return quarterly_summary.orderBy(
        "year_quarter", F.desc("total_amount"), "account_category"
    )


def account_growth(star: Star, account_type: str = "revenue") -> DataFrame:
    """Compare each account name's yearly total with its most recent prior year that has facts."""
    year_window = Window.partitionBy("account_name", "account_type").orderBy("year")
    return (
        star.of_type(account_type)
        .totals("account_name", "account_type", "year")
        .select(
            "account_name",
            "account_type",
            "year",
            F.col("total_amount").alias("yearly_total"),
            F.lag("total_amount").over(year_window).alias("previous_year_total"),
        )
        .withColumn("growth", F.col("yearly_total") - F.col("previous_year_total"))
        .orderBy("account_name", "year")
    )


def largest_accounts_in_year(
    star: Star, year: int, account_type: str = "expense", limit: int = 10
) -> DataFrame:
    """Return a year's largest accounts, grouped by name and category."""
    totals = (
        star.in_year(year)
        .of_type(account_type)
        .totals("account_name", "account_category")
    )
    column_renames = {
        "total_amount": "total_expenses",
        "fact_count": "transaction_count",
    }
    return top_n(totals, views.largest_account_first(), limit).withColumnsRenamed(
        column_renames
    )


def _top_groups(star: Star, group_col: str, limit: int | None) -> DataFrame:
    totals = star.fully_linked().totals(group_col).drop("fact_count")
    sort_order = amount_desc_order("total_amount", group_col)
    return top_n(
        totals, sort_order, limit, rows_are_few=limit is None and star.has_few_accounts
    )


def largest_accounts(
    star: Star, account_type: str = "expense", limit: int | None = 5
) -> DataFrame:
    """Rank the wide ledger's account names by all-time total. ``limit=None`` returns all."""
    return _top_groups(star.of_type(account_type), "account_name", limit)


def largest_categories(
    star: Star, year: int, account_type: str = "expense", limit: int | None = 3
) -> DataFrame:
    """Rank the wide ledger's categories by their total for a year. ``limit=None`` returns all."""
    return _top_groups(
        star.in_year(year).of_type(account_type), "account_category", limit
    )


def total_by_category(
    star: Star, as_of: date, which_year: str = "this", account_type: str = "revenue"
) -> DataFrame:
    """Return category totals for 'this' or 'last' year, relative to ``as_of`` rather than today."""
    if which_year not in YEARS_BACK:
        raise ValueError(f"which_year must be 'this' or 'last', not {which_year!r}")
    return largest_categories(
        star, as_of.year - YEARS_BACK[which_year], account_type, None
    )
