"""The eight reporting views. Amounts stay exact and rows unsorted for downstream use."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import built_once, gathered
from tallyhouse.functions import money
from tallyhouse.functions.periods import month_label
from tallyhouse.operators.ranking import amount_desc_order, rank_rows
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize

QUARTER_COLUMNS = ("year", "quarter", "year_quarter")
MONTH_COLUMNS = ("year", "quarter", "month", "year_month", "year_quarter", "month_name")
INCOME_COLUMNS = ("fact_count", "revenue", "cogs", "expenses")
ACCOUNT_COLUMNS = ("account_name", "account_type", "account_category")
TOTAL_AND_MEAN_EXPRS = (
    "fact_count AS transaction_count",
    "total_amount",
    "double(total_amount) / fact_count AS avg_amount",
)


class RankingSpec(NamedTuple):
    """The period columns and rank column name for an account ranking."""

    period: tuple[str, ...]
    rank: str


RANKINGS = {
    "yearly": RankingSpec(("year",), "rank_in_type_year"),
    "quarterly": RankingSpec(QUARTER_COLUMNS, "rank_in_quarter"),
}


def _summarize(star: Star, *group_columns: str) -> DataFrame:
    return star.summaries(*group_columns).selectExpr(
        *group_columns,
        "account_count",
        *TOTAL_AND_MEAN_EXPRS,
        "min_amount",
        "max_amount",
    )


def monthly_summary(star: Star) -> DataFrame:
    """Return amounts and active account counts per calendar month and account type.

    Facts are grouped by a single hash of the month columns, which are joined back afterwards.
    """
    dates = star.dates.selectExpr(
        "*", f"xxhash64({', '.join(MONTH_COLUMNS)}) AS month_key"
    )
    month_lookup = F.broadcast(dates.selectExpr("month_key", *MONTH_COLUMNS).distinct())
    keyed_star = star.using(dates=dates).with_start_day("month_key")
    summary = _summarize(keyed_star, "month_key", "account_type")
    summary_columns = summary.drop("month_key", "transaction_count").columns
    return summary.join(month_lookup, "month_key").selectExpr(
        *MONTH_COLUMNS, *summary_columns
    )


def category_performance(star: Star) -> DataFrame:
    """Return amounts, account counts and fact counts per category, account type and quarter."""
    return _summarize(
        star.categorized(), "account_category", "account_type", *QUARTER_COLUMNS
    )


@built_once
def _income_aggregates() -> tuple[Column, ...]:
    return (
        F.sum("fact_count").alias("fact_count"),
        money.zero_if_null(money.sum_by_account_types("revenue")).alias("revenue"),
        money.zero_if_null(money.sum_by_account_types("cogs")).alias("cogs"),
        money.zero_if_null(money.sum_by_account_types("expense")).alias("expenses"),
    )


def aggregate_income(star: Star, *group_columns: str) -> DataFrame:
    """Compute ``INCOME_COLUMNS``, grouped by the given fact columns.

    Facts of other account types are included in ``fact_count`` but excluded from the amounts.
    """
    return (
        star.booked(*group_columns, "account_type")
        .groupBy(*group_columns)
        .agg(*_income_aggregates())
    )


def with_profit(income: DataFrame) -> DataFrame:
    """Add gross profit, net profit and margin to the output of ``aggregate_income``."""
    profits = income.selectExpr(
        "*", "revenue - cogs AS gross_profit", "revenue - cogs - expenses AS net_profit"
    )
    return profits.withColumn(
        "profit_margin_percent", money.percent("net_profit", "revenue")
    )


def profit_loss(star: Star) -> DataFrame:
    """Return revenue, costs, profit and margin per quarter."""
    return with_profit(aggregate_income(star, *QUARTER_COLUMNS)).drop("fact_count")


def _yearly_category_totals(star: Star) -> DataFrame:
    return star.categorized().totals("account_category", "account_type", "year")


def _with_yoy_growth(totals: DataFrame) -> DataFrame:
    window = Window.partitionBy("account_category", "account_type").orderBy("year")
    is_consecutive_year = F.lag("year").over(window) == F.col("year") - 1
    changes = totals.select(
        "account_category",
        "account_type",
        F.col("year").alias("current_year"),
        F.col("total_amount").alias("current_amount"),
        F.when(is_consecutive_year, F.lag("total_amount").over(window)).alias(
            "previous_amount"
        ),
    ).selectExpr(
        "*", "current_amount - coalesce(previous_amount, 0) AS absolute_growth"
    )
    growth_percent = money.percent("absolute_growth", "previous_amount")
    return changes.withColumn("growth_percent", growth_percent)


def yoy_growth(star: Star) -> DataFrame:
    """Compare each category's total with the previous calendar year, omitting the earliest year."""
    totals = _yearly_category_totals(star)
    # Referencing total_amount lets the subquery reuse the aggregation and avoid a second scan.
    first_year = totals.agg(
        F.min(F.when(F.isnotnull("total_amount"), F.col("year")))
    ).scalar()
    return _with_yoy_growth(totals).where(F.col("current_year") > first_year)


def growth_in_year(star: Star, year: int) -> DataFrame:
    """Return ``yoy_growth`` for one year, scanning older facts only if the prior year is empty."""
    two_year_totals = _yearly_category_totals(
        star.where(F.col("year").between(year - 1, year))
    )
    totals = materialize(two_year_totals, "category-years")
    is_earlier_year = F.col("year") < year
    is_first_year = (
        totals.where(is_earlier_year).isEmpty()
        and _yearly_category_totals(star.where(is_earlier_year)).isEmpty()
    )
    growth = _with_yoy_growth(totals).where(F.col("current_year") == year)
    return growth.limit(0) if is_first_year else growth


def monthly_trend(star: Star) -> DataFrame:
    """Compare each account type's monthly total with its most recent prior month with facts."""
    window = Window.partitionBy("account_type").orderBy("year", "month")
    monthly_totals = gathered(star.totals("account_type", "year", "month")).select(
        "account_type",
        "year",
        "month",
        month_label().alias("year_month"),
        F.col("total_amount").alias("month_total"),
        F.lag("total_amount").over(window).alias("prev_month_total"),
    )
    changes = monthly_totals.selectExpr(
        "*", "month_total - prev_month_total AS mom_change"
    )
    return changes.withColumn(
        "mom_change_percent", money.percent("mom_change", "prev_month_total")
    )


def totals_by_account_name(star: Star, ranking: RankingSpec) -> DataFrame:
    """Return account totals per ranking period, merging same-named accounts across sources."""
    group_columns = (*ACCOUNT_COLUMNS, *ranking.period)
    return star.totals(*group_columns).selectExpr(*group_columns, *TOTAL_AND_MEAN_EXPRS)


@built_once
def largest_account_first() -> list[Column]:
    """Return the sort order for account rankings, with tiebreakers for deterministic ranks."""
    return amount_desc_order("total_amount", "account_name", "account_category")


def _rank_accounts(star: Star, ranking: RankingSpec) -> DataFrame:
    return rank_rows(
        totals_by_account_name(star, ranking),
        ["account_type", *ranking.period],
        largest_account_first(),
        ranking.rank,
        groups_are_small=star.has_few_accounts,
    )


def accounts_ranked_yearly(star: Star) -> DataFrame:
    """Rank all accounts within each account type and year."""
    return _rank_accounts(star, RANKINGS["yearly"])


def accounts_ranked_quarterly(star: Star) -> DataFrame:
    """Rank all accounts within each account type and quarter."""
    return _rank_accounts(star, RANKINGS["quarterly"])


def wide_ledger(star: Star) -> DataFrame:
    """Return one denormalized row per fact with a matching account, source, start and end date."""
    return star.joined(*ACCOUNT_COLUMNS, "parent_account_name").select(
        "fact_key",
        *ACCOUNT_COLUMNS,
        "parent_account_name",
        "amount",
        "currency",
        "year",
        "quarter",
        "month",
        "year_quarter",
        "period_start",
        "period_end",
        "month_name",
        "year_month",
        "source_system",
        "source_record_id",
    )
