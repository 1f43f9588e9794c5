"""Plans that each run one financial analysis on a dataset's star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.star import Star
from tallyhouse.plans import sql_parts as sql
from tallyhouse.reports import analyses

_CATEGORY_YEARS = f"""(
    SELECT account_category, sum(amount) FILTER (year = 2024) AS after,
           sum(amount) FILTER (year = 2023) AS before
    FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type = 'expense' AND account_category IS NOT NULL
    GROUP BY account_category)"""


def _top_expenses_sql(group: str, condition: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC, {group})::INT AS position, {group},
       sum(amount) AS total_amount
FROM {sql.FACTS_WITH_DIMENSIONS} WHERE {condition} GROUP BY {group}
ORDER BY position"""


def quarter_profit(
    spark: SparkSession, data_dir: str, year: int = 2024, quarter: int = 1
) -> DataFrame:
    """Calculate net profit for a quarter."""
    return analyses.quarter_profit(Star.read(spark, data_dir), year, quarter)


QUARTER_PROFIT_SQL = f"""
SELECT total_revenue - total_costs AS net_profit, *
FROM (SELECT sum(amount) FILTER (account_type = 'revenue') AS total_revenue,
             sum(amount) FILTER (account_type IN ('expense', 'cogs')) AS total_costs
      FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year = 2024 AND quarter = 1)
"""


def signed_profit(
    spark: SparkSession, data_dir: str, year_quarter: str = "2024-Q1"
) -> DataFrame:
    """Calculate a quarter's profit as revenue minus all non-revenue amounts."""
    return analyses.signed_profit(Star.read(spark, data_dir), year_quarter)


SIGNED_PROFIT_SQL = f"""
SELECT sum(if(account_type = 'revenue', amount, 0)) AS revenue,
       sum(if(account_type IN ('expense', 'cogs'), amount, 0)) AS costs,
       2 * revenue - sum(amount) AS profit
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year_quarter = '2024-Q1'
"""


def period_total(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    quarter: int = 3,
    account_type: str = "revenue",
) -> DataFrame:
    """Calculate a quarter's total for one account type or for all types."""
    return analyses.period_total(
        Star.read(spark, data_dir), year, quarter, account_type
    )


PERIOD_TOTAL_SQL = f"""
SELECT sum(amount) FILTER (account_type = 'revenue' AND (year, quarter) = (2025, 3)) AS total_amount
FROM {sql.FACTS_WITH_DIMENSIONS}
"""


def monthly_revenue(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Calculate monthly revenue for a year."""
    return analyses.monthly_revenue(Star.read(spark, data_dir), year)


MONTHLY_REVENUE_SQL = f"""
SELECT year_month, month_name, sum(amount) AS revenue
FROM {sql.FACTS_WITH_ACCOUNTS} JOIN dim_date ON date_key = period_start_key
WHERE account_type = 'revenue' AND fact_financials.year = 2024 GROUP BY ALL
ORDER BY year_month
"""


def monthly_margin(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Calculate monthly profit and profit margin for a year."""
    return analyses.monthly_margin(Star.read(spark, data_dir), year)


MONTHLY_MARGIN_SQL = f"""
SELECT {sql.YEAR_MONTH} AS year_month, {sql.sum_account_types("revenue")} AS revenue,
       {sql.sum_account_types("expense", "cogs")} AS costs, revenue - costs AS profit,
       {sql.percent("profit", "revenue")} AS profit_margin_percent
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year = 2024 GROUP BY year_month
ORDER BY year_month
"""


def quarterly_revenue_change(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Calculate the quarter-over-quarter revenue change within a year."""
    return analyses.quarterly_revenue_change(Star.read(spark, data_dir), year)


QUARTERLY_REVENUE_CHANGE_SQL = f"""
SELECT year_quarter, revenue, before AS previous_quarter_revenue,
       {sql.percent("revenue - before", "before")} AS percent_change
FROM (SELECT year_quarter, sum(amount) AS revenue,
             lag(revenue) OVER (ORDER BY year_quarter) AS before
      FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type = 'revenue' AND year = 2024 GROUP BY year_quarter)
ORDER BY year_quarter
"""


def compare_quarters(
    spark: SparkSession, data_dir: str, first: str = "2024-Q1", second: str = "2024-Q2"
) -> DataFrame:
    """Compare the totals of two quarters by account type."""
    return analyses.compare_quarters(Star.read(spark, data_dir), first, second)


COMPARE_QUARTERS_SQL = f"""
SELECT account_type, sum(if(year_quarter = '2024-Q1', amount, 0)) AS q1_amount,
       sum(amount) - q1_amount AS q2_amount, q2_amount - q1_amount AS change,
       {sql.percent("change", "q1_amount")} AS percent_change
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year_quarter IN ('2024-Q1', '2024-Q2') GROUP BY account_type
"""


def category_increase(
    spark: SparkSession, data_dir: str, year: int = 2024, limit: int = 10
) -> DataFrame:
    """Return the expense categories with the largest year-over-year increases."""
    return analyses.category_increase(
        Star.read(spark, data_dir), year, year - 1, limit=limit
    )


CATEGORY_INCREASE_SQL = f"""
SELECT row_number() OVER (ORDER BY absolute_increase DESC, account_category)::INT AS position, *
FROM (SELECT account_category, after AS current_amount, coalesce(before, 0) AS previous_amount,
             after - previous_amount AS absolute_increase,
             {sql.percent("absolute_increase", "before")} AS percent_increase
      FROM {_CATEGORY_YEARS} WHERE after IS NOT NULL)
ORDER BY position LIMIT 10
"""


def top_growing_category(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the top expense category by year-over-year increase, among those in both years."""
    return analyses.top_growing_category(Star.read(spark, data_dir), year, year - 1)


TOP_GROWING_CATEGORY_SQL = f"""
SELECT account_category, after - before AS increase
FROM {_CATEGORY_YEARS} WHERE increase IS NOT NULL
ORDER BY increase DESC, account_category LIMIT 1
"""


def category_by_quarter(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Summarize a year's amounts by quarter and category."""
    return analyses.category_by_quarter(Star.read(spark, data_dir), year)


CATEGORY_BY_QUARTER_SQL = f"""
SELECT year_quarter, account_category, count(DISTINCT account_key) AS account_count,
       sum(amount) AS total_amount, avg(amount) AS avg_transaction
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year = 2024 AND account_category IS NOT NULL GROUP BY ALL
ORDER BY year_quarter, total_amount DESC, account_category
"""


def account_growth(
    spark: SparkSession, data_dir: str, account_type: str = "revenue"
) -> DataFrame:
    """Calculate the year-over-year change in each account's total."""
    return analyses.account_growth(Star.read(spark, data_dir), account_type)


ACCOUNT_GROWTH_SQL = f"""
SELECT account_name, account_type, year, sum(amount) AS yearly_total,
       lag(yearly_total) OVER (PARTITION BY account_name ORDER BY year) AS previous_year_total,
       yearly_total - previous_year_total AS growth
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type = 'revenue' GROUP BY account_name, account_type, year
ORDER BY account_name, year
"""


def largest_accounts_in_year(
    spark: SparkSession, data_dir: str, year: int = 2024, limit: int = 10
) -> DataFrame:
    """Return the largest expense accounts for a year."""
    return analyses.largest_accounts_in_year(
        Star.read(spark, data_dir), year, limit=limit
    )


LARGEST_ACCOUNTS_IN_YEAR_SQL = f"""
SELECT row_number() OVER (
           ORDER BY sum(amount) DESC, account_name, account_category)::INT AS position,
       account_name, account_category, sum(amount) AS total_expenses, count(*) AS transaction_count
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type = 'expense' AND year = 2024
GROUP BY account_name, account_category
ORDER BY position LIMIT 10
"""


def largest_accounts(
    spark: SparkSession, data_dir: str, limit: int | None = 5
) -> DataFrame:
    """Return the top expense accounts by all-time total, or all of them if ``limit`` is None."""
    return analyses.largest_accounts(Star.read(spark, data_dir), limit=limit)


LARGEST_ACCOUNTS_SQL = (
    _top_expenses_sql("account_name", "account_type = 'expense'") + " LIMIT 5"
)


def largest_categories(
    spark: SparkSession, data_dir: str, year: int = 2024, limit: int = 3
) -> DataFrame:
    """Return the largest expense categories for a year."""
    return analyses.largest_categories(Star.read(spark, data_dir), year, limit=limit)


LARGEST_CATEGORIES_SQL = (
    _top_expenses_sql("account_category", "account_type = 'expense' AND year = 2024")
    + " LIMIT 3"
)


def total_by_category(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 10, 15),
    which_year: str = "this",
    account_type: str = "revenue",
) -> DataFrame:
    """Calculate category totals for the current or previous year, relative to ``as_of``."""
    return analyses.total_by_category(
        Star.read(spark, data_dir), as_of, which_year, account_type
    )


TOTAL_BY_CATEGORY_SQL = _top_expenses_sql(
    "account_category", "account_type = 'revenue' AND year = 2025"
)
