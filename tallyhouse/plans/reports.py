"""Plans for the standard reports and the dashboard, built on a dataset's star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.star import Star
from tallyhouse.plans import sql_parts as sql
from tallyhouse.reports import dashboard, standard, views

_MEASURES = """sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_amount,
       min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount"""

_QUARTERS = f"""(
    SELECT year, quarter, year_quarter, {sql.sum_account_types("revenue")} AS revenue,
           {sql.sum_account_types("cogs")} AS cogs, {sql.sum_account_types("expense")} AS expenses,
           revenue - cogs AS gross_profit, gross_profit - expenses AS net_profit,
           {sql.percent("net_profit", "revenue")} AS profit_margin_percent
    FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY year, quarter, year_quarter)"""


def _truncate_sql(text: str, width: int) -> str:
    return f"if(length({text}) > {width}, {text}[:{width}] || '...', {text})"


def monthly_report(
    spark: SparkSession, data_dir: str, year: int = 0, account_type: str = ""
) -> DataFrame:
    """Summarise amounts and active accounts per month and account type."""
    return standard.monthly_report(Star.read(spark, data_dir), year, account_type)


MONTHLY_REPORT_SQL = f"""
SELECT d.year, d.quarter, d.month, year_month, d.year_quarter, month_name, account_type,
       count(DISTINCT account_key) AS account_count, {_MEASURES}
FROM {sql.FACTS_WITH_ACCOUNTS} JOIN dim_date d ON date_key = period_start_key
GROUP BY ALL
ORDER BY d.year DESC, d.month DESC, account_type
"""


def category_report(
    spark: SparkSession, data_dir: str, account_type: str = ""
) -> DataFrame:
    """Summarise amounts, account counts and transaction counts per category and quarter."""
    return standard.category_report(Star.read(spark, data_dir), account_type)


CATEGORY_REPORT_SQL = f"""
SELECT account_category, account_type, year, quarter, year_quarter,
       count(DISTINCT account_key) AS account_count, count(*) AS transaction_count, {_MEASURES}
FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_category IS NOT NULL
GROUP BY ALL
ORDER BY total_amount DESC, account_category, account_type, year_quarter
"""


def profit_loss_report(spark: SparkSession, data_dir: str, year: int = 0) -> DataFrame:
    """Report revenue, costs, profit and margin per quarter."""
    return standard.profit_loss_report(Star.read(spark, data_dir), year)


PROFIT_LOSS_REPORT_SQL = f"""
SELECT year, quarter, year_quarter, COLUMNS(* EXCLUDE (year, quarter, year_quarter))::DOUBLE
FROM {_QUARTERS}
ORDER BY year DESC, quarter DESC
"""


def yoy_report(spark: SparkSession, data_dir: str, year: int = 0) -> DataFrame:
    """Report each category's year-over-year growth."""
    return standard.yoy_report(Star.read(spark, data_dir), year)


YOY_REPORT_SQL = f"""
WITH yearly AS (
    SELECT account_category, account_type, year, sum(amount) AS total FROM {sql.FACTS_WITH_ACCOUNTS}
    WHERE account_category IS NOT NULL GROUP BY ALL),
earlier AS (SELECT account_category, account_type, year + 1 AS year, total AS before FROM yearly)
SELECT account_category, account_type, year AS current_year, total::DOUBLE AS current_amount,
       before::DOUBLE AS previous_amount, (total - coalesce(before, 0))::DOUBLE AS absolute_growth,
       {sql.percent("total - before", "before")} AS growth_percent
FROM yearly LEFT JOIN earlier USING (account_category, account_type, year)
WHERE year > (SELECT min(year) FROM yearly)
ORDER BY year DESC, growth_percent DESC NULLS LAST, account_category, account_type
"""


def trend_report(
    spark: SparkSession, data_dir: str, year: int = 0, account_type: str = ""
) -> DataFrame:
    """Report each account type's monthly total and month-over-month change."""
    return standard.trend_report(Star.read(spark, data_dir), year, account_type)


TREND_REPORT_SQL = f"""
SELECT account_type, year, month, {sql.YEAR_MONTH} AS year_month, total::DOUBLE AS month_total,
       before::DOUBLE AS prev_month_total, (total - before)::DOUBLE AS mom_change,
       {sql.percent("total - before", "before")} AS mom_change_percent
FROM (SELECT account_type, year, month, sum(amount) AS total,
             lag(total) OVER (PARTITION BY account_type ORDER BY year, month) AS before
      FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY account_type, year, month)
ORDER BY year DESC, month DESC, account_type
"""


def rank_accounts_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every account within its type and year, with no top-N limit."""
    return views.accounts_ranked_yearly(Star.read(spark, data_dir))


RANK_ACCOUNTS_YEARLY_SQL = f"""
SELECT account_name, account_type, account_category, year, count(*) AS transaction_count,
       sum(amount) AS total_amount, avg(amount) AS avg_amount,
       row_number() OVER (PARTITION BY account_type, year
           ORDER BY total_amount DESC, account_name, account_category) AS rank_in_type_year
FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY account_name, account_type, account_category, year
"""


def rank_accounts_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every account within its type and quarter, with no top-N limit."""
    return views.accounts_ranked_quarterly(Star.read(spark, data_dir))


RANK_ACCOUNTS_QUARTERLY_SQL = f"""
SELECT account_name, account_type, account_category, year, quarter, year_quarter,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       row_number() OVER (PARTITION BY account_type, year_quarter
           ORDER BY total_amount DESC, account_name, account_category) AS rank_in_quarter
FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY account_name, account_type, account_category, year, quarter, year_quarter
"""


def top_accounts_yearly(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    year: int = 0,
    account_type: str = "",
) -> DataFrame:
    """Return the top accounts by total amount for each type and year."""
    return standard.top_accounts(
        Star.read(spark, data_dir), "yearly", limit, year, account_type
    )


TOP_ACCOUNTS_YEARLY_SQL = f"""
SELECT * REPLACE (total_amount::DOUBLE AS total_amount, rank_in_type_year::INT AS rank_in_type_year)
FROM ({RANK_ACCOUNTS_YEARLY_SQL}) WHERE rank_in_type_year <= 10
ORDER BY year DESC, total_amount DESC, account_type, rank_in_type_year
"""


def top_accounts_quarterly(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    year: int = 0,
    account_type: str = "",
) -> DataFrame:
    """Return the top accounts by total amount for each type and quarter."""
    return standard.top_accounts(
        Star.read(spark, data_dir), "quarterly", limit, year, account_type
    )


TOP_ACCOUNTS_QUARTERLY_SQL = f"""
SELECT * REPLACE (total_amount::DOUBLE AS total_amount, rank_in_quarter::INT AS rank_in_quarter)
FROM ({RANK_ACCOUNTS_QUARTERLY_SQL}) WHERE rank_in_quarter <= 10
ORDER BY year DESC, total_amount DESC, account_type, year_quarter, rank_in_quarter
"""


def wide_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide row per fact for ad hoc queries."""
    return standard.ledger_report(Star.read(spark, data_dir))


WIDE_LEDGER_SQL = """
SELECT fact_key, account_name, account_type, account_category, parent_account_name,
       amount, currency,
       f.year, f.quarter, f.month, f.year_quarter, starts.date AS period_start,
       ends.date AS period_end, starts.month_name, starts.year_month, source_name AS source_system,
       source_record_id
FROM fact_financials f JOIN dim_account USING (account_key) JOIN dim_source USING (source_key)
JOIN dim_date starts ON starts.date_key = period_start_key
JOIN dim_date ends ON ends.date_key = period_end_key
ORDER BY period_start DESC, account_name, fact_key
"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's profit and trends, and every year's top accounts, in one table."""
    return dashboard.overview(Star.read(spark, data_dir)).as_one_table()


DASHBOARD_OVERVIEW_SQL = f"""
SELECT 'profit_loss' AS section, year_quarter AS period,
       unnest(['revenue', 'cogs', 'expenses', 'gross_profit', 'net_profit']) AS label,
       0 AS position, unnest([revenue, cogs, expenses, gross_profit, net_profit]) AS amount,
       unnest([NULL, NULL, NULL, NULL, profit_margin_percent]) AS percent
FROM ({PROFIT_LOSS_REPORT_SQL}) WHERE year = (SELECT max(year) FROM fact_financials)
UNION ALL
SELECT 'trends', year_month, account_type, 0, month_total, mom_change_percent
FROM ({TREND_REPORT_SQL}) WHERE year = (SELECT max(year) FROM fact_financials)
UNION ALL
SELECT if(account_type = 'expense', 'top_expenses', 'top_revenue'), year::TEXT, account_name,
       rank_in_type_year, total_amount, NULL
FROM ({TOP_ACCOUNTS_YEARLY_SQL})
WHERE account_type IN ('expense', 'revenue') AND rank_in_type_year <= 5
"""


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for quarterly profit and the latest year's top accounts and revenue."""
    return dashboard.charts(Star.read(spark, data_dir))


DASHBOARD_CHARTS_SQL = f"""
SELECT 'profit_loss' AS chart, position, unnest(['Revenue', 'Expenses', 'Net Profit']) AS series,
       year_quarter AS label, unnest([revenue, expenses, net_profit]) AS value
FROM (SELECT *, row_number() OVER (ORDER BY year DESC, quarter DESC)::INT AS position
      FROM ({PROFIT_LOSS_REPORT_SQL}))
UNION ALL
SELECT if(account_type = 'expense', 'top_expenses', 'top_revenue'), rank_in_type_year, 'amount',
       {_truncate_sql("account_name", 20)}, total_amount
FROM ({TOP_ACCOUNTS_YEARLY_SQL})
WHERE account_type IN ('expense', 'revenue') AND rank_in_type_year <= 5
  AND year = (SELECT max(year) FROM {sql.FACTS_WITH_ACCOUNTS})
UNION ALL
SELECT 'revenue_trend', row_number() OVER (ORDER BY month)::INT, 'Revenue', year_month, month_total
FROM ({TREND_REPORT_SQL})
WHERE account_type = 'revenue' AND year = (SELECT max(year) FROM {sql.FACTS_WITH_ACCOUNTS})
"""


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four headline metrics and their display labels."""
    return dashboard.headline_metrics(Star.read(spark, data_dir))


HEADLINE_METRICS_SQL = f"""
SELECT earned::DOUBLE AS total_revenue, kept::DOUBLE AS total_profit,
       spent::DOUBLE AS total_expenses,
       margin AS latest_margin_percent, printf('$%,d', round(earned)::BIGINT) AS revenue_label,
       printf('$%,d', round(kept)::BIGINT) AS profit_label,
       printf('$%,d', round(spent)::BIGINT) AS expenses_label,
       round(margin::DECIMAL(38,2), 1) || '%' AS margin_label
FROM (SELECT coalesce(sum(revenue), 0) AS earned, coalesce(sum(net_profit), 0) AS kept,
             coalesce(sum(expenses), 0) AS spent,
             coalesce(last(profit_margin_percent ORDER BY year, quarter), 0) AS margin
      FROM {_QUARTERS})
"""


def expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six expense categories by peak quarter, with their all-time expense share."""
    return dashboard.expense_share(Star.read(spark, data_dir))


EXPENSE_SHARE_SQL = f"""
SELECT row_number() OVER (ORDER BY max(total) DESC, account_category)::INT AS position,
       account_category, {_truncate_sql("account_category", 25)} AS label,
       sum(total)::DOUBLE AS total_amount,
       floor(sum(total) * 100 / nullif(sum(sum(total)) OVER (), 0) + 0.5)::BIGINT AS share_percent
FROM (SELECT account_category, year, quarter, sum(amount) AS total FROM {sql.FACTS_WITH_ACCOUNTS}
      WHERE account_type = 'expense' AND account_category IS NOT NULL GROUP BY ALL)
GROUP BY account_category QUALIFY position <= 6
ORDER BY position
"""
