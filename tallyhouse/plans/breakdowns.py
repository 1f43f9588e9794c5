"""Plans for exact and approximate breakdowns of a dataset's profit and loss."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.star import Star
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.reports import breakdowns, currencies, estimates, timing
from tallyhouse.sources.dataset import read_table

SEARCH_TERMS = ("wages", "lease", "café", "r&d", "rd_")


def relative_period_totals(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 8, 15)
) -> DataFrame:
    """Calculate totals for last quarter, year to date and other ranges relative to ``as_of``."""
    return breakdowns.relative_period_totals(Star.read(spark, data_dir), as_of)


RELATIVE_PERIOD_TOTALS_SQL = f"""
WITH ranges(range_name, range_start, range_end) AS (VALUES
    ('last_month', DATE '2025-07-01', DATE '2025-07-31'),
    ('last_quarter', DATE '2025-04-01', DATE '2025-06-30'),
    ('last_year', DATE '2024-01-01', DATE '2024-12-31'),
    ('last_12_months', DATE '2024-08-01', DATE '2025-07-31'),
    ('quarter_to_date', DATE '2025-07-01', DATE '2025-08-15'),
    ('year_to_date', DATE '2025-01-01', DATE '2025-08-15'))
SELECT range_name, account_type, range_start, range_end, count(*) AS fact_count,
       sum(amount) AS total_amount
FROM {sql.FACTS_WITH_ACCOUNTS} JOIN dim_date ON date_key = period_start_key
JOIN ranges ON date BETWEEN range_start AND range_end GROUP BY ALL
"""


def profit_loss_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each year by type, category and account, with each row's share of its parent."""
    return breakdowns.drilldown(Star.read(spark, data_dir))


PROFIT_LOSS_DRILLDOWN_SQL = f"""
WITH lines AS (
    SELECT year,
           CASE grouping(account_category, account_name) WHEN 0 THEN 'account'
                WHEN 1 THEN 'category' ELSE 'type' END AS level,
           account_type, account_category, account_name, count(*) AS fact_count,
           sum(amount) AS total_amount
    FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY year, account_type, ROLLUP (account_category, account_name))
SELECT * EXCLUDE (whole),
       if(level = 'type', NULL, {sql.percent("total_amount", "whole")}) AS share_percent
FROM (SELECT *, sum(total_amount) OVER (PARTITION BY year, level, account_type,
                                        if(level = 'account', account_category, NULL)) AS whole
      FROM lines)
"""


def profit_loss_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly profit and loss separately for each currency."""
    return breakdowns.profit_loss_by_currency(Star.read(spark, data_dir))


PROFIT_LOSS_BY_CURRENCY_SQL = f"""
SELECT year_quarter, coalesce(nullif(upper({sql.strip("currency")}), ''), 'USD') AS currency,
       count(*) AS fact_count, {sql.sum_account_types("revenue")} AS revenue, {sql.sum_account_types("cogs")} AS cogs,
       {sql.sum_account_types("expense")} AS expenses, revenue - cogs - expenses AS net_profit,
       {sql.percent("net_profit", "revenue")} AS profit_margin_percent
FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY 1, 2
"""


def profit_loss_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly profit and loss in US dollars, at each fact's monthly exchange rate."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return currencies.converted_profit_loss(Star.read(spark, data_dir), rates)


CURRENCY_CODE = f"coalesce(nullif(upper({sql.strip('currency')}), ''), 'USD')"

PROFIT_LOSS_IN_ONE_CURRENCY_SQL = f"""
WITH rates AS (SELECT *, {CURRENCY_CODE} AS code FROM exchange_rates WHERE rate > 0),
facts AS (SELECT *, {CURRENCY_CODE} AS code FROM {sql.FACTS_WITH_ACCOUNTS}),
converted AS (
    SELECT year_quarter, account_type, (rates.year, rates.month) < (facts.year, facts.month)
               AND rate IS NOT NULL AS is_carried,
           if(facts.code = 'USD', amount, round(amount * rate, 2)) AS amount
    FROM facts LEFT JOIN rates ON rates.code = nullif(facts.code, 'USD')
     AND rates.year * 100 + rates.month <= facts.year * 100 + facts.month
    QUALIFY row_number() OVER (PARTITION BY fact_key
        ORDER BY rates.year DESC, rates.month DESC, published_at DESC, rate_id DESC) = 1)
SELECT year_quarter, count(*) AS fact_count, count(*) FILTER (is_carried) AS carried_count,
       count(*) - count(amount) AS unconverted_count, {sql.sum_account_types("revenue")} AS revenue,
       {sql.sum_account_types("cogs")} AS cogs, {sql.sum_account_types("expense")} AS expenses,
       revenue - cogs AS gross_profit, gross_profit - expenses AS net_profit,
       {sql.percent("net_profit", "revenue")} AS profit_margin_percent
FROM converted GROUP BY year_quarter
"""


def expense_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the category and account driving each quarter-over-quarter change in expenses."""
    return breakdowns.expense_change_drivers(Star.read(spark, data_dir))


EXPENSE_CHANGE_DRIVERS_SQL = f"""
WITH spent AS (
    SELECT year, quarter, year * 4 + quarter AS t, account_category, account_key, amount
    FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type = 'expense'),
quarters AS (SELECT year, quarter, t, sum(amount) AS total FROM spent GROUP BY ALL),
moves AS (
    SELECT t, account_category, account_key, sum(amount) AS account_change,
           sum(account_change) OVER (PARTITION BY t, account_category) AS category_change
    FROM (FROM spent UNION ALL SELECT * REPLACE (t + 1 AS t, -amount AS amount) FROM spent)
    GROUP BY t, account_category, account_key)
SELECT now.year, now.quarter, now.total AS expenses,
       {sql.percent("now.total - earlier.total", "earlier.total")} AS change_percent,
       account_category AS driver_category, category_change, account_key AS driver_account_key,
       account_change
FROM quarters now JOIN quarters earlier ON earlier.t = now.t - 1 JOIN moves ON moves.t = now.t
QUALIFY row_number() OVER (PARTITION BY now.t ORDER BY abs(category_change) DESC, account_category,
                           abs(account_change) DESC, account_key) = 1
"""


def recategorize_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts that the current rules would reclassify from their stored categories."""
    return breakdowns.recategorize_impact(
        Star.read(spark, data_dir), inputs.rules(spark, data_dir)
    )


RECATEGORIZE_IMPACT_SQL = f"""
SELECT year, account_type, account_category AS old_category, new_category,
       count(DISTINCT account_key) AS account_count, count(*) AS fact_count,
       sum(amount) AS moved_amount
FROM {sql.categorized("dim_account", "parent_account_name")}
JOIN fact_financials USING (account_key)
WHERE account_category IS DISTINCT FROM new_category GROUP BY ALL
"""


def search_accounts(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Search account names by substring and return each match's fact count and total amount."""
    return breakdowns.search_accounts(Star.read(spark, data_dir), terms)


SEARCH_ACCOUNTS_SQL = f"""
SELECT term, account_key, account_name, account_type, count(fact_key) AS fact_count,
       coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, unnest({list(SEARCH_TERMS)}) AS term FROM dim_account)
LEFT JOIN fact_financials USING (account_key) WHERE contains(lower(account_name), term) GROUP BY ALL
"""


def prorated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked monthly totals with totals prorated by day over each fact's period."""
    return timing.prorated_months(Star.read(spark, data_dir))


PRORATED_MONTHLY_TOTALS_SQL = f"""
WITH periods AS (
    SELECT account_type, coalesce(try_strptime(period_start_key::TEXT, '%Y%m%d')::DATE,
                                  make_date(year, month, 1)) AS first_day,
           greatest(try_strptime(period_end_key::TEXT, '%Y%m%d')::DATE - first_day, 0) + 1 AS days,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY account_type, year, month, period_start_key, period_end_key)
SELECT strftime(first_day + n::INT, '%Y-%m') AS year_month, account_type,
       sum(if(n = 0, cents, 0))::DECIMAL(30,0) * 0.01 AS booked_amount,
       sum(floor(cents * (n + 1) / days + 0.5) - floor(cents * n / days + 0.5))::BIGINT * 0.01
           AS prorated_amount
FROM (SELECT *, unnest(range(days)) AS n FROM periods) GROUP BY ALL
"""


def profit_after_close(
    spark: SparkSession, data_dir: str, closing_days: int = 45
) -> DataFrame:
    """Report the change in each quarter's profit from late-arriving facts loaded after close."""
    return timing.profit_after_close(Star.read(spark, data_dir), closing_days)


PROFIT_AFTER_CLOSE_SQL = f"""
SELECT year_quarter, sum(if(is_late, 0, signed)) AS profit_at_close,
       count(*) FILTER (is_late) AS late_facts, sum(signed) - profit_at_close AS late_change,
       sum(signed) AS net_profit, {sql.percent("late_change", "profit_at_close")} AS change_percent
FROM (SELECT year_quarter,
             fact_financials.created_at::DATE - last_day(make_date(year, quarter * 3, 1)) > 45
                 AS is_late,
             CASE WHEN account_type = 'revenue' THEN amount
                  WHEN account_type IN ('cogs', 'expense') THEN -amount ELSE 0 END AS signed
      FROM {sql.FACTS_WITH_ACCOUNTS})
GROUP BY year_quarter
"""


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active accounts per type for each month, quarter and year."""
    return estimates.estimate_active_accounts(Star.read(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and year, for use as review thresholds."""
    return estimates.estimate_amount_quantiles(Star.read(spark, data_dir))
