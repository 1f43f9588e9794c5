"""Plans that initialize, query and maintain a warehouse built on a dataset's star schema."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import closing, lifecycle, upkeep
from tallyhouse.operators.facts import ENTRY_KEY_COLUMNS
from tallyhouse.operators.overlap import SOURCE_PRIORITY
from tallyhouse.operators.star import Star
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.breakdowns import CURRENCY_CODE
from tallyhouse.reports import catalog
from tallyhouse.reports.questions import DEFAULT_TOP_N, answer_questions
from tallyhouse.sources.dataset import literal_table, read_table

DRILLDOWN_QUESTIONS = (
    "What were payroll expenses in 2024?",
    "Show marketing expenses by quarter",
    "Top 5 travel expense accounts last year",
    "Which month had the highest revenue in 2024?",
    "Which 3 quarters had the lowest profit?",
    "Which month had the highest technology expenses this year?",
    "What were spaceship expenses?",
)

# Ranking in the query lets Spark keep only the top N rows. The view's rank covers every account.
TOP_EXPENSES_AGAINST_REVENUE = """
WITH expenses AS (
    SELECT year, year_quarter, account_name, account_category, total_amount,
           row_number() OVER (PARTITION BY year_quarter ORDER BY total_amount DESC, account_name,
                              account_category NULLS LAST) AS rank_in_quarter
    FROM v_top_accounts_quarterly WHERE year = :year AND account_type = 'expense')
SELECT year_quarter, rank_in_quarter, account_name, account_category, total_amount, revenue,
       percent_of(total_amount, revenue) AS percent_of_revenue
FROM expenses JOIN v_profit_loss USING (year, year_quarter) WHERE rank_in_quarter <= :places
ORDER BY year_quarter, rank_in_quarter
"""


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing tables in a warehouse holding only the star schema, and list all tables."""
    return lifecycle.initialize(inputs.copy_star_warehouse(spark, data_dir))


INIT_WAREHOUSE_SQL = """
SELECT 'load_runs' AS table_name, true AS was_created, 0::BIGINT AS row_count
UNION ALL SELECT 'dim_account', false, count(*) FROM dim_account
UNION ALL SELECT 'dim_date', false, count(*) FROM dim_date
UNION ALL SELECT 'dim_source', false, count(*) FROM dim_source
UNION ALL SELECT 'fact_financials', false, count(*) FROM fact_financials
"""


def recreate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the eight reporting views and verify that each can be queried."""
    return catalog.recreate_views(Star.read(spark, data_dir))


RECREATE_VIEWS_SQL = f"""
WITH yearly AS (
    SELECT account_category, account_type, year, sum(amount) AS amount FROM {sql.FACTS_WITH_ACCOUNTS}
    WHERE account_category IS NOT NULL GROUP BY ALL),
lines(view_name, amount) AS (
    SELECT 'v_monthly_summary', sum(amount)
    FROM {sql.FACTS_WITH_ACCOUNTS} JOIN dim_date ON date_key = period_start_key GROUP BY year_month, account_type
    UNION ALL SELECT 'v_category_performance', sum(amount) FROM {sql.FACTS_WITH_ACCOUNTS}
    WHERE account_category IS NOT NULL GROUP BY account_category, account_type, year_quarter
    UNION ALL SELECT 'v_profit_loss', {sql.sum_account_types("revenue")} - {sql.sum_account_types("cogs", "expense")}
    FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY year_quarter
    UNION ALL SELECT 'v_yoy_growth', yearly.amount - coalesce(earlier.amount, 0)
    FROM yearly LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) earlier
    USING (account_category, account_type, year) WHERE year > (SELECT min(year) FROM yearly)
    UNION ALL SELECT 'v_top_accounts_yearly', sum(amount) FROM {sql.FACTS_WITH_ACCOUNTS}
    GROUP BY account_name, account_type, account_category, year
    UNION ALL SELECT 'v_top_accounts_quarterly', sum(amount) FROM {sql.FACTS_WITH_ACCOUNTS}
    GROUP BY account_name, account_type, account_category, year_quarter
    UNION ALL SELECT 'v_trend_analysis', sum(amount) FROM {sql.FACTS_WITH_ACCOUNTS}
    GROUP BY account_type, year, month
    UNION ALL SELECT 'v_ai_financial_data', amount FROM {sql.FACTS_WITH_DIMENSIONS}
    UNION ALL SELECT unnest({list(catalog.VIEWS)}), NULL)
SELECT view_name, count(amount) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM lines GROUP BY view_name
"""


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    query: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL on the tables and views; by default, compare 2024's top expenses to revenue."""
    if query is None:
        query = TOP_EXPENSES_AGAINST_REVENUE
        parameters = parameters or {"year": 2024, "places": 3}
    return catalog.query(Star.read(spark, data_dir), query, parameters)


QUERY_WAREHOUSE_SQL = f"""
WITH expenses AS (
    SELECT year_quarter, account_name, account_category, sum(amount) AS total_amount
    FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year = 2024 AND account_type = 'expense' GROUP BY ALL),
quarters AS (
    SELECT year_quarter, {sql.sum_account_types("revenue")} AS revenue
    FROM {sql.FACTS_WITH_ACCOUNTS} WHERE year = 2024 GROUP BY ALL)
SELECT year_quarter,
       row_number() OVER (PARTITION BY year_quarter
           ORDER BY total_amount DESC, account_name, account_category)::INT AS rank_in_quarter,
       account_name, account_category, total_amount, revenue,
       {sql.percent("total_amount", "revenue")} AS percent_of_revenue
FROM expenses JOIN quarters USING (year_quarter) QUALIFY rank_in_quarter <= 3
ORDER BY year_quarter, rank_in_quarter
"""


def answer_question(
    spark: SparkSession, data_dir: str, list_length: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return an answer or failure reason for each natural-language question in the dataset."""
    questions_df = read_table(spark, data_dir, "questions")
    answers_df = answer_questions(Star.read(spark, data_dir), questions_df, list_length)
    return answers_df.drop("category", "repairs")


def answer_drilldown_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = DRILLDOWN_QUESTIONS,
    as_of: date = date(2025, 10, 15),
) -> DataFrame:
    """Answer questions that may filter by category or rank months and quarters. IDs start at 1."""
    rows = [
        (question_id, question, as_of)
        for question_id, question in enumerate(questions, 1)
    ]
    questions_df = literal_table(spark, schemas.QUESTIONS, rows)
    return answer_questions(Star.read(spark, data_dir), questions_df).drop("repairs")


ANSWER_DRILLDOWN_QUESTIONS_SQL = f"""
WITH ledger AS (
    SELECT account_type AS measure, account_category AS category, account_name AS label, year,
           year || '-Q' || quarter AS in_quarter, {sql.YEAR_MONTH} AS in_month, amount
    FROM {sql.FACTS_WITH_DIMENSIONS}),
spent AS (FROM ledger WHERE measure = 'expense'),
answers(question_id, measure, category, period, label, position, amount) AS (
    SELECT 1, 'expense', 'Payroll & Compensation', '2024', NULL, NULL, sum(amount)
    FROM spent WHERE category = 'Payroll & Compensation' AND year = 2024
    UNION ALL SELECT 2, measure, category, in_quarter, NULL, NULL, sum(amount)
    FROM spent WHERE category = 'Marketing & Advertising' GROUP BY 2, 3, 4
    UNION ALL SELECT 3, measure, category, '2024', label,
        row_number() OVER (ORDER BY sum(amount) DESC, label) AS place, sum(amount)
    FROM spent WHERE category = 'Travel & Entertainment' AND year = 2024
    GROUP BY 2, 3, 5 QUALIFY place <= 5
    UNION ALL SELECT 4, measure, NULL, in_month, NULL,
        row_number() OVER (ORDER BY sum(amount) DESC, in_month) AS place, sum(amount)
    FROM ledger WHERE measure = 'revenue' AND year = 2024 GROUP BY 2, 4 QUALIFY place = 1
    UNION ALL SELECT 5, 'profit', NULL, in_quarter, NULL,
        row_number() OVER (ORDER BY profit, in_quarter) AS place, profit
    FROM (SELECT in_quarter, sum(if(measure = 'revenue', amount, -amount)) AS profit FROM ledger
          WHERE measure IN ('revenue', 'cogs', 'expense') GROUP BY ALL) QUALIFY place <= 3
    UNION ALL SELECT 6, measure, category, in_month, NULL,
        row_number() OVER (ORDER BY sum(amount) DESC, in_month) AS place, sum(amount)
    FROM spent WHERE category = 'Technology & IT' AND year = 2025
    GROUP BY 2, 3, 4 QUALIFY place = 1)
SELECT * REPLACE (question_id::BIGINT AS question_id, position::INT AS position) FROM answers
UNION ALL BY NAME SELECT 7 AS question_id, 'unknown word: spaceship' AS reason
"""


def deduplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table without duplicates from repeated loads, and return the retained rows."""
    deduped_df = upkeep.deduplicate_facts(
        inputs.copy_star_warehouse(spark, data_dir, "fact_financials")
    )
    return deduped_df.select(
        "fact_key",
        "account_key",
        *ENTRY_KEY_COLUMNS,
        "amount",
        "removed_count",
        "removed_amount",
    )


DEDUPLICATE_FACTS_SQL = """
SELECT fact_key, account_key, period_start_key, period_end_key, source_record_id, amount,
       count(*) OVER entry - 1 AS removed_count, sum(amount) OVER entry - amount AS removed_amount
FROM fact_financials
WINDOW entry AS (PARTITION BY account_key, period_start_key, period_end_key, source_record_id)
QUALIFY row_number() OVER (entry ORDER BY created_at DESC, fact_key DESC) = 1
"""


def resolve_source_overlap(
    spark: SparkSession, data_dir: str, source_order: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Write a ledger deduplicated by source priority, and return kept and dropped totals."""
    warehouse = inputs.copy_star_warehouse(
        spark, data_dir, "fact_financials", "dim_account"
    )
    return upkeep.resolve_source_overlap(warehouse, source_order)


IS_TRUSTED = f"""rank() OVER (
    PARTITION BY period_start_key, period_end_key, account_type, lower({sql.strip("account_name")})
    ORDER BY source_system <> 'quickbooks', source_system <> 'rootfi', source_system) = 1"""

RESOLVE_SOURCE_OVERLAP_SQL = f"""
WITH judged AS (SELECT *, {IS_TRUSTED} AS kept FROM {sql.FACTS_WITH_ACCOUNTS})
SELECT year_quarter, account_type, source_system, count(*) FILTER (kept) AS kept_count,
       sum(if(kept, amount, 0)) AS kept_amount, count(*) FILTER (NOT kept) AS dropped_count,
       sum(if(kept, 0, amount)) AS dropped_amount
FROM judged GROUP BY ALL
"""


def close_group_books(
    spark: SparkSession, data_dir: str, source_order: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Write a consolidated USD ledger and its excluded rows; return each stage's profit impact."""
    warehouse = inputs.copy_star_warehouse(
        spark, data_dir, "fact_financials", "dim_account"
    )
    rates = read_table(spark, data_dir, "exchange_rates")
    return closing.close_books(warehouse, rates, source_order)


CLOSING_STAGES = "\n    UNION ALL ".join(
    f"SELECT {step} AS step, year_quarter, account_type, amount FROM {stage}"
    for step, stage in enumerate(closing.STAGES, 1)
)

CLOSE_GROUP_BOOKS_SQL = f"""
WITH booked AS (
    SELECT facts.*, account_type, account_name, source_system, {CURRENCY_CODE} AS code
    FROM fact_financials facts LEFT JOIN dim_account USING (account_key)),
matched AS (FROM booked WHERE account_type IS NOT NULL),
deduplicated AS (
    FROM matched QUALIFY 1 = row_number() OVER (
        PARTITION BY account_key, period_start_key, period_end_key, source_record_id
        ORDER BY created_at DESC, fact_key DESC)),
single_source AS (FROM deduplicated QUALIFY {IS_TRUSTED}),
rates AS (SELECT *, {CURRENCY_CODE} AS code FROM exchange_rates WHERE rate > 0),
convertible AS (
    FROM (SELECT *, if(code = 'USD', 1, (
        SELECT first(rate ORDER BY rates.year DESC, rates.month DESC, published_at DESC,
                     rate_id DESC)
        FROM rates WHERE rates.code = facts.code
          AND rates.year * 100 + rates.month <= facts.year * 100 + facts.month)) AS rate
        FROM single_source facts) WHERE rate IS NOT NULL),
converted AS (SELECT * REPLACE (round(amount * rate, 2) AS amount) FROM convertible),
staged AS ({CLOSING_STAGES}),
lines AS (
    SELECT year_quarter, step, count(amount) AS fact_count, {sql.sum_account_types("revenue")} AS revenue,
           {sql.sum_account_types("cogs")} AS cogs, {sql.sum_account_types("expense")} AS expenses,
           revenue - cogs - expenses AS net_profit
    FROM (SELECT DISTINCT year_quarter, unnest(range(1, 7)) AS step FROM booked)
    LEFT JOIN staged USING (year_quarter, step) GROUP BY year_quarter, step)
SELECT year_quarter, {list(closing.STAGES)}[step] AS stage, * EXCLUDE (year_quarter, step),
       net_profit - lag(net_profit) OVER (PARTITION BY year_quarter ORDER BY step) AS profit_change
FROM lines
ORDER BY year_quarter, step
"""


def refresh_monthly_metrics(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Build monthly totals as of ``built_at``, then incrementally add facts loaded since."""
    warehouse = inputs.copy_star_warehouse(
        spark, data_dir, "fact_financials", "dim_account"
    )
    upkeep.refresh_monthly_metrics(warehouse, until=built_at)
    return upkeep.refresh_monthly_metrics(warehouse)


REFRESH_MONTHLY_METRICS_SQL = f"""
SELECT {sql.YEAR_MONTH} AS year_month, account_type, sum(amount) AS total, count(*) AS fact_count,
       sum(amount) FILTER (fact_financials.created_at < '2025-07-01') AS previous_total,
       count(*) FILTER (fact_financials.created_at >= '2025-07-01') AS added_count
FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY ALL
"""


def monthly_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly statements with year-to-date and prior-year amounts, and read them back."""
    warehouse = inputs.copy_star_warehouse(
        spark, data_dir, "fact_financials", "dim_account"
    )
    return upkeep.export_monthly_statements(warehouse)


MONTHLY_STATEMENT_EXPORT_SQL = f"""
WITH booked AS (FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_type IN ('revenue', 'cogs', 'expense')),
lines AS (
    SELECT year, month, account_type AS section, account_category, sum(amount) AS amount
    FROM booked GROUP BY ALL
    UNION ALL
    SELECT year, month, 'net_profit', NULL, sum(if(account_type = 'revenue', amount, -amount))
    FROM booked GROUP BY ALL)
SELECT {sql.YEAR_MONTH} AS year_month, section, account_category, amount,
       sum(amount) OVER (
           PARTITION BY section, account_category, year ORDER BY month) AS year_to_date,
       (SELECT amount FROM lines earlier
        WHERE earlier.year = lines.year - 1 AND earlier.month = lines.month
          AND earlier.section = lines.section
          AND earlier.account_category IS NOT DISTINCT FROM lines.account_category)
           AS prior_year_amount
FROM lines
"""
