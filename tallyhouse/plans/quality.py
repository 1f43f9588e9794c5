"""Plans that run data quality checks on a dataset's raw records, star schema and run log."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import categories, quality, reconciliation, runs, series
from tallyhouse.operators.star import Star
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import read_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all not-null, length, range and uniqueness violations in the raw records."""
    return quality.find_constraint_violations(
        read_table(spark, data_dir, "raw_records")
    )


CHECK_CONSTRAINTS_SQL = f"""
WITH copies AS (SELECT *, count(*) AS row_count FROM raw_records GROUP BY ALL),
fields AS (
    FROM copies UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        account_name, account_type, parent_account, period_start, period_end, amount, currency,
        source_system, source_account_id, source_record_id)))
SELECT record_id, column_name,
       CASE WHEN value IS NULL AND column_name NOT IN (
                'parent_account', 'source_account_id', 'source_record_id') THEN 'not_null'
            WHEN length(value) > CASE column_name
                WHEN 'account_name' THEN 500 WHEN 'parent_account' THEN 500
                WHEN 'account_type' THEN 100 WHEN 'source_system' THEN 50 WHEN 'currency' THEN 10
                WHEN 'source_account_id' THEN 255 WHEN 'source_record_id' THEN 255 END THEN 'length'
            WHEN column_name = 'amount' AND {sql.number("value", "DOUBLE")} IS NOT NULL
             AND {sql.number("value", "DECIMAL(20,2)")} IS NULL THEN 'range' END AS rule,
       row_count
FROM fields WHERE rule IS NOT NULL
UNION ALL SELECT record_id, 'record_id', 'unique', row_count FROM copies WHERE row_count > 1
"""


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed, defaulted and duplicate values per source."""
    return quality.build_scorecard(inputs.raw_records(spark, data_dir))


DATA_QUALITY_SCORECARD_SQL = f"""
SELECT coalesce(source_system, 'unknown') AS source_system, count(*) AS row_count,
       count(*) - count(DISTINCT record_id) AS repeated_rows,
       count(*) FILTER (clean_name = '') AS blank_names,
       count(*) FILTER (account_type NOT IN ('revenue', 'cogs', 'expense', 'other')) AS odd_types,
       count(*) FILTER (error_type = 'invalid_dates') AS bad_dates,
       count(*) FILTER (end_day < start_day) AS reversed_periods,
       count(*) FILTER (cents IS NULL) AS bad_amounts, count(*) FILTER (cents = 0) AS zero_amounts,
       count(*) FILTER (currency IS NULL) AS assumed_currency,
       count(*) FILTER (currency !~ '[A-Z][A-Z][A-Z]') AS odd_currency
FROM {sql.validation_sql()} GROUP BY 1
"""


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with no matching row in the account, source or date dimension."""
    return quality.find_orphan_facts(Star.read(spark, data_dir))


ORPHAN_FACTS_SQL = """
SELECT fact_key, column_name, missing_key, amount
FROM fact_financials UNPIVOT (missing_key FOR column_name IN (
    account_key, source_key, period_start_key, period_end_key))
ANTI JOIN (SELECT 'account_key' AS column_name, account_key AS missing_key FROM dim_account
           UNION ALL SELECT 'source_key', source_key FROM dim_source
           UNION ALL SELECT unnest(['period_start_key', 'period_end_key']), date_key FROM dim_date)
USING (column_name, missing_key)
"""


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts for every standard or stored category, flagging non-standard categories."""
    return categories.count_accounts_by_category(
        read_table(spark, data_dir, "dim_account")
    )


CHECK_CATEGORIES_SQL = f"""
SELECT account_category, bool_or(is_listed) IS NOT NULL AS is_standard,
       count(account_key) AS account_count
FROM dim_account
FULL JOIN (SELECT unnest({list(categories.STANDARD_CATEGORIES)}) AS account_category,
                  true AS is_listed) USING (account_category)
GROUP BY account_category
"""


def category_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many accounts each keyword rule categorizes and its reviewer agreement rate."""
    table_names = ("dim_account", "category_rules", "category_reviews")
    return categories.rule_usage(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


CATEGORY_RULE_USAGE_SQL = f"""
WITH labels AS (
    SELECT account_key, last(category ORDER BY reviewed_at, review_id) AS label
    FROM category_reviews WHERE category IS NOT NULL GROUP BY account_key)
SELECT rule_id, category, keyword, count(account_key) AS account_count,
       count(label) AS reviewed_count, count(*) FILTER (label = category) AS agreed_count,
       {sql.percent("agreed_count", "reviewed_count")} AS agreed_percent
FROM category_rules
LEFT JOIN {sql.categorized("dim_account", "parent_account_name")} ON winning_rule = rule_id
LEFT JOIN labels USING (account_key) GROUP BY rule_id, category, keyword
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's fact count, date range and last load time as a post-load check."""
    return quality.source_freshness(Star.read(spark, data_dir))


SOURCE_FRESHNESS_SQL = f"""
SELECT source_key, source_name AS source_system, count(fact_key) AS fact_count,
       min({sql.YEAR_MONTH}) AS first_month, max({sql.YEAR_MONTH}) AS latest_month,
       max(year) AS latest_year, max(fact_financials.created_at) AS last_loaded_at
FROM dim_source FULL JOIN fact_financials USING (source_key) GROUP BY ALL
"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals for the accounts present in both export sources."""
    return reconciliation.source_differences(Star.read(spark, data_dir))


RECONCILE_SOURCES_SQL = f"""
WITH shared AS (
    SELECT account_key, account_type, source_system,
           lower({sql.strip("account_name")}) AS match_name
    FROM dim_account WHERE source_system IN ('quickbooks', 'rootfi')
    QUALIFY count(DISTINCT source_system) OVER (PARTITION BY account_type, match_name) = 2)
SELECT account_type, match_name, year, month,
       sum(amount) FILTER (source_system = 'quickbooks') AS report_amount,
       sum(amount) FILTER (source_system = 'rootfi') AS statement_amount,
       coalesce(report_amount, 0) - coalesce(statement_amount, 0) AS difference,
       CASE WHEN statement_amount IS NULL THEN 'report_only'
            WHEN report_amount IS NULL THEN 'statement_only'
            WHEN difference = 0 THEN 'match' ELSE 'differs' END AS status
FROM fact_financials JOIN shared USING (account_key) GROUP BY account_type, match_name, year, month
"""


def outlier_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose amount is an outlier for their account, based on its z-score."""
    return series.find_outlier_facts(read_table(spark, data_dir, "fact_financials"))


OUTLIER_FACTS_SQL = """
SELECT fact_key, account_key, amount, mean_amount, stddev_amount,
       (amount - mean_amount) / stddev_amount AS z_score
FROM fact_financials
JOIN (SELECT account_key, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount
      FROM fact_financials GROUP BY account_key HAVING count(*) >= 12 AND min(amount) < max(amount))
USING (account_key) WHERE abs(z_score) > 3
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each load run from its status events."""
    return runs.get_latest_run_states(read_table(spark, data_dir, "run_events"))


RUN_AUDIT_SQL = """
SELECT run_id, source_system, status, records_processed, records_failed, error_message,
       min(if(status = 'started', event_at, NULL)) OVER (PARTITION BY run_id) AS started_at,
       if(status IN ('completed', 'failed'), event_at, NULL) AS completed_at,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM run_events
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
"""


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load outcomes, reject rate and median duration per source and month."""
    return runs.load_health(read_table(spark, data_dir, "run_events"))


LOAD_HEALTH_SQL = f"""
SELECT source_system, strftime(first_at, '%Y-%m') AS year_month, count(*) AS run_count,
       count(*) FILTER (status = 'completed') AS completed_runs,
       count(*) FILTER (status = 'failed') AS failed_runs,
       run_count - completed_runs - failed_runs AS unfinished_runs,
       sum(runs.records_processed)::BIGINT AS records_processed,
       sum(runs.records_failed)::BIGINT AS records_failed,
       {sql.percent("sum(records_failed)", "sum(records_failed + records_processed)")}
           AS reject_percent,
       median(duration_seconds) FILTER (status = 'completed') AS median_seconds
FROM ({RUN_AUDIT_SQL}) runs
JOIN (SELECT run_id, min(event_at) AS first_at FROM run_events GROUP BY run_id) USING (run_id)
GROUP BY source_system, year_month
"""
