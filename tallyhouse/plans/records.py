"""Plans for raw records: normalization, quarantine, and dimension updates."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import quarantine, upkeep
from tallyhouse.operators import categories, cleaning, dimensions
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.rejects import read_rejects
from tallyhouse.sources.scratch import Scratch


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw records to a typed schema with defaults, account IDs and categories."""
    return cleaning.normalize(
        inputs.raw_records(spark, data_dir), inputs.rules(spark, data_dir)
    )


NORMALIZE_RECORDS_SQL = f"""
SELECT record_id, account_id, account_name, account_type, account_category, parent_account,
       source_system, source_account_id, period_start, period_end, amount, currency,
       source_record_id
FROM {sql.normalization_sql()}
"""


def _write_and_read_rejects(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    path = quarantine.quarantine(read_table(spark, data_dir, "raw_records"), folder)
    return read_rejects(spark, path)


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid records to CSV with their rejection reason, and read them back."""
    rejects = _write_and_read_rejects(
        spark, data_dir, Scratch(spark, "quarantine").path
    )
    return rejects.select(
        "record_id",
        "source_system",
        "account_name",
        "account_type",
        "parent_account",
        "period_start",
        "period_end",
        "amount",
        "currency",
        "error_message",
        "error_type",
    )


QUARANTINE_RECORDS_SQL = f"""
SELECT record_id, source_system, account_name, account_type, parent_account, period_start,
       period_end, amount, currency,
       CASE WHEN start_day IS NULL THEN 'period_start is not a year-month-day date'
            WHEN end_day IS NULL THEN 'period_end is not a year-month-day date'
            WHEN cents IS NULL THEN 'amount is not a number below 10^18 in size'
            WHEN length(clean_name) > 500 THEN 'account_name has more than 500 characters'
            WHEN length(parent_account) > 500 THEN 'parent_account has more than 500 characters'
            WHEN length(account_type) > 100 THEN 'account_type has more than 100 characters'
            WHEN length(source_system) > 50 THEN 'source_system has more than 50 characters'
            WHEN length(currency) > 10 THEN 'currency has more than 10 characters'
            WHEN length(source_account_id) > 255
            THEN 'source_account_id has more than 255 characters'
            ELSE 'source_record_id has more than 255 characters' END AS error_message,
       error_type
FROM {sql.validation_sql()} WHERE error_type IS NOT NULL
"""


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined records after simple format fixes and return each record's outcome."""
    folder = Scratch(spark, "quarantine").path
    return quarantine.replay(
        _write_and_read_rejects(spark, data_dir, folder), folder
    ).outcomes


_REPAIRED_DAY = r"regexp_replace({}, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')"

REPLAY_REJECTS_SQL = f"""
WITH repaired AS (
    SELECT DISTINCT record_id, error_type AS first_error,
           account_name, account_type, parent_account,
           {_REPAIRED_DAY.format(sql.strip("period_start"))} AS period_start,
           {_REPAIRED_DAY.format(sql.strip("period_end"))} AS period_end,
           regexp_replace(amount, '[,$]', '', 'g') AS amount,
           currency, source_system, source_account_id, source_record_id
    FROM {sql.validation_sql()} WHERE error_type IS NOT NULL)
SELECT record_id, first_error, coalesce(error_type, 'recovered') AS outcome,
       if(error_type IS NULL, account_id, NULL) AS account_id,
       if(error_type IS NULL, start_day, NULL) AS period_start,
       if(error_type IS NULL, end_day, NULL) AS period_end,
       if(error_type IS NULL, cents, NULL) AS amount
FROM {sql.validation_sql("repaired")}
"""


def categorize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize every stored account using the current rules, and report the matching rule."""
    accounts = read_table(spark, data_dir, "dim_account")
    return categories.categorize(accounts, inputs.rules(spark, data_dir)).select(
        "account_key", "account_category", "matched_on", "rule_id"
    )


CATEGORIZE_ACCOUNTS_SQL = f"""
SELECT account_key, new_category AS account_category, matched_on, winning_rule AS rule_id
FROM {sql.categorized("dim_account", "parent_account_name")}
"""


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from successive batches into a copy of the account dimension."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_account")
    records = inputs.raw_records(spark, data_dir)
    return upkeep.upsert_accounts(
        warehouse, records, inputs.rules(spark, data_dir)
    ).select(
        "account_id",
        "account_key",
        *dimensions.ACCOUNT_ATTRIBUTES,
        "source_system",
        "source_account_id",
        "action",
    )


# New surrogate keys can be any unused values, so they are left null here.
UPSERTED_ACCOUNTS_SQL = f"""
WITH records AS (FROM {sql.normalization_sql()}),
latest AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_id DESC, record_id) = 1),
earliest AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_id, record_id) = 1)
SELECT account_id, stored.account_key, latest.account_name, latest.account_type,
       latest.account_category, latest.parent_account AS parent_account_name,
       coalesce(stored.source_system, earliest.source_system) AS source_system,
       if(account_key IS NULL, earliest.source_account_id, stored.source_account_id)
           AS source_account_id,
       if(account_key IS NULL, 'inserted', 'updated') AS action
FROM latest JOIN earliest USING (account_id) LEFT JOIN dim_account stored USING (account_id)
UNION ALL
SELECT account_id, account_key, account_name, account_type, account_category, parent_account_name,
       source_system, source_account_id, 'kept'
FROM dim_account ANTI JOIN latest USING (account_id)
"""


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new source systems into a copy of the source dimension."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_source")
    merged = upkeep.merge_sources(warehouse, inputs.raw_records(spark, data_dir))
    return merged.select("source_name", "source_key", "source_description", "is_new")


# New surrogate keys can be any unused values, so they are left null here.
MERGED_SOURCES_SQL = rf"""
SELECT source_name, source_key, source_description, false AS is_new FROM dim_source
UNION ALL
SELECT DISTINCT source_system, NULL,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(source_system, '\pL+|\PL+')], '')
           || ' Data Source', true
FROM {sql.accepted()} WHERE source_system NOT IN (SELECT source_name FROM dim_source)
"""


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a copy of the date dimension to cover the raw records, and return the new rows."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_date")
    return upkeep.extend_calendar(warehouse, inputs.raw_records(spark, data_dir))


EXTEND_CALENDAR_SQL = f"""
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date, year(date)::INT AS year,
       quarter(date)::INT AS quarter, month(date)::INT AS month, monthname(date) AS month_name,
       year || '-Q' || quarter AS year_quarter, {sql.YEAR_MONTH} AS year_month
FROM (SELECT unnest([period_start, period_end]) AS date FROM {sql.accepted()}
      UNION
      SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE)
WHERE date NOT IN (SELECT date FROM dim_date)
"""
