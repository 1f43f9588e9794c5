"""Plans that backfill a streaming job from a dataset table and return its final result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs import audit
from tallyhouse.jobs.lifecycle import read_star_snapshot
from tallyhouse.operators.dimensions import ACCOUNT_ATTRIBUTES
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.extraction import DOCUMENT_PARTS
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.exports import FORMATS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import figures, loading, monitors
from tallyhouse.streaming.backfill import backfill


def _backfill(
    warehouse: Warehouse, data_dir: str, table: str, job: Callable, **options
) -> None:
    source_df = read_table(warehouse.spark, data_dir, table)
    backfill([source_df], partial(job, warehouse=warehouse, **options))


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streams of exports in both formats and return per-document totals."""
    warehouse = inputs.create_empty_warehouse(spark)
    rules = inputs.rules(spark, data_dir)

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return loading.load_exports(
            dict(zip(FORMATS, streams, strict=True)), warehouse, rules
        )

    backfill(
        [read_table(spark, data_dir, fmt.name) for fmt in FORMATS.values()], start_query
    )
    return audit.document_totals(warehouse)


STREAM_LOAD_EXPORTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS}
SELECT source_system, doc_id, status, count(cents) FILTER (error_type IS NULL) AS records_processed,
       count(error_type) AS records_failed,
       count(DISTINCT account_id) FILTER (error_type IS NULL) AS account_count,
       coalesce(sum(cents) FILTER (error_type IS NULL), 0) AS amount_loaded
FROM statuses LEFT JOIN {sql.validation_sql("extracted")} USING (source_system, doc_id) GROUP BY ALL
"""


def stream_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of raw records exactly once, and return the ledger."""
    warehouse = inputs.create_empty_warehouse(spark)
    rules = inputs.rules(spark, data_dir)
    _backfill(warehouse, data_dir, "raw_records", loading.load_records, rules=rules)
    return warehouse.table("ledger").drop(
        "parent_account", "source_account_id", "source_record_id"
    )


STREAM_LOAD_RECORDS_SQL = f"""
SELECT DISTINCT record_id, account_id, account_name, account_type, account_category, source_system,
       period_start, period_end, amount, currency
FROM {sql.normalization_sql()}
"""


def stream_account_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from a stream of raw records into a copy of the account dimension."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_account")
    rules = inputs.rules(spark, data_dir)
    _backfill(warehouse, data_dir, "raw_records", loading.upsert_accounts, rules=rules)
    latest_record_cols = loading.LATEST_RECORD_COLUMNS.values()
    return read_star_snapshot(warehouse).accounts.select(
        "account_id", "account_key", *ACCOUNT_ATTRIBUTES, *latest_record_cols
    )


# New surrogate keys can be any unused values, so they are left null here.
STREAMED_ACCOUNTS_SQL = f"""
WITH winners AS (
    FROM {sql.normalization_sql()}
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_id DESC, record_id) = 1)
SELECT account_id, account_key, winners.account_name, winners.account_type,
       winners.account_category, parent_account AS parent_account_name, batch_id AS last_batch_id,
       record_id AS last_record_id
FROM winners LEFT JOIN dim_account USING (account_id)
UNION ALL
SELECT account_id, account_key, account_name, account_type, account_category, parent_account_name,
       NULL, NULL
FROM dim_account ANTI JOIN winners USING (account_id)
"""


def stream_profit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update quarterly profit and loss from a stream of facts."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_account")
    _backfill(warehouse, data_dir, "fact_financials", figures.track_profit_loss)
    return warehouse.table("live_profit_loss")


STREAM_PROFIT_LOSS_SQL = f"""
SELECT year, quarter, year_quarter, count(*) AS fact_count, {sql.sum_account_types("revenue")} AS revenue,
       {sql.sum_account_types("cogs")} AS cogs, {sql.sum_account_types("expense")} AS expenses,
       revenue - cogs - expenses AS net_profit,
       {sql.percent("net_profit", "revenue")} AS profit_margin_percent
FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY year, quarter, year_quarter
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an expense account's monthly total spikes relative to its trailing average."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir, "dim_account")
    _backfill(warehouse, data_dir, "fact_financials", figures.watch_spikes)
    return figures.spike_alerts(warehouse)


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT account_key, year, month, month_total, avg(month_total) OVER recent AS baseline,
       (count(*) OVER recent)::INT AS baseline_months
FROM (SELECT account_key, year, month, sum(amount) AS month_total FROM {sql.FACTS_WITH_ACCOUNTS}
      WHERE account_type = 'expense' GROUP BY ALL)
WINDOW recent AS (PARTITION BY account_key ORDER BY year * 12 + month
                  RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_months >= 3 AND baseline > 0
    AND month_total * baseline_months > 3 * sum(month_total) OVER recent
"""


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each source's hourly reject rate on the input stream."""
    warehouse = inputs.create_empty_warehouse(spark)
    _backfill(warehouse, data_dir, "raw_records", monitors.watch_reject_rates)
    return monitors.reject_rates(warehouse)


STREAM_REJECT_RATES_SQL = f"""
SELECT coalesce(source_system, 'unknown') AS source_system,
       date_trunc('hour', extracted_at) AS hour_start, count(*) AS record_count,
       count(*) FILTER (error_type = 'invalid_dates') AS invalid_dates,
       count(*) FILTER (error_type = 'invalid_amount') AS invalid_amount,
       count(*) FILTER (error_type = 'too_long') AS too_long,
       {sql.percent("count(error_type)", "count(*)")} AS reject_percent
FROM {sql.validation_sql("(SELECT DISTINCT * FROM raw_records)")} GROUP BY 1, 2
"""


def stream_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streamed records that restate an account's period with a different amount."""
    warehouse = inputs.create_empty_warehouse(spark)
    _backfill(warehouse, data_dir, "raw_records", monitors.watch_restatements)
    return monitors.restatements(warehouse)


STREAM_RESTATEMENTS_SQL = f"""
SELECT last(record_id ORDER BY extracted_at, record_id) AS latest_record_id, account_id,
       period_start, period_end, source_record_id, count(DISTINCT record_id) AS version_count,
       first(amount ORDER BY extracted_at, record_id) AS first_amount,
       last(amount ORDER BY extracted_at, record_id) AS latest_amount,
       (latest_amount - first_amount)::DECIMAL(38,2) AS net_change, max(extracted_at) AS latest_at
FROM {sql.accepted()} GROUP BY account_id, period_start, period_end, source_record_id
HAVING count(DISTINCT amount) > 1
"""


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on load runs that don't finish within an hour of starting."""
    warehouse = inputs.create_empty_warehouse(spark)
    _backfill(warehouse, data_dir, "run_events", monitors.watch_stalled_runs)
    return monitors.stalled_runs(warehouse)


STREAM_STALLED_RUNS_SQL = """
WITH starts AS (
    SELECT run_id, source_system, event_at AS started_at FROM run_events WHERE status = 'started'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1),
ends AS (
    SELECT run_id, min(event_at) AS ended_at FROM run_events
    WHERE status IN ('completed', 'failed') GROUP BY run_id)
SELECT *, if(ended_at IS NULL, 'unfinished', 'slow') AS alert
FROM starts LEFT JOIN ends USING (run_id)
WHERE coalesce(ended_at, (SELECT max(event_at) FROM run_events)) > started_at + INTERVAL 1 HOUR
"""
