"""Plans that load incoming exports and records into a scratch warehouse and return the results."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.jobs import audit, deltas, lifecycle, loading
from tallyhouse.jobs.run_log import Run
from tallyhouse.jobs.star_writer import write_records
from tallyhouse.operators.dimensions import ACCOUNT_ATTRIBUTES
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.extraction import DOCUMENT_PARTS
from tallyhouse.plans.upkeep import RECREATE_VIEWS_SQL
from tallyhouse.reports import catalog, readers
from tallyhouse.session import run_concurrently, create_isolated_session
from tallyhouse.sources import column_reports, period_statements
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

BOOKING = ("period_start", "period_end", "year_quarter", "amount", "currency")

# CTEs for the valid records from all documents and the first record for each account.
LOADED_EXPORTS = f"""{DOCUMENT_PARTS},
loaded AS (
    SELECT *, year(period_start) || '-Q' || quarter(period_start) AS year_quarter
    FROM {sql.accepted("extracted")}),
firsts AS (
    FROM loaded QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY doc_id, path) = 1),
described AS (
    SELECT account_id, account_name, account_type, new_category AS account_category,
           parent_account AS parent_account_name, source_system, source_account_id
    FROM {sql.categorized("firsts", "parent_account")})
"""


def _load_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    with inputs.export_folders(spark, data_dir, source) as folders:
        result = loading.load_exports(warehouse, source, folders[source], rules)
    return audit.get_run_facts(warehouse, result.run_id)


def load_column_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load column report JSON files into a copy of the star schema and return the new facts."""
    facts = _load_source(spark, data_dir, column_reports.SOURCE_SYSTEM)
    return facts.select("account_id", *ACCOUNT_ATTRIBUTES, *BOOKING)


LOAD_COLUMN_REPORTS_SQL = f"""
WITH RECURSIVE {LOADED_EXPORTS}
SELECT described.* EXCLUDE (source_system, source_account_id),
       period_start, period_end, year_quarter, amount, currency
FROM loaded JOIN described USING (account_id) WHERE loaded.source_system = 'quickbooks'
"""


def load_period_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load period statement JSON files into a copy of the star schema and return the new facts."""
    facts = _load_source(spark, data_dir, period_statements.SOURCE_SYSTEM)
    account_columns = ("account_id", *ACCOUNT_ATTRIBUTES, "source_account_id")
    return facts.select(*account_columns, *BOOKING, "source_record_id")


LOAD_PERIOD_STATEMENTS_SQL = f"""
WITH RECURSIVE {LOADED_EXPORTS}
SELECT described.* EXCLUDE (source_system, source_account_id),
       if(account_key IS NULL, described.source_account_id, stored.source_account_id)
           AS source_account_id,
       period_start, period_end, year_quarter, amount, currency, source_record_id
FROM loaded JOIN described USING (account_id) LEFT JOIN dim_account stored USING (account_id)
WHERE loaded.source_system = 'rootfi'
"""


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both export formats into one copy of the star schema and return counts per source."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    with inputs.export_folders(spark, data_dir) as folders:
        results = loading.load_sources(warehouse, folders, rules=rules)
    return audit.run_totals(warehouse, results)


LOAD_ALL_SOURCES_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS},
things AS (
    SELECT unnest(['quickbooks', 'rootfi']) AS source
    UNION ALL BY NAME SELECT source_system AS source, status FROM statuses
    UNION ALL BY NAME
    SELECT source_system AS source, error_type IS NULL AS is_loaded, cents, account_id
    FROM {sql.validation_sql("extracted")})
SELECT coalesce(source, 'all') AS source_system, count(status) AS documents,
       count(*) FILTER (status <> 'valid') AS invalid_documents,
       count(*) FILTER (is_loaded) AS records_processed,
       count(*) FILTER (NOT is_loaded) AS records_failed,
       count(DISTINCT account_id) FILTER (
           is_loaded AND account_id NOT IN (SELECT account_id FROM dim_account)) AS accounts_added,
       coalesce(sum(cents) FILTER (is_loaded), 0) AS amount_loaded
FROM things GROUP BY ROLLUP (source)
"""


def load_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into a copy of the star schema in one run and return the new facts."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    records = read_table(spark, data_dir, "raw_records")
    result = loading.load_records(
        warehouse, records, rules=inputs.rules(spark, data_dir)
    )
    return audit.get_run_facts(warehouse, result.run_id).select(
        "account_id",
        "account_name",
        "account_type",
        "account_category",
        "source_system",
        "period_start_key",
        "period_end_key",
        "year",
        "quarter",
        "month",
        "year_quarter",
        "amount",
        "currency",
        "source_record_id",
    )


LOAD_CUSTOM_SOURCE_SQL = f"""
SELECT account_id, first(account_name) OVER account AS account_name,
       first(account_type) OVER account AS account_type,
       first(account_category) OVER account AS account_category, source_system,
       strftime(period_start, '%Y%m%d')::BIGINT AS period_start_key,
       strftime(period_end, '%Y%m%d')::BIGINT AS period_end_key, year(period_start)::INT AS year,
       quarter(period_start)::INT AS quarter, month(period_start)::INT AS month,
       year || '-Q' || quarter AS year_quarter, amount, currency, source_record_id
FROM {sql.normalization_sql()} WINDOW account AS (PARTITION BY account_id ORDER BY record_id)
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a star schema copy, reload both export formats and return the rebuilt accounts."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    with inputs.export_folders(spark, data_dir) as folders:
        lifecycle.full_refresh(warehouse, folders, rules, confirmed=True)
    return audit.account_activity(lifecycle.read_star_snapshot(warehouse))


FULL_REFRESH_SQL = f"""
WITH RECURSIVE {LOADED_EXPORTS}
SELECT described.*, count(*) AS fact_count, sum(amount) AS total_amount,
       min(period_start) AS first_period, max(period_start) AS last_period
FROM loaded JOIN described USING (account_id) GROUP BY ALL
"""


def exports_to_profit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse, load all exports and return quarterly profit and loss."""
    warehouse = inputs.create_empty_warehouse(spark)
    rules = inputs.rules(spark, data_dir)
    with inputs.export_folders(spark, data_dir) as folders:
        return lifecycle.first_start(warehouse, folders, rules)


EXPORTS_TO_PROFIT_LOSS_SQL = f"""
WITH RECURSIVE {LOADED_EXPORTS}
SELECT year(period_start)::INT AS year, quarter(period_start)::INT AS quarter, year_quarter,
       count(*) AS fact_count, {sql.sum_account_types("revenue")} AS revenue, {sql.sum_account_types("cogs")} AS cogs,
       {sql.sum_account_types("expense")} AS expenses, revenue - cogs AS gross_profit,
       gross_profit - expenses AS net_profit,
       {sql.percent("net_profit", "revenue")} AS profit_margin_percent
FROM loaded GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def _read_views(spark: SparkSession, stage: str) -> DataFrame:
    totals = catalog.control_totals(spark).select(F.lit(stage).alias("stage"), "*")
    return materialize(totals, "view-totals")


def _view_totals_sql(*stages: str) -> str:
    """Build SQL for view control totals; must follow a ``seen`` CTE of per-stage account facts."""
    return f"""
yearly AS (
    SELECT stage, account_category, account_type, year, sum(amount) AS amount
    FROM seen GROUP BY ALL),
lines(stage, view_name, amount) AS (
    SELECT stage, unnest(['v_monthly_summary', 'v_trend_analysis']), sum(amount) FROM seen
    GROUP BY stage, year, month, account_type
    UNION ALL SELECT stage, 'v_category_performance', sum(amount) FROM seen
    GROUP BY stage, account_category, account_type, year_quarter
    UNION ALL SELECT stage, 'v_profit_loss',
        {sql.sum_account_types("revenue")} - {sql.sum_account_types("cogs", "expense")}
    FROM seen GROUP BY stage, year_quarter
    UNION ALL SELECT stage, 'v_yoy_growth', yearly.amount - coalesce(earlier.amount, 0)
    FROM yearly LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) earlier
    USING (stage, account_category, account_type, year)
    QUALIFY year > min(year) OVER (PARTITION BY stage)
    UNION ALL SELECT stage, 'v_top_accounts_yearly', sum(amount) FROM seen
    GROUP BY stage, account_name, account_type, account_category, year
    UNION ALL SELECT stage, 'v_top_accounts_quarterly', sum(amount) FROM seen
    GROUP BY stage, account_name, account_type, account_category, year_quarter
    UNION ALL SELECT stage, 'v_ai_financial_data', amount FROM seen
    UNION ALL SELECT stage, unnest({list(catalog.VIEWS)}), NULL
    FROM unnest({list(stages)}) stages(stage))
SELECT stage, view_name, count(amount) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM lines GROUP BY ALL
"""


def views_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse and its views once, and query the views before and after each load."""
    warehouse = inputs.create_empty_warehouse(spark)
    rules = inputs.rules(spark, data_dir)
    lifecycle.initialize(warehouse)
    stage_totals = [_read_views(spark, "created")]
    with inputs.export_folders(spark, data_dir) as folders:
        for source, folder in folders.items():
            loading.load_exports(warehouse, source, folder, rules)
            stage_totals.append(_read_views(spark, source))
    return union_all(stage_totals)


VIEWS_FOLLOW_LOADS_SQL = f"""
WITH RECURSIVE {LOADED_EXPORTS},
seen AS (
    SELECT unnest(list_distinct([loaded.source_system, 'rootfi'])) AS stage, described.*, amount,
           year(period_start) AS year, month(period_start) AS month, year_quarter
    FROM loaded JOIN described USING (account_id)),
{_view_totals_sql("created", "quickbooks", "rootfi")}"""


def share_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a reader session once and query its views as the main session refreshes and loads."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    lifecycle.initialize(warehouse)
    reader_session = readers.attach(create_isolated_session(spark), warehouse.root.path)
    read_totals = partial(_read_views, reader_session)
    # Unpacking and deleting the exports are I/O-bound, so run the reader's queries concurrently.
    with ExitStack() as stack:
        unpack_exports = partial(
            stack.enter_context, inputs.export_folders(spark, data_dir)
        )
        initial_totals, folders = run_concurrently(
            spark, partial(read_totals, "stored"), unpack_exports
        )
        lifecycle.full_refresh(warehouse, folders, rules, confirmed=True)
        refreshed_totals, _ = run_concurrently(
            spark, partial(read_totals, "refreshed"), stack.close
        )
    loading.load_records(
        warehouse, read_table(spark, data_dir, "raw_records"), rules=rules
    )
    return union_all([initial_totals, refreshed_totals, read_totals("loaded")])


SHARE_WAREHOUSE_SQL = f"""
SELECT 'stored' AS stage, * FROM ({RECREATE_VIEWS_SQL})
UNION ALL FROM (
WITH RECURSIVE {LOADED_EXPORTS},
added AS (FROM {sql.normalization_sql()}),
redescribed AS (
    SELECT account_id, account_name, account_type, account_category
    FROM added QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id) = 1),
accounts AS (
    SELECT 'refreshed' AS stage, * FROM described
    UNION ALL BY NAME SELECT 'loaded' AS stage, * FROM redescribed
    UNION ALL BY NAME
    SELECT 'loaded' AS stage, * FROM described ANTI JOIN redescribed USING (account_id)),
facts AS (
    SELECT unnest(['refreshed', 'loaded']) AS stage, account_id, period_start, amount FROM loaded
    UNION ALL SELECT 'loaded', account_id, period_start, amount FROM added),
seen AS (
    SELECT *, year(period_start) AS year, month(period_start) AS month,
           year(period_start) || '-Q' || quarter(period_start) AS year_quarter
    FROM facts JOIN accounts USING (stage, account_id)),
{_view_totals_sql("refreshed", "loaded")})
"""


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted just before commit, restart it and return totals per batch."""
    records = read_table(spark, data_dir, "raw_records")
    rules = inputs.rules(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    interrupted_run = Run(warehouse, "custom", load_key="raw_records")
    write_records(interrupted_run, loading.prepare_records(records), rules)

    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    loading.load_records(
        reopened_warehouse, records, rules=rules, load_key="raw_records"
    )
    return audit.batch_totals(reopened_warehouse)


RESUME_STOPPED_LOAD_SQL = f"""
SELECT batch_id, count(*) FILTER (error_type IS NULL) AS records_processed,
       count(error_type) AS records_failed,
       count(DISTINCT account_id) FILTER (error_type IS NULL) AS account_count,
       coalesce(sum(cents) FILTER (error_type IS NULL), 0) AS amount_loaded
FROM {sql.validation_sql()} GROUP BY batch_id
"""


def merge_record_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw records into a star schema copy; report inserted, updated and unchanged rows."""
    warehouse = inputs.copy_star_warehouse(spark, data_dir)
    records = read_table(spark, data_dir, "raw_records")
    return deltas.merge_records(warehouse, records, rules=inputs.rules(spark, data_dir))


MERGE_RECORD_DELTAS_SQL = f"""
WITH incoming AS (
    FROM {sql.accepted()}
    QUALIFY row_number() OVER (PARTITION BY account_id, period_start, period_end, source_record_id
                               ORDER BY extracted_at DESC, record_id DESC) = 1),
stored AS (SELECT account_id, fact_financials.* FROM {sql.FACTS_WITH_ACCOUNTS})
SELECT record_id, new.account_id, period_start, period_end, new.source_record_id, new.amount,
       fact_key AS stored_fact_key, old.amount AS stored_amount,
       CASE WHEN fact_key IS NULL THEN 'insert'
            WHEN old.amount = new.amount AND old.currency = new.currency THEN 'unchanged'
            ELSE 'update' END AS action
FROM incoming new LEFT JOIN stored old
  ON old.account_id = new.account_id
 AND period_start_key = strftime(period_start, '%Y%m%d')::BIGINT
 AND period_end_key = strftime(period_end, '%Y%m%d')::BIGINT
 AND old.source_record_id IS NOT DISTINCT FROM new.source_record_id
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC, fact_key DESC) = 1
"""
