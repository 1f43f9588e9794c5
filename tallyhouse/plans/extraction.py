"""Plans that validate, flatten and reconcile the exported documents."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import money
from tallyhouse.functions.text import strip
from tallyhouse.operators import reconciliation
from tallyhouse.plans import inputs
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources import column_reports, exports, period_statements


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.documents(spark, data_dir, column_reports.SOURCE_SYSTEM)


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.documents(spark, data_dir, period_statements.SOURCE_SYSTEM)


def _is_missing_sql(path: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}'), 'NULL') = 'NULL'"


def _entries(value: str, path: str) -> str:
    return f"json_extract({value}, '$.{path}[*]')"


def _json_string_sql(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' THEN {value}->>'$.{path}' END"


def _child_rows_sql(value: str) -> str:
    return f"""CASE json_type({value}, '$.Rows.Row') WHEN 'OBJECT' THEN [{value}->'$.Rows.Row']
               ELSE {_entries(value, "Rows.Row")} END"""


def _metadata(name: str) -> str:
    pairs = (
        f"list_filter({_entries('col', 'MetaData')}, lambda m: (m->>'Name') = '{name}')"
    )
    return f"({pairs}[-1]->>'Value')"


# CTEs that parse and flatten both document tables. Must follow WITH RECURSIVE.
DOCUMENT_PARTS = f"""
reports AS (
    SELECT 'quickbooks' AS source_system, doc_id, file_name,
           CASE WHEN json_valid(body) THEN body END::JSON AS doc,
           CASE WHEN doc IS NULL THEN 'invalid_json' WHEN {_is_missing_sql("data")} THEN 'missing_data'
                WHEN {_is_missing_sql("data.Header")} THEN 'missing_header'
                WHEN {_is_missing_sql("data.Columns")} THEN 'missing_columns'
                WHEN {_is_missing_sql("data.Rows")} THEN 'missing_rows' ELSE 'valid' END AS status
    FROM column_reports),
statements AS (
    SELECT 'rootfi' AS source_system, doc_id, file_name,
           CASE WHEN json_valid(body) THEN body END::JSON AS doc,
           CASE WHEN doc IS NULL THEN 'invalid_json' WHEN {_is_missing_sql("data")} THEN 'missing_data'
                WHEN json_type(doc, '$.data') <> 'ARRAY' THEN 'data_not_list'
                WHEN json_array_length(doc, '$.data') = 0 THEN 'empty_data'
                WHEN NOT json_exists(doc, '$.data[0].period_start')
                  OR NOT json_exists(doc, '$.data[0].period_end') THEN 'missing_period'
                ELSE 'valid' END AS status
    FROM period_statements),
statuses AS (SELECT * EXCLUDE (doc) FROM reports UNION ALL SELECT * EXCLUDE (doc) FROM statements),
money_columns AS (
    SELECT doc_id, place::INT AS period_index, col->>'ColTitle' AS title,
           {_metadata("StartDate")} AS start_date, {_metadata("EndDate")} AS end_date,
           {_metadata("ColKey")} AS col_key
    FROM (SELECT doc_id, unnest(cols) AS col, generate_subscripts(cols, 1) AS place
          FROM (SELECT doc_id, list_filter({_entries("doc", "data.Columns.Column")},
                                           lambda c: (c->>'ColType') = 'Money') AS cols
                FROM reports WHERE status = 'valid'))),
report_rows(doc_id, path, currency, node, is_data, account_name, account_type, parent_account) AS (
    SELECT doc_id, []::BIGINT[], coalesce(doc->>'$.data.Header.Currency', 'USD'), doc->'data',
           false, NULL::TEXT, 'other', NULL::TEXT
    FROM reports WHERE status = 'valid'
    UNION ALL
    SELECT doc_id, path || [place], currency, child, (child->>'type') = 'Data',
           CASE WHEN (child->>'type') = 'Data'
                THEN nullif({sql.strip(_json_string_sql("child", "ColData[0].value"))}, '') END,
           CASE WHEN (child->>'type') IS DISTINCT FROM 'Section' THEN account_type
                WHEN regexp_matches({_json_string_sql("child", "group")}, 'Income|Revenue') THEN 'revenue'
                WHEN regexp_matches({_json_string_sql("child", "group")}, 'Cost of Goods Sold|COGS')
                THEN 'cogs'
                WHEN contains({_json_string_sql("child", "group")}, 'Expenses') THEN 'expense'
                ELSE account_type END,
           coalesce(account_name, parent_account)
    FROM (SELECT * EXCLUDE (node), unnest({_child_rows_sql("node")}) AS child,
                 generate_subscripts({_child_rows_sql("node")}, 1) AS place FROM report_rows)),
report_cells AS (
    SELECT * EXCLUDE (cells), period_index < len(cells) AS is_written,
           regexp_replace({_json_string_sql("cells[period_index + 1]", "value")}, '[,$]', '', 'g') AS cell,
           {sql.number("cell", "DOUBLE")} AS value
    FROM (SELECT * EXCLUDE (node), {_entries("node", "ColData")} AS cells
          FROM report_rows WHERE is_data)
    JOIN money_columns USING (doc_id)),
periods AS (
    SELECT doc_id, place::INT AS period_index, period,
           period->>'period_start' AS period_start, period->>'period_end' AS period_end,
           coalesce(period_start <> '' AND period_end <> '', false) AS is_dated,
           coalesce(nullif(period->>'currency_id', ''), 'USD') AS currency,
           coalesce(period->>'rootfi_id', '') AS source_record_id
    FROM (SELECT doc_id, unnest({_entries("doc", "data")}) AS period,
                 generate_subscripts({_entries("doc", "data")}, 1) AS place
          FROM statements WHERE status = 'valid')),
tree(doc_id, period_index, account_type, path, node, items, is_named, label, parent_account) AS (
    SELECT doc_id, period_index, unnest(['revenue', 'cogs', 'expense']), []::BIGINT[], NULL::JSON,
           unnest([{_entries("period", "revenue")}, {_entries("period", "cost_of_goods_sold")},
                   {_entries("period", "operating_expenses")}]), true, NULL::TEXT, NULL::TEXT
    FROM periods
    UNION ALL
    SELECT doc_id, period_index, account_type, path || [place], child,
           {_entries("child", "line_items")},
           path = [] OR (is_named AND coalesce({sql.strip(_json_string_sql("child", "name"))} <> '', false)),
           if(path = [], {_json_string_sql("child", "name")}, {sql.strip(_json_string_sql("child", "name"))}), label
    FROM (SELECT * EXCLUDE (node, items), unnest(items) AS child,
                 generate_subscripts(items, 1) AS place FROM tree)
    WHERE json_type(child) = 'OBJECT'),
statement_nodes AS (
    SELECT * EXCLUDE (node, items, period), len(path) > 1 AND len(items) = 0 AS is_leaf,
           {_json_string_sql("node", "name")} AS name, node->>'value' AS written,
           {sql.number("written", "DOUBLE")} AS value, node->>'account_id' AS source_account_id,
           written IS NOT NULL AND value IS DISTINCT FROM 0 AS has_amount
    FROM tree JOIN periods USING (doc_id, period_index) WHERE path <> []),
extracted AS (
    SELECT 'quickbooks' AS source_system, doc_id, period_index, account_name, account_type,
           parent_account, start_date AS period_start, end_date AS period_end, cell AS amount,
           value, currency, NULL::TEXT AS source_account_id, NULL::TEXT AS source_record_id, path
    FROM report_cells WHERE account_name IS NOT NULL AND value <> 0
    UNION ALL
    SELECT 'rootfi', doc_id, period_index, label, account_type, parent_account, period_start,
           period_end, written, value, currency, source_account_id, source_record_id,
           [period_index] || path
    FROM statement_nodes WHERE is_leaf AND is_dated AND is_named AND has_amount)
"""


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's top-level structure and report why invalid ones cannot be loaded."""
    return exports.validate_documents(inputs.read_all_documents(spark, data_dir)).drop(
        "invalid_body"
    )


VALIDATE_EXPORTS_SQL = f"WITH RECURSIVE {DOCUMENT_PARTS} SELECT * FROM statuses"


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods that each column report covers, with dates left unparsed."""
    return column_reports.periods(_read_reports(spark, data_dir))


REPORT_PERIODS_SQL = f"WITH RECURSIVE {DOCUMENT_PARTS} SELECT * FROM money_columns"


def extract_column_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the column reports to one record per account and period with a non-zero amount."""
    records = column_reports.records(_read_reports(spark, data_dir))
    projected = records.drop(
        "source_system", "source_account_id", "source_record_id", "position"
    )
    return projected.withColumn("amount", projected["amount"].cast("double"))


EXTRACT_COLUMN_REPORTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS}
SELECT doc_id, period_index, account_name, account_type, parent_account, period_start, period_end,
       value AS amount, currency
FROM extracted WHERE source_system = 'quickbooks'
"""


def extract_period_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the period statements to their leaf items; unparseable amounts become null."""
    records = period_statements.records(_read_statements(spark, data_dir))
    projected = records.drop("source_system", "position")
    return projected.withColumn("amount", money.parse_double(strip("amount")))


EXTRACT_PERIOD_STATEMENTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS}
SELECT doc_id, period_index, account_name, account_type, parent_account, period_start, period_end,
       value AS amount, currency, source_account_id, source_record_id
FROM extracted WHERE source_system = 'rootfi'
"""


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows whose Total column differs from the sum of their period cells."""
    return reconciliation.report_total_differences(_read_reports(spark, data_dir))


RECONCILE_REPORT_TOTALS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS}
SELECT doc_id, account_name, account_type,
       coalesce(sum(worth) FILTER (title = 'Total'), 0) AS stated_total,
       coalesce(sum(worth) FILTER (title IS DISTINCT FROM 'Total'), 0) AS computed_total,
       stated_total - computed_total AS difference
FROM (SELECT *, {sql.number("cell", "DECIMAL(38,2)")} AS worth FROM report_cells)
WHERE account_name IS NOT NULL
GROUP BY doc_id, path, account_name, account_type
HAVING count_if(title = 'Total') = 1 AND bool_or(title = 'Total' AND is_written) AND difference <> 0
"""


def reconcile_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement subtotals that differ from the sum of their leaf items."""
    return reconciliation.statement_total_differences(_read_statements(spark, data_dir))


RECONCILE_STATEMENT_TOTALS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS},
valued AS (
    SELECT *, coalesce({sql.number("written", "DECIMAL(38,2)")}, 0) AS worth FROM statement_nodes),
below AS (
    SELECT doc_id, period_index, account_type, path[:depth] AS path, sum(worth) AS leaves
    FROM (SELECT *, unnest(range(1, len(path))) AS depth FROM valued WHERE is_leaf) GROUP BY ALL)
SELECT doc_id, period_index, account_type, array_to_string(path, '.') AS path, name,
       worth AS stated_total, coalesce(leaves, 0) AS leaf_total, worth - leaf_total AS difference
FROM valued LEFT JOIN below USING (doc_id, period_index, account_type, path)
WHERE NOT is_leaf AND difference <> 0
"""


def skipped_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that extraction silently drops, by document and reason."""
    return reconciliation.count_cell_outcomes(
        _read_reports(spark, data_dir), _read_statements(spark, data_dir)
    )


SKIPPED_CELL_COUNTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS},
fates AS (
    SELECT 'quickbooks' AS source_system, doc_id,
           CASE WHEN account_name IS NULL THEN 'nameless' WHEN value <> 0 THEN 'extracted'
                ELSE 'zero' END AS fate
    FROM report_cells
    UNION ALL
    SELECT 'rootfi', doc_id,
           CASE WHEN NOT is_dated THEN 'undated' WHEN NOT is_named THEN 'nameless'
                WHEN has_amount THEN 'extracted' ELSE 'zero' END
    FROM statement_nodes WHERE is_leaf)
SELECT source_system, doc_id, count(fate) AS candidates,
       count(*) FILTER (fate = 'undated') AS skipped_undated,
       count(*) FILTER (fate = 'nameless') AS skipped_nameless,
       count(*) FILTER (fate = 'zero') AS skipped_zero,
       count(*) FILTER (fate = 'extracted') AS extracted
FROM statuses LEFT JOIN fates USING (source_system, doc_id) WHERE status = 'valid' GROUP BY ALL
"""


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads, whose amounts would be double-counted if loaded."""
    return reconciliation.find_duplicate_uploads(
        inputs.read_all_documents(spark, data_dir)
    )


REPEATED_EXPORTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_PARTS}
SELECT source_system, doc_id, file_name, min(doc_id) OVER same_text AS first_doc_id,
       count(*) OVER same_text AS upload_count
FROM (FROM reports UNION ALL FROM statements) WHERE status = 'valid'
WINDOW same_text AS (PARTITION BY source_system, doc::TEXT) QUALIFY doc_id > first_doc_id
"""
