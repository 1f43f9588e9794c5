"""Input and warehouse schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

DOCUMENTS = {
    "doc_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "body": "string",
}

# Fields extracted for one account and period. All values are strings until they are cleaned.
RECORD_FIELDS = {
    "account_name": "string",
    "account_type": "string",
    "parent_account": "string",
    "period_start": "string",
    "period_end": "string",
    "amount": "string",
    "currency": "string",
    "source_system": "string",
    "source_account_id": "string",
    "source_record_id": "string",
}

RAW_RECORDS = {
    "record_id": "bigint",
    "batch_id": "bigint",
    "extracted_at": "timestamp_ntz",
    **RECORD_FIELDS,
}

# Maximum length, in characters, that the warehouse accepts for each string field of a record.
MAX_LENGTHS = {
    "account_name": 500,
    "parent_account": 500,
    "account_type": 100,
    "source_system": 50,
    "currency": 10,
    "source_account_id": 255,
    "source_record_id": 255,
}

AUDIT_TIMESTAMPS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}

FACTS = {
    "fact_key": "bigint",
    "account_key": "bigint",
    "period_start_key": "bigint",
    "period_end_key": "bigint",
    "source_key": "bigint",
    "amount": "decimal(20,2)",
    "currency": "string",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "year_quarter": "string",
    "source_record_id": "string",
    **AUDIT_TIMESTAMPS,
}

# Lineage columns: the run that loaded the row and its source document or batch.
LINEAGE = {"run_id": "string", "delivery_id": "bigint"}

ACCOUNTS = {
    "account_key": "bigint",
    "account_id": "string",
    "account_name": "string",
    "account_type": "string",
    "account_category": "string",
    "parent_account_name": "string",
    "is_parent": "boolean",
    "source_system": "string",
    "source_account_id": "string",
    **AUDIT_TIMESTAMPS,
}

DATES = {
    "date_key": "bigint",
    "date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "year_quarter": "string",
    "year_month": "string",
}

SOURCES = {
    "source_key": "bigint",
    "source_name": "string",
    "source_description": "string",
    **AUDIT_TIMESTAMPS,
}

RUN_EVENTS = {
    "event_id": "bigint",
    "run_id": "string",
    "source_system": "string",
    "status": "string",
    "event_at": "timestamp_ntz",
    "records_processed": "bigint",
    "records_failed": "bigint",
    "error_message": "string",
}

LOAD_COUNTS = {
    "documents": "bigint",
    "invalid_documents": "bigint",
    "records_processed": "bigint",
    "records_failed": "bigint",
    "accounts_added": "bigint",
    "amount_loaded": "decimal(38,2)",
}

REJECTS = {
    "record_id": "bigint",
    "delivery_id": "bigint",
    **RECORD_FIELDS,
    "error_message": "string",
    "error_type": "string",
}

CATEGORY_RULES = {"rule_id": "bigint", "category": "string", "keyword": "string"}

CATEGORY_REVIEWS = {
    "review_id": "bigint",
    "account_key": "bigint",
    "category": "string",
    "reviewed_at": "timestamp_ntz",
}

MEANING_REVIEWS = {
    "review_id": "bigint",
    "account_key": "bigint",
    "other_account_key": "bigint",
    "same_meaning": "boolean",
    "reviewed_at": "timestamp_ntz",
}

EXCHANGE_RATES = {
    "rate_id": "bigint",
    "currency": "string",
    "year": "int",
    "month": "int",
    "rate": "decimal(12,6)",
    "published_at": "timestamp_ntz",
}

QUESTIONS = {"question_id": "bigint", "question": "string", "as_of": "date"}

STAR_TABLES = {
    "dim_account": ACCOUNTS,
    "dim_date": DATES,
    "dim_source": SOURCES,
    "fact_financials": FACTS,
}

WAREHOUSE_TABLES = {
    **STAR_TABLES,
    "fact_financials": FACTS | LINEAGE,
    "load_runs": RUN_EVENTS | LOAD_COUNTS | {"load_key": "string"},
}

DATASET_TABLES = {
    **STAR_TABLES,
    "column_reports": DOCUMENTS,
    "period_statements": DOCUMENTS,
    "raw_records": RAW_RECORDS,
    "run_events": RUN_EVENTS,
    "category_rules": CATEGORY_RULES,
    "category_reviews": CATEGORY_REVIEWS,
    "meaning_reviews": MEANING_REVIEWS,
    "exchange_rates": EXCHANGE_RATES,
    "questions": QUESTIONS,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def enforce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the declared columns from ``df``, or raise ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in schema.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(*schema)
