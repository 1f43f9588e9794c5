"""Test data builders and result comparison helpers."""

import calendar
import hashlib
import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import schemas
from tallyhouse.operators.star import Star

NOON = datetime(2025, 1, 1, 12)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,6)": pa.decimal128(12, 6),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema, rows):
    """Build an Arrow table with the given schema from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: ARROW_TYPES[t] for n, t in schema.items()})
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schemas.to_ddl(schema))


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def write_dataset(data_dir, **tables):
    """Write a Parquet dataset with the given rows. Unspecified tables are written empty."""
    for name, schema in schemas.DATASET_TABLES.items():
        write_parquet(Path(data_dir) / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def values(df, *columns):
    """Collect DataFrame rows as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _same_value(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows are equal within float tolerance, ignoring order unless ``ordered``."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for name in schemas.DATASET_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def account_id(source, account_type, name):
    return hashlib.sha256(
        f"{source}:{account_type}:{name}".lower().encode()
    ).hexdigest()[:16]


def make_account(
    key,
    name,
    kind="expense",
    category=None,
    parent=None,
    source="quickbooks",
    **overrides,
):
    return {
        "account_key": key,
        "account_id": account_id(source, kind, name),
        "account_name": name,
        "account_type": kind,
        "account_category": category,
        "parent_account_name": parent,
        "is_parent": False,
        "source_system": source,
        "created_at": NOON,
        "updated_at": NOON,
    } | overrides


def make_fact(account_key, year_month, amount, **overrides):
    """Build a monthly fact row without a ``fact_key``; ``with_fact_keys`` assigns it."""
    year, month = map(int, year_month.split("-"))
    quarter = (month + 2) // 3
    return {
        "account_key": account_key,
        "period_start_key": year * 10000 + month * 100 + 1,
        "period_end_key": year * 10000
        + month * 100
        + calendar.monthrange(year, month)[1],
        "source_key": 1,
        "amount": Decimal(str(amount)),
        "currency": "USD",
        "year": year,
        "quarter": quarter,
        "month": month,
        "year_quarter": f"{year}-Q{quarter}",
        "created_at": NOON,
        "updated_at": NOON,
    } | overrides


def with_fact_keys(facts):
    return [{"fact_key": key} | row for key, row in enumerate(facts, 1)]


def calendar_days(start_date=date(2022, 1, 1), end_date=date(2025, 12, 31)):
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    quarters = [(day.month + 2) // 3 for day in days]
    return [
        (
            int(f"{d:%Y%m%d}"),
            d,
            d.year,
            q,
            d.month,
            f"{d:%B}",
            f"{d.year}-Q{q}",
            f"{d:%Y-%m}",
        )
        for d, q in zip(days, quarters, strict=True)
    ]


def star_tables(accounts, facts):
    return {
        "dim_account": accounts,
        "fact_financials": with_fact_keys(facts),
        "dim_date": calendar_days(),
        "dim_source": [
            (1, "quickbooks", None, NOON, NOON),
            (4, "rootfi", "Kept", NOON, NOON),
        ],
    }


def make_star(spark, accounts, facts=()):
    tables = star_tables(accounts, facts)
    return Star(lambda name: frame(spark, schemas.STAR_TABLES[name], tables[name]))


def attach_star(warehouse, data_dir, accounts, facts=()):
    """Write a small star schema to Parquet and attach its tables to the warehouse."""
    write_dataset(data_dir, **star_tables(accounts, facts))
    return warehouse.attach(
        {name: f"{data_dir}/{name}.parquet" for name in schemas.STAR_TABLES}
    )


def make_record(record_id, name="Rent", amount="10", **overrides):
    return {
        "record_id": record_id,
        "batch_id": 1,
        "extracted_at": NOON,
        "account_name": name,
        "account_type": "expense",
        "period_start": "2024-01-01",
        "period_end": "2024-01-31",
        "amount": amount,
        "currency": "USD",
        "source_system": "quickbooks",
    } | overrides


def make_raw_df(spark, *records):
    return frame(spark, schemas.RAW_RECORDS, records)


def make_event(
    event_id, run_id, status, offset_minutes, source="quickbooks", processed=0, failed=0
):
    event_time = NOON + timedelta(minutes=offset_minutes)
    return (event_id, run_id, source, status, event_time, processed, failed, None)


def document_rows(bodies):
    """Build document rows with IDs from 1, serializing bodies other than str or None as JSON."""
    texts = [b if b is None or isinstance(b, str) else json.dumps(b) for b in bodies]
    return [
        (doc_id, f"{doc_id}.json", NOON, text) for doc_id, text in enumerate(texts, 1)
    ]


def documents(spark, *bodies):
    return frame(spark, schemas.DOCUMENTS, document_rows(bodies))


def make_export_folder(export_dir, *bodies):
    export_dir.mkdir(parents=True)
    for _, file_name, _, text in document_rows(bodies):
        (export_dir / file_name).write_text(text, encoding="utf-8")
    return str(export_dir)
