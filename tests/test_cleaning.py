"""Tests for cleaning, categorizing and quarantining records, using synthetic malformed values."""

import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import quarantine
from tallyhouse.operators import categories, cleaning
from tallyhouse.operators.categories import CategoryRules, Rule, categorize
from tallyhouse.sources.rejects import read_rejects
from tests.support import (
    NOON,
    make_account,
    account_id,
    frame,
    make_raw_df,
    make_record,
    values,
)


def test_normalize_casts_fields_and_derives_account_id(spark):
    raw_record = make_record(
        1, " Sales Revenue\t", " 10000.505 ", account_type="revenue"
    )
    (row,) = cleaning.normalize(make_raw_df(spark, raw_record)).collect()
    assert row.asDict() == {
        "record_id": 1,
        "account_id": "ea826ed006b17b76",
        "account_name": "Sales Revenue",
        "account_type": "revenue",
        "account_category": "Revenue",
        "parent_account": None,
        "source_system": "quickbooks",
        "source_account_id": None,
        "period_start": date(2024, 1, 1),
        "period_end": date(2024, 1, 31),
        "amount": Decimal("10000.51"),
        "currency": "USD",
        "source_record_id": None,
    }


def test_normalize_fills_missing_fields_with_defaults(spark):
    minimal_record = {
        "record_id": 1,
        "period_start": "2024-02-01",
        "period_end": "2024-01-01",
    }
    columns = (
        "account_id",
        "account_name",
        "account_type",
        "source_system",
        "currency",
        "amount",
    )
    assert values(cleaning.normalize(make_raw_df(spark, minimal_record)), *columns) == [
        (account_id("unknown", "other", ""), "", "other", "unknown", "USD", 0)
    ]


def test_error_type_reports_first_failed_validation(spark):
    raw_df = make_raw_df(
        spark,
        make_record(1, "x" * 501, "n/a", period_end=None),
        make_record(2, "x" * 501, ""),
        make_record(3, "x" * 501),
        make_record(4, " " + "🎪" * 500),
        make_record(5, parent_account=" " + "x" * 500),
        make_record(6, currency="x" * 11),
    )
    validated_df = cleaning.validate_records(raw_df)
    assert values(cleaning.accepted(validated_df), "record_id") == [(4,)]
    assert dict(
        values(cleaning.get_rejected_records(validated_df), "record_id", "error_type")
    ) == {
        1: "invalid_dates",
        2: "invalid_amount",
        3: "too_long",
        5: "too_long",
        6: "too_long",
    }


def test_categorize_with_default_rules(spark):
    expected = [
        ("Utilities", None, "Technology & IT", "name"),
        ("Gratuity", None, "Payroll & Compensation", "name"),
        ("Income Tax", None, "Revenue", "name"),
        ("Current Tax", None, "Facilities & Operations", "name"),
        ("rd_labor_expense", None, "Payroll & Compensation", "name"),
        ("rd_contractor_fee", None, "Research & Development", "name"),
        ("HOTEL", "Payroll", "Travel & Entertainment", "name"),
        ("Misc", "Marketing", "Marketing & Advertising", "parent"),
        ("Labor", "Expense pool", "Payroll & Compensation", "parent"),
        ("Misc", None, "Other Expenses", "default"),
    ]
    accounts = [make_account(1, name, parent=parent) for name, parent, _, _ in expected]
    categorized_df = categorize(frame(spark, schemas.ACCOUNTS, accounts))
    columns = ("account_name", "parent_account_name", "account_category", "matched_on")
    assert values(categorized_df, *columns) == expected


def test_keywords_match_literally_in_rule_id_order(spark):
    rules = CategoryRules(
        [Rule(9, "Late", "café"), Rule(2, "It's", "CAFÉ"), Rule(5, "Dot", "a.\\'")]
    )
    names = ["Café", "Cafe", "xa.\\'", "ab\\'"]
    accounts = [
        *(make_account(1, name) for name in names),
        make_account(1, "Café", "cogs"),
    ]
    categorized_df = categorize(frame(spark, schemas.ACCOUNTS, accounts), rules)
    assert values(categorized_df, "account_category", "rule_id") == [
        ("It's", 2),
        ("Other Expenses", None),
        ("Dot", 5),
        ("Other Expenses", None),
        ("Cost of Goods Sold", None),
    ]


def test_empty_rule_set_uses_fallback_category(spark):
    categorized_df = categorize(
        frame(spark, schemas.ACCOUNTS, [make_account(1, "Rent")]), CategoryRules([])
    )
    assert values(categorized_df, "account_category") == [("Other Expenses",)]


def test_rule_table_exceeding_max_rules_raises(spark):
    rules_df = spark.range(categories.MAX_RULES + 1).selectExpr(
        "id AS rule_id", "'c' AS category", "'k' AS keyword"
    )
    with pytest.raises(ValueError, match="at most"):
        CategoryRules.from_table(rules_df)


EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    " x ",
    "\\",
    "#",
    "",
    None,
]


def test_rejected_records_round_trip_through_csv(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        "\\N",
        "null",
        "é🎪",
        "a" + chr(0),
        chr(0),
        chr(0xFEFF),
        "x" * 10_000,
    ]
    records = [
        make_record(n, text, "bad", currency=text) for n, text in enumerate(texts)
    ]
    path = quarantine.quarantine(
        make_raw_df(spark, *records, make_record(99)), str(tmp_path), "till/feed"
    )

    assert re.fullmatch(r"failed_till_feed_\d{8}_\d{6}_[0-9a-f]{8}", Path(path).name)
    actual = values(
        read_rejects(spark, path).orderBy("record_id"), "account_name", "currency"
    )
    assert actual == [(text, text) for text in texts]

    name_counts = Counter()
    for csv_path in Path(path).glob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            name_counts.update(row["account_name"] for row in csv.DictReader(csv_file))
    assert name_counts == Counter(text or "" for text in texts)


def test_quarantine_writes_nothing_without_rejects(spark, tmp_path):
    assert (
        quarantine.quarantine(make_raw_df(spark, make_record(1)), str(tmp_path)) is None
    )
    assert not list(tmp_path.iterdir())


def test_replay_fixes_format_errors_and_quarantines_remaining_rejects(spark, tmp_path):
    recoverable = make_record(1, amount="$1,200.50", period_start=" 05/01/2024 ")
    raw_df = make_raw_df(
        spark,
        recoverable,
        recoverable,
        make_record(2, amount="n/a", period_end="31/01/2024"),
        make_record(3),
    )
    rejects_df = read_rejects(spark, quarantine.quarantine(raw_df, str(tmp_path)))
    replay_result = quarantine.replay(rejects_df, str(tmp_path))

    columns = ("record_id", "first_error", "outcome", "period_start", "amount")
    assert sorted(values(replay_result.outcomes, *columns)) == [
        (1, "invalid_dates", "recovered", date(2024, 1, 5), Decimal("1200.50")),
        (2, "invalid_dates", "invalid_amount", None, None),
    ]
    recovered_df = schemas.enforce_schema(
        spark.read.parquet(replay_result.recovered_path), schemas.RAW_RECORDS
    )
    assert values(cleaning.normalize(recovered_df), "record_id") == [(1,)]
    assert recovered_df.first()["extracted_at"] > NOON
    still_rejected_df = read_rejects(spark, replay_result.rejects_path)
    assert values(still_rejected_df, "record_id", "error_type") == [
        (2, "invalid_amount")
    ]
