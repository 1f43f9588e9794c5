"""Tests for data quality checks on records, accounts, facts and runs.

All defects are synthetic, and expected results are computed by hand.
"""

import math
from datetime import timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import upkeep
from tallyhouse.operators import categories, quality, reconciliation, runs, series
from tests.samples import REPORT, STATEMENT
from tests.support import (
    NOON,
    make_account,
    attach_star,
    documents,
    make_event,
    make_fact,
    frame,
    with_fact_keys,
    make_raw_df,
    make_record,
    make_star,
    values,
)


def test_constraints_apply_to_raw_values(spark):
    duplicate = make_record(1, currency=None)
    records = make_raw_df(
        spark,
        *[duplicate, duplicate],
        make_record(2, " " + "🎪" * 500, "999999999999999999.995"),
        make_record(3, "🎪" * 500, "-999999999999999999.994", currency=""),
        make_record(4, amount="unreadable", period_start="never"),
    )
    assert sorted(values(quality.find_constraint_violations(records))) == [
        (1, "currency", "not_null", 2),
        (1, "record_id", "unique", 2),
        (2, "account_name", "length", 1),
        (2, "amount", "range", 1),
    ]


def test_scorecard_counts_each_defect_independently(spark):
    invalid_record = make_record(
        1, "\xa0", "1e18", account_type="Expense", period_end=None, currency="usd"
    )
    records = make_raw_df(
        spark,
        *[invalid_record, invalid_record],
        make_record(2, amount="0.004", period_end="2023-12-31"),
        make_record(
            3, None, None, account_type=None, currency=None, source_system=None
        ),
        make_record(4, source_system="unknown"),
    )
    assert sorted(values(quality.build_scorecard(records))) == [
        ("quickbooks", 3, 1, 2, 2, 2, 1, 2, 1, 0, 2),
        ("unknown", 2, 0, 1, 0, 0, 0, 0, 1, 1, 0),
    ]


def test_standard_categories_require_exact_match(spark):
    category_names = ["Revenue", "Revenue", "revenue", None]
    accounts = [
        make_account(key, f"A{key}", category=name)
        for key, name in enumerate(category_names)
    ]
    counts = categories.count_accounts_by_category(
        frame(spark, schemas.ACCOUNTS, accounts)
    )
    assert set(values(counts.where("account_count > 0"))) == {
        ("Revenue", True, 2),
        ("revenue", False, 1),
        (None, False, 1),
    }
    assert values(counts.where("account_count = 0"), "is_standard") == [(True,)] * 12


def test_rule_usage_counts_assigned_accounts_and_their_latest_reviews(spark):
    names = ["Audit", "IT help", "Edit suite", "Rent"]
    accounts = [make_account(key, name) for key, name in enumerate(names)]
    accounts.append(make_account(9, "IT", "revenue"))
    later = NOON + timedelta(days=1)
    reviews = [(1, 0, "Tech", NOON), (2, 0, "Fees", later)]
    reviews += [(3, 1, "Tech", NOON), (4, 1, None, later)]
    usage = categories.rule_usage(
        frame(spark, schemas.ACCOUNTS, accounts),
        frame(spark, schemas.CATEGORY_RULES, [(1, "Tech", "it"), (2, "Fees", "audit")]),
        frame(spark, schemas.CATEGORY_REVIEWS, reviews),
    )
    assert sorted(values(usage)) == [
        (1, "Tech", "it", 3, 2, 1, 50),
        (2, "Fees", "audit", 0, 0, 0, None),
    ]


def test_load_health_groups_runs_by_first_month_with_latest_status(spark, any_size):
    completed_event = make_event(2, "quick", "completed", 1, processed=5, failed=1)
    events = [
        *[make_event(1, "quick", "started", 0), completed_event, completed_event],
        *[make_event(3, "again", "started", 0), make_event(4, "again", "started", 1)],
        make_event(5, "again", "completed", 2.5),
        *[
            make_event(7, "revoked", "failed", 9),
            make_event(6, "revoked", "completed", 9, processed=99),
        ],
        make_event(8, "startless", "completed", 0, processed=3),
        *[
            make_event(9, "overnight", "started", -800),
            make_event(10, "overnight", "started", 0),
        ],
    ]
    assert sorted(
        values(runs.load_health(frame(spark, schemas.RUN_EVENTS, events)))
    ) == [
        ("quickbooks", "2024-12", 1, 0, 0, 1, 0, 0, None, None),
        ("quickbooks", "2025-01", 4, 3, 1, 0, 8, 1, 11.11, 105),
    ]


def test_outlier_detection_requires_twelve_facts_and_nonzero_variance(spark, any_size):
    amounts_by_account = {1: [-12, *[0] * 11], 2: [999, *[0] * 10], 3: [5] * 12}
    facts = with_fact_keys(
        [
            make_fact(key, "2024-01", n)
            for key, amounts in amounts_by_account.items()
            for n in amounts
        ]
    )
    (outlier,) = values(series.find_outlier_facts(frame(spark, schemas.FACTS, facts)))
    assert outlier[:3] == (1, 1, -12)
    assert outlier[3:] == pytest.approx((-1, math.sqrt(12), -11 / math.sqrt(12)))


def test_freshness_lists_sources_without_facts_and_facts_without_a_source(spark):
    later = NOON + timedelta(days=3)
    facts = [make_fact(1, "2023-12", 1, created_at=later), make_fact(1, "2024-02", 1)]
    star = make_star(spark, [], [*facts, make_fact(1, "2022-01", 1, source_key=9)])
    assert sorted(values(quality.source_freshness(star))) == [
        (1, "quickbooks", 2, "2023-12", "2024-02", 2024, later),
        (4, "rootfi", 0, None, None, None, None),
        (9, None, 1, "2022-01", "2022-01", 2022, NOON),
    ]


def test_only_later_copies_of_valid_documents_are_duplicate_uploads(spark):
    tables = {
        "quickbooks": documents(spark, "{", REPORT, "{", REPORT, REPORT),
        "rootfi": documents(spark, REPORT, REPORT, STATEMENT),
    }
    duplicates = reconciliation.find_duplicate_uploads(tables)
    actual = values(
        duplicates, "source_system", "doc_id", "first_doc_id", "upload_count"
    )
    assert sorted(actual) == [("quickbooks", 4, 2, 3), ("quickbooks", 5, 2, 3)]


SHARED_ACCOUNTS = [
    make_account(1, "Rent"),
    make_account(2, " RENT\xa0", source="rootfi"),
    make_account(3, "Rent", source="bank"),
    make_account(4, "Rent", source="till"),
    make_account(5, "Rent", "cogs", source="rootfi"),
]
SHARED_FACTS = [
    *[
        make_fact(1, "2024-01", 4),
        make_fact(1, "2024-01", 4),
        make_fact(2, "2024-01", 8),
    ],
    *[make_fact(1, "2024-02", 0)],
    *[make_fact(2, "2024-03", 5), make_fact(3, "2024-03", 6)],
    *[make_fact(1, "2024-04", 1), make_fact(2, "2024-04", 3, period_end_key=20240630)],
    *[
        make_fact(4, "2024-05", 7),
        make_fact(3, "2024-05", 2),
        make_fact(5, "2024-01", 9),
        make_fact(99, "2024-01", 1),
    ],
]


def test_sources_are_reconciled_on_shared_accounts(spark):
    differences = reconciliation.source_differences(
        make_star(spark, SHARED_ACCOUNTS, SHARED_FACTS)
    )
    assert sorted(values(differences)) == [
        ("expense", "rent", 2024, 1, 8, 8, 0, "match"),
        ("expense", "rent", 2024, 2, 0, None, 0, "report_only"),
        ("expense", "rent", 2024, 3, None, 5, -5, "statement_only"),
        ("expense", "rent", 2024, 4, 1, 3, -2, "differs"),
    ]


def test_overlap_resolution_keeps_all_facts_from_highest_priority_source(
    warehouse, tmp_path, any_size
):
    attach_star(warehouse, tmp_path / "star", SHARED_ACCOUNTS, SHARED_FACTS)
    assert sorted(values(upkeep.resolve_source_overlap(warehouse))) == [
        ("2024-Q1", "cogs", "rootfi", 1, 9, 0, 0),
        ("2024-Q1", "expense", "bank", 0, 0, 1, 6),
        ("2024-Q1", "expense", "quickbooks", 3, 8, 0, 0),
        ("2024-Q1", "expense", "rootfi", 1, 5, 1, 8),
        ("2024-Q2", "expense", "bank", 1, 2, 0, 0),
        ("2024-Q2", "expense", "quickbooks", 1, 1, 0, 0),
        ("2024-Q2", "expense", "rootfi", 1, 3, 0, 0),
        ("2024-Q2", "expense", "till", 0, 0, 1, 7),
    ]
    remaining_facts = warehouse.table("fact_financials")
    assert sorted(values(remaining_facts, "fact_key")) == [
        (key,) for key in (1, 2, 4, 5, 7, 8, 10, 11)
    ]
    assert dict(remaining_facts.dtypes) == schemas.WAREHOUSE_TABLES["fact_financials"]
    assert upkeep.resolve_source_overlap(warehouse).where("dropped_count > 0").isEmpty()


def test_source_priority_is_configurable(warehouse, tmp_path):
    attach_star(warehouse, tmp_path / "star", SHARED_ACCOUNTS, SHARED_FACTS)
    dropped_summary = upkeep.resolve_source_overlap(
        warehouse, ["till", "rootfi"]
    ).where("dropped_count > 0")
    actual = values(dropped_summary, "source_system", "dropped_amount")
    assert sorted(actual) == [("bank", 2), ("bank", 6), ("quickbooks", 8)]
