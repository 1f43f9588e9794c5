"""Tests for the financial close job, with hand-computed expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import closing
from tests.support import NOON, make_account, attach_star, make_fact, frame, values

ACCOUNTS = [
    make_account(1, "Sales", "revenue"),
    make_account(2, " SALES ", "revenue", source="rootfi"),
    make_account(3, "Rent"),
]
FACTS = [
    make_fact(1, "2024-01", 100, created_at=NOON + timedelta(days=1), currency=" eur"),
    make_fact(1, "2024-01", 90),
    make_fact(1, "2024-01", 5, source_record_id=""),
    make_fact(2, "2024-01", 70),
    make_fact(2, "2024-01", 70),
    make_fact(3, "2024-02", 20, currency="GBP"),
    make_fact(9, "2024-02", 1000),
    make_fact(1, "2024-04", 8, currency="GBP"),
    make_fact(2, "2024-04", 9),
]


@pytest.fixture
def rates(spark):
    return frame(
        spark, schemas.EXCHANGE_RATES, [(1, "EUR", 2023, 12, Decimal("1.10005"), NOON)]
    )


def test_each_fact_is_retained_or_removed_at_first_failed_stage(
    warehouse, tmp_path, rates, any_size
):
    facts_df = attach_star(warehouse, tmp_path / "star", ACCOUNTS, FACTS).table(
        "fact_financials"
    )
    bridge_df = closing.close_books(warehouse, rates)
    ledger_df = warehouse.table(closing.LEDGER)
    removed_df = warehouse.table(closing.REMOVED)

    assert dict(values(ledger_df, "fact_key", "dollar_amount")) == {
        1: Decimal("110.01"),
        3: 5,
    }
    assert dict(values(removed_df, "fact_key", "removed_at")) == {
        7: "matched",
        **dict.fromkeys([2, 4], "deduplicated"),
        **dict.fromkeys([5, 9], "single_source"),
        **dict.fromkeys([6, 8], "convertible"),
    }
    output_rows = values(ledger_df, *facts_df.columns) + values(
        removed_df, *facts_df.columns
    )
    assert (
        sorted(output_rows)
        == values(facts_df)
        == values(warehouse.table("fact_financials"))
    )
    assert values(bridge_df, "stage", "fact_count", "net_profit", "profit_change") == [
        ("booked", 7, 315, None),
        ("matched", 6, 315, 0),
        ("deduplicated", 4, 155, -160),
        ("single_source", 3, 85, -70),
        ("convertible", 2, 105, 20),
        ("converted", 2, Decimal("115.01"), Decimal("10.01")),
        ("booked", 2, 17, None),
        ("matched", 2, 17, 0),
        ("deduplicated", 2, 17, 0),
        ("single_source", 1, 8, -9),
        ("convertible", 0, 0, -8),
        ("converted", 0, 0, 0),
    ]


def test_rerun_overwrites_ledger_and_removed_tables(warehouse, tmp_path, rates):
    attach_star(warehouse, tmp_path / "star", ACCOUNTS, FACTS)
    closing.close_books(warehouse, rates)
    closing.close_books(warehouse, rates.limit(0), source_order=["rootfi"])
    assert sorted(values(warehouse.table(closing.LEDGER), "fact_key")) == [(5,), (9,)]
    assert warehouse.table(closing.REMOVED).count() == 7
