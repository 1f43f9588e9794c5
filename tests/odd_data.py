"""A small synthetic dataset of edge cases: nulls, ties, duplicates and invalid keys."""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests import samples
from tests.support import (
    NOON,
    make_account,
    document_rows,
    make_event,
    make_fact,
    make_record,
    star_tables,
)

PADDING = chr(0xA0)
NAMES = ["Rent", "RENT", f"{PADDING}Rent\t", "Rents", "Café R&D", "rd_wages"]
NAMES += ["🎪" * 21, "", 'a"b,\nc']
TYPES = ["revenue", "expense", "expense", "cogs", "other", "Expense"]
CATEGORIES = [
    None,
    "Revenue",
    "Taxes & Fees",
    "taxes & fees ",
    "A category with a very long name",
]
SOURCES = ["quickbooks", "rootfi"]
DAYS = ["2024-01-01", "2024-1-1T09:00", "2019-12-31", "2024-01-31"]
DAYS += ["31/01/2024", "2024-02-30", None]
AMOUNTS = ["10", "10.005", "-1e1", " 0.004 ", "$1,000", "", "1e18", None]


def _random_accounts(choice):
    accounts = [
        make_account(
            key * 3, *map(choice, (NAMES, TYPES, CATEGORIES, [None, *NAMES], SOURCES))
        )
        for key in range(70)
    ]
    return list({row["account_id"]: row for row in accounts}.values())


def _random_facts(choice, accounts):
    account_keys = [row["account_key"] for row in accounts] + [0] * 20 + [1000]
    months = [
        f"{year}-{month}"
        for year in (2021, 2023, 2024, 2025)
        for month in (1, 2, 4, 7, 12)
    ]
    return [
        make_fact(
            choice(account_keys),
            choice(months),
            choice(["10", "-10", "0", "0.01", "10"] * 6 + ["12345.67"]),
            currency=choice(["USD", "usd ", "", "EUR"]),
            source_key=choice([1, 1, 4, 4, 9]),
            source_record_id=choice([None, "", "7"]),
            created_at=NOON + timedelta(days=choice([0, 0, 180.5, 300])),
        )
        for _ in range(1200)
    ]


def _random_records(choice):
    unique_records = [
        make_record(
            record_id,
            choice([*NAMES, None, "x" * 501]),
            choice(AMOUNTS[:3] + AMOUNTS),
            batch_id=choice([-1, 2, 3]),
            extracted_at=NOON + timedelta(minutes=choice([0, 59, 60, 5000])),
            account_type=choice(["expense", "expense", "revenue", None]),
            parent_account=choice([None, "", "Bank"]),
            period_start=choice(DAYS[:2] * 3 + DAYS),
            period_end=choice(["2024-01-31"] * 20 + DAYS),
            currency=choice(["USD", "USD", "usd", None]),
            source_system=choice([*SOURCES, *SOURCES, "ROOTFI", "new_2feed", None]),
            source_account_id=choice([None, "a", "b"]),
            source_record_id=choice([None, ""]),
        )
        for record_id in range(500)
    ]
    return unique_records + [choice(unique_records) for _ in range(60)]


def _random_events(choice):
    unique_events = [
        make_event(
            event_id,
            f"run {choice(range(70))}",
            choice(["started", "started", "completed", "completed", "failed"]),
            choice([0, 0, 0.01, 60, 61, 50_000]),
            choice(SOURCES),
            choice([0, 7]),
            choice([0, 1]),
        )
        for event_id in range(160)
    ]
    return unique_events + [choice(unique_events) for _ in range(20)]


def _random_report(choice):
    def make_row(depth):
        children = [
            make_row(depth + 1) for _ in range(choice([0, 1, 3]) if depth < 3 else 0)
        ]
        cells = [choice([*AMOUNTS, 7]) for _ in range(choice([0, 3, 3, 4]))]
        row = samples.data_row(
            choice(NAMES), *cells, below=children[0] if len(children) == 1 else children
        )
        return choice(
            [
                row,
                row,
                samples.section(choice(["Income", "Expenses", "COGS", ""]), children),
            ]
        )

    columns = [samples.DECEMBER, samples.JANUARY, samples.money_column("Total")]
    return samples.make_report(
        [make_row(0) for _ in range(4)], columns, choice(["EUR", "", None])
    )


def _random_statement(choice):
    def make_item(depth):
        children = [
            make_item(depth + 1) for _ in range(choice([0, 2, 3]) if depth < 3 else 0)
        ]
        value = choice([*AMOUNTS, 0, 1.005, 10])
        return samples.line_item(
            choice([*NAMES, None]),
            value,
            *children,
            account_id=choice([None, "a", "b"]),
        )

    def make_period():
        sections = {
            name: [make_item(0), make_item(0)]
            for name in ("revenue", "operating_expenses", "taxes")
        }
        metadata = {
            "rootfi_id": choice([1, "x", None]),
            "currency_id": choice(["EUR", "", None]),
        }
        return samples.period(choice(DAYS), "2024-01-31", **metadata, **sections)

    return samples.make_statement(make_period(), make_period(), make_period())


def _random_rates(choice):
    rates = [None, *map(Decimal, ("0", "-1", "0.5", "1.000500", "1.25"))]
    currency_codes = ["EUR", " eur", "USD", ""]
    return [
        (
            key,
            choice(currency_codes),
            choice([2023, 2024]),
            choice([2, 3, 7]),
            choice(rates),
            timestamp,
        )
        for key, timestamp in enumerate([NOON + timedelta(days=1), NOON] * 30)
    ]


def make_edge_case_tables(seed=8):
    """Return the rows of the edge-case dataset, keyed by table name."""
    choice = random.Random(seed).choice
    accounts = _random_accounts(choice)
    malformed_docs = [
        None,
        "",
        "[]",
        json.dumps(samples.REPORT)[:99],
        {"data": {}},
        {"data": []},
    ]
    return star_tables(accounts, _random_facts(choice, accounts)) | {
        "raw_records": _random_records(choice),
        "run_events": _random_events(choice),
        "category_rules": [
            (3, "Premises", "RENT"),
            (1, "Food", "CAFÉ"),
            (2, "Spanning", "s bank"),
        ],
        "category_reviews": [
            (1, 0, "Food", NOON),
            (2, 0, None, NOON),
            (3, 999, "Food", NOON),
        ],
        "column_reports": document_rows(
            [*[_random_report(choice) for _ in range(6)], *malformed_docs]
        ),
        "period_statements": document_rows(
            [*malformed_docs, *[_random_statement(choice) for _ in range(6)]]
        ),
        "exchange_rates": _random_rates(choice),
    }
