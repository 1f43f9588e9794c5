"""Synthetic export documents for tests, and helpers to build them."""


def money_column(title, start=None, end=None):
    dates = {"StartDate": start, "EndDate": end}
    metadata = [
        {"Name": name, "Value": value} for name, value in dates.items() if value
    ]
    return {"ColTitle": title, "ColType": "Money", "MetaData": metadata}


def data_row(name, *cells, below=None):
    row = {"type": "Data", "ColData": [{"value": value} for value in (name, *cells)]}
    return row if below is None else row | {"Rows": {"Row": below}}


def section(group, below):
    return {"type": "Section", "group": group, "Rows": {"Row": below}}


DECEMBER = money_column("Dec 2023", "2023-12-01", "2023-12-31")
JANUARY = money_column("Jan 2024", "2024-01-01", "2024-01-31")


def make_report(rows, columns=(JANUARY,), currency="USD"):
    return {
        "data": {
            "Header": {"Currency": currency},
            "Columns": {"Column": [{"ColTitle": "", "ColType": "Account"}, *columns]},
            "Rows": {"Row": rows},
        }
    }


def line_item(name, value=None, *below, **extra_fields):
    return {"name": name, "value": value, "line_items": list(below)} | extra_fields


def period(start="2024-03-01", end="2024-03-31", **extra_fields):
    return {"period_start": start, "period_end": end} | extra_fields


def make_statement(*periods):
    return {"data": list(periods)}


REPORT = make_report(
    [
        section("Income", [data_row(" Widgets ", "$1,000.00", "1500", "2500")]),
        section("COGS", data_row("Steel", "400", "")),
        section(
            "Expenses",
            [data_row("Travel", "0.00", "200", below=[data_row("Misc", "(5)", "-50")])],
        ),
        data_row("Suspense", 7, "30"),
    ],
    columns=[DECEMBER, JANUARY, money_column("Total")],
)

STATEMENT = make_statement(
    period(
        "2024-03-01T00:00:00-08:00",
        "2024-03-31T23:59:59-08:00",
        rootfi_id=11,
        currency_id=None,
        revenue=[
            line_item(
                "Trading",
                500,
                line_item("Goods", 500, line_item("Widgets", 500, account_id="r1")),
            )
        ],
        cost_of_goods_sold=[line_item("Direct", 99)],
        operating_expenses=[
            line_item(
                "Payroll",
                None,
                line_item("Bonus", "60"),
                line_item("Idle"),
                line_item(" ", 9, line_item("Lost", 9)),
            ),
            line_item("Marketing", None, line_item("BONUS", 40)),
        ],
    ),
    period(
        "",
        "2024-04-30",
        rootfi_id=12,
        revenue=[line_item("Trading", 1, line_item("Widgets", 1))],
    ),
)
