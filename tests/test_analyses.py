"""Tests for analyses and breakdowns, with hand-computed results covering ties, nulls and gaps."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.operators import series
from tallyhouse.operators.categories import CategoryRules, Rule
from tallyhouse.reports import analyses, breakdowns, catalog, currencies, standard
from tests import support
from tests.support import NOON, make_account, assert_same_rows, make_fact, frame, values


@pytest.fixture(scope="module")
def star(spark):
    accounts = [
        make_account(1, "Sales", "revenue", "Trade"),
        make_account(2, "Sales", "revenue", None, source="rootfi"),
        make_account(3, "Steel", "cogs", "Trade"),
        make_account(4, "Rent", category="Site", parent="Premises"),
        make_account(5, "Rent", source="rootfi"),
        make_account(6, "Café", category="Food"),
        make_account(7, "rd_wages", category="People"),
        make_account(8, "Idle rd-lab", "other"),
    ]
    facts = [
        make_fact(1, "2022-03", 50),
        make_fact(1, "2024-01", -40),
        make_fact(2, "2024-07", 60, source_key=4),
        make_fact(3, "2024-01", 10),
        make_fact(3, "2024-01", 10),
        make_fact(4, "2023-12", -8),
        make_fact(4, "2024-01", 12, source_key=4),
        make_fact(5, "2024-04", 12, source_key=9),
        make_fact(6, "2024-04", 20, period_end_key=20300101),
        make_fact(7, "2023-12", 5),
        make_fact(99, "2024-01", 1000),
    ]
    return support.make_star(spark, accounts, facts)


def test_ledger_report_inner_joins_all_dimensions_and_uses_fact_source(star):
    ledger_df = standard.ledger_report(star)
    assert values(ledger_df, "fact_key") == [
        (key,) for key in (3, 7, 2, 4, 5, 6, 10, 1)
    ]
    period_dates = date(2024, 1, 1), date(2024, 1, 31)
    assert values(ledger_df)[1] == (
        *(7, "Rent", "expense", "Site", "Premises", 12, "USD", 2024, 1, 1, "2024-Q1"),
        *(*period_dates, "January", "2024-01", "rootfi", None),
    )


def test_recreate_views_returns_row_count_and_total_per_view(star):
    assert values(catalog.recreate_views(star)) == [
        ("v_monthly_summary", 7, 131),
        ("v_category_performance", 7, 59),
        ("v_profit_loss", 5, 9),
        ("v_yoy_growth", 6, 17),
        ("v_top_accounts_yearly", 9, 131),
        ("v_top_accounts_quarterly", 9, 131),
        ("v_trend_analysis", 7, 131),
        ("v_ai_financial_data", 8, 99),
    ]


def test_compare_quarters_treats_missing_quarter_as_zero(star):
    assert sorted(values(analyses.compare_quarters(star, "2024-Q1", "2024-Q2"))) == [
        ("cogs", 20, 0, -20, -100),
        ("expense", 12, 32, 20, 166.67),
        ("revenue", -40, 0, 40, -100),
    ]
    cross_year_df = analyses.compare_quarters(star, "2023-Q4", "2024-Q3")
    assert sorted(values(cross_year_df)) == [
        ("expense", -3, 0, 3, -100),
        ("revenue", 0, 60, 60, None),
    ]


def test_new_category_increases_from_zero_but_is_excluded_from_top_growth(star):
    assert values(analyses.category_increase(star, 2024, 2023)) == [
        (1, "Food", 20, 0, 20, None),
        (2, "Site", 12, -8, 20, -250),
    ]
    assert values(analyses.top_growing_category(star, 2024, 2023)) == [("Site", 20)]
    assert values(analyses.top_growing_category(star, 2023, 2024)) == [("Site", -20)]
    assert analyses.top_growing_category(star, 2023, 2022).isEmpty()


def test_yoy_report_computes_growth_when_prior_year_is_missing(spark):
    facts = [make_fact(1, "2021-01", 1), make_fact(1, "2024-01", 5)]
    sparse_star = support.make_star(
        spark, [make_account(1, "Rent", category="Site")], facts
    )
    assert values(standard.yoy_report(sparse_star, 2024)) == [
        ("Site", "expense", 2024, 5, None, 5, None)
    ]


def test_monthly_margin_uses_signed_revenue(star):
    assert values(analyses.monthly_margin(star, 2024)) == [
        ("2024-01", -40, 32, -72, 180),
        ("2024-04", 0, 32, -32, None),
        ("2024-07", 60, 0, 60, 100),
    ]


def test_revenue_change_uses_latest_prior_period_with_revenue(star):
    assert values(analyses.quarterly_revenue_change(star, 2024)) == [
        ("2024-Q1", -40, None, None),
        ("2024-Q3", 60, -40, -250),
    ]
    assert values(analyses.account_growth(star)) == [
        ("Sales", "revenue", 2022, 50, None, None),
        ("Sales", "revenue", 2024, 20, 50, -30),
    ]


def test_category_by_quarter_aggregates_across_account_types(star):
    assert values(analyses.category_by_quarter(star, 2024)) == [
        ("2024-Q1", "Site", 1, 12, 12),
        ("2024-Q1", "Trade", 2, -20, -20 / 3),
        ("2024-Q2", "Food", 1, 20, 20),
    ]


def test_largest_accounts_sorts_null_category_last_on_ties(star):
    assert values(analyses.largest_accounts_in_year(star, 2024)) == [
        (1, "Café", "Food", 20, 1),
        (2, "Rent", "Site", 12, 1),
        (3, "Rent", None, 12, 1),
    ]


def test_expense_change_driver_has_largest_absolute_change(spark):
    accounts = [
        make_account(1, "A"),
        make_account(2, "B", category="Z"),
        make_account(3, "C", category="Z"),
    ]
    amounts = {
        "2023-12": (1, 5, 5),
        "2024-01": (11, 0, 0),
        "2024-04": (0, 0, 0),
        "2024-07": (0, 1, 2),
    }
    facts = [
        make_fact(key, month, amount)
        for month, row in amounts.items()
        for key, amount in enumerate(row, 1)
    ]
    expense_star = support.make_star(
        spark, accounts, [*facts, make_fact(1, "2025-01", 9)]
    )
    assert sorted(values(breakdowns.expense_change_drivers(expense_star))) == [
        (2024, 1, 11, 0, "Z", -10, 2, -5),
        (2024, 2, 0, -100, None, -11, 1, -11),
        (2024, 3, 3, None, "Z", 3, 3, 2),
    ]


def test_drilldown_distinguishes_null_category_from_subtotal(star):
    drilldown_df = breakdowns.drilldown(star).where(
        "year = 2024 AND account_type = 'revenue'"
    )
    expected = [
        ("type", None, None, 2, 20, None),
        ("category", "Trade", None, 1, -40, -200.0),
        ("category", None, None, 1, 60, 300.0),
        ("account", "Trade", "Sales", 1, -40, 100.0),
        ("account", None, "Sales", 1, 60, 100.0),
    ]
    assert_same_rows(values(drilldown_df.drop("year", "account_type")), expected)


def test_recategorize_impact_excludes_unchanged_accounts(star):
    rules = CategoryRules([Rule(1, "Site", "rent"), Rule(2, "Food", "café")])
    impact_df = breakdowns.recategorize_impact(star.of_type("expense"), rules)
    assert sorted(values(impact_df.drop("account_type"))) == [
        (2023, "People", "Other Expenses", 1, 1, 5),
        (2024, None, "Site", 1, 1, 12),
    ]


def test_account_search_is_literal_and_case_insensitive(star):
    matches_df = breakdowns.search_accounts(star, ["CAFÉ", "cafe", "rd_", "rd"])
    assert sorted(
        values(matches_df, "term", "account_key", "fact_count", "total_amount")
    ) == [
        ("CAFÉ", 6, 1, 20),
        ("rd", 7, 1, 5),
        ("rd", 8, 0, 0),
        ("rd_", 7, 1, 5),
    ]


@pytest.fixture(scope="module")
def sparse(spark):
    amounts = [
        ("2023-01", 5),
        ("2023-02", 3),
        ("2023-02", -3),
        ("2023-04", 1),
        ("2024-05", 7),
    ]
    facts = [make_fact(1, month, amount) for month, amount in amounts]
    return support.make_star(
        spark, [make_account(1, "Sparse"), make_account(2, "Unused")], facts
    )


def test_gap_filled_series_distinguishes_missing_month_from_zero_total(sparse):
    monthly_rows = sorted(values(series.gap_filled_series(sparse).drop("account_key")))
    assert monthly_rows[:4] == [
        ("2023-01", 5, False, None, 5),
        ("2023-02", 0, False, -5, 5),
        ("2023-03", None, True, None, 5),
        ("2023-04", 1, False, None, 6),
    ]
    assert [row[-1] for row in monthly_rows[11:]] == [6, 1, 1, 1, 0, 7]


def test_account_coverage_counts_gaps_between_active_months(sparse):
    assert sorted(values(series.account_coverage(sparse))) == [
        (1, "2023-01", "2024-05", 4, 13, 2, 12, 76.47),
        (2, None, None, 0, 0, 0, 0, None),
    ]


@pytest.fixture(scope="module")
def foreign(spark):
    fact_rows = [
        (1, "2024-01", 100, ""),
        (2, "2024-01", 30, "usd "),
        (1, "2024-01", 500, "EUR"),
        (1, "2024-02", "0.01", " eur"),
        (2, "2024-03", "-0.03", "EUR"),
        (3, "2024-03", 9, "US$"),
        (1, "2025-12", 10, "EUR"),
    ]
    accounts = [
        make_account(1, "Sales", "revenue"),
        make_account(2, "Rent"),
        make_account(3, "Odd", "other"),
    ]
    return support.make_star(
        spark, accounts, [make_fact(*row[:3], currency=row[3]) for row in fact_rows]
    )


def test_profit_loss_groups_by_currency_ignoring_case_and_padding(foreign):
    result_df = breakdowns.profit_loss_by_currency(foreign.in_year(2024))
    columns = ("currency", "fact_count", "net_profit", "profit_margin_percent")
    assert sorted(values(result_df, *columns)) == [
        ("EUR", 3, Decimal("500.04"), 100.01),
        ("US$", 1, 0, None),
        ("USD", 2, 70, 70),
    ]


def test_conversion_uses_latest_valid_rate_as_of_fact_month(spark, foreign, any_size):
    next_day = NOON + timedelta(days=1)
    rates = [
        (9, "EUR", 2024, 2, Decimal(7), NOON),
        (2, "eur ", 2024, 2, Decimal("1.5"), next_day),
        (1, "EUR", 2024, 2, Decimal(8), next_day),
        (3, "EUR", 2024, 3, Decimal(0), next_day),
        (4, "EUR", 2024, 6, Decimal(2), NOON),
        (5, "USD", 2024, 1, Decimal(3), NOON),
    ]
    converted_df = currencies.converted_profit_loss(
        foreign, frame(spark, schemas.EXCHANGE_RATES, rates)
    )
    assert sorted(values(converted_df, *converted_df.columns[:5], "expenses")) == [
        ("2024-Q1", 6, 1, 2, Decimal("100.02"), Decimal("29.95")),
        ("2025-Q4", 1, 1, 0, 20, 0),
    ]
    no_rates_df = currencies.converted_profit_loss(
        foreign, frame(spark, schemas.EXCHANGE_RATES, [])
    )
    assert sorted(values(no_rates_df, "unconverted_count", "net_profit")) == [
        (1, 0),
        (4, 70),
    ]
