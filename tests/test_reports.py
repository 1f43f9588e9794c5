"""Tests for report filters, parameters and edge cases on a small star schema."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.reports import (
    analyses,
    breakdowns,
    catalog,
    dashboard,
    standard,
    timing,
)
from tests import support
from tests.support import make_account, make_fact, values


@pytest.fixture(scope="module")
def star(spark):
    accounts = [
        make_account(1, "Sales", "revenue", "Revenue"),
        make_account(2, "Sales", "revenue", "Revenue", source="rootfi"),
        make_account(3, "Steel", "cogs", "Materials"),
        make_account(4, "Rent", "expense", "Premises"),
        make_account(5, "Rent", "expense", None, source="rootfi"),
        make_account(6, "Suspense", "other", "Other"),
    ]
    facts = [
        make_fact(4, "2022-05", 10),
        make_fact(1, "2023-12", 1000),
        make_fact(1, "2024-01", 1000),
        make_fact(2, "2024-01", 100),
        make_fact(3, "2024-02", 700),
        make_fact(4, "2024-03", 200),
        make_fact(5, "2024-03", 200),
        make_fact(6, "2024-04", 30),
        make_fact(99, "2025-01", 5),
    ]
    return support.make_star(spark, accounts, facts)


def test_margin_is_zero_at_break_even_and_null_without_revenue(star):
    report_df = standard.profit_loss_report(star, 2024)
    assert values(report_df, "year_quarter", "net_profit", "profit_margin_percent") == [
        ("2024-Q2", 0.0, None),
        ("2024-Q1", 0.0, 0.0),
    ]
    nullified_df = standard.zero_as_null(report_df, "profit_margin_percent")
    assert values(nullified_df, "profit_margin_percent") == [(None,), (None,)]


def test_zero_and_empty_string_disable_filters(star):
    assert standard.monthly_report(star, 0, "").count() == 6
    assert values(standard.monthly_report(star, 2024, "revenue"), "account_count") == [
        (2,)
    ]
    assert values(standard.category_report(star, "expense"), "total_amount") == [
        (200,),
        (10,),
    ]


def test_year_filter_preserves_prior_year_comparison(star):
    trend_df = standard.trend_report(star, 2024, "revenue")
    assert values(trend_df, "year_month", "prev_month_total", "mom_change_percent") == [
        ("2024-01", 1000, 10.0)
    ]
    growth_df = standard.yoy_report(star, 2024)
    assert values(
        growth_df, "account_category", "previous_amount", "absolute_growth"
    ) == [
        ("Revenue", 1000, 100),
        ("Materials", None, 700),
        ("Other", None, 30),
        ("Premises", None, 200),
    ]
    assert standard.yoy_report(star, 2022).isEmpty()


def test_top_accounts_merge_sources_and_break_ties_with_nulls_last(star):
    top_df = standard.top_accounts(star, "yearly", limit=1, year=2024)
    assert values(top_df, "account_name", "account_category", "transaction_count") == [
        ("Sales", "Revenue", 2),
        ("Steel", "Materials", 1),
        ("Rent", "Premises", 1),
        ("Suspense", "Other", 1),
    ]
    expenses_df = standard.top_accounts(
        star, "quarterly", year=2024, account_type="expense"
    )
    assert values(expenses_df, "account_category", "rank_in_quarter") == [
        ("Premises", 1),
        (None, 2),
    ]
    with pytest.raises(ValueError, match="period"):
        standard.top_accounts(star, "weekly")


def test_latest_year_includes_orphan_facts_in_overview_but_not_in_charts(star):
    overview = dashboard.overview(star)
    assert overview.profit_loss.isEmpty()
    assert overview.trends.isEmpty()
    assert values(overview.top_revenue, "year", "total_amount") == [
        (2024, 1100),
        (2023, 1000),
    ]
    assert overview.top_expenses.count() == 3
    revenue_df = dashboard.charts(star).where("chart = 'revenue_trend'")
    assert values(revenue_df, "position", "label", "value") == [(1, "2024-01", 1100)]


def test_analyses_return_null_for_periods_without_facts(star):
    assert values(analyses.quarter_profit(star, 2023, 4)) == [(None, 1000, None)]
    assert values(analyses.signed_profit(star, "2024-Q2")) == [(0, 0, -30)]
    assert values(analyses.signed_profit(star, "2021-Q1")) == [(None, None, None)]
    assert values(analyses.period_total(star, 2024, 2, "revenue")) == [(None,)]
    assert values(analyses.period_total(star, 2024, 1)) == [(2200,)]


def test_analyses_accept_limit_and_relative_year_parameters(star):
    assert values(
        analyses.largest_accounts(star, account_type="", limit=None), "account_name"
    ) == [
        ("Sales",),
        ("Steel",),
        ("Rent",),
        ("Suspense",),
    ]
    last_year_df = analyses.total_by_category(star, date(2025, 1, 1), "last", "expense")
    assert values(last_year_df) == [(1, "Premises", 200), (2, None, 200)]


def test_relative_date_ranges_at_start_of_year():
    assert breakdowns.relative_date_ranges(date(2024, 1, 1)) == {
        "last_month": (date(2023, 12, 1), date(2023, 12, 31)),
        "last_quarter": (date(2023, 10, 1), date(2023, 12, 31)),
        "last_year": (date(2023, 1, 1), date(2023, 12, 31)),
        "last_12_months": (date(2023, 1, 1), date(2023, 12, 31)),
        "quarter_to_date": (date(2024, 1, 1), date(2024, 1, 1)),
        "year_to_date": (date(2024, 1, 1), date(2024, 1, 1)),
    }


def test_distinct_account_count_is_exact_for_boundary_keys(spark, any_size):
    keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    accounts = [make_account(key, "Same") for key in keys]
    boundary_star = support.make_star(
        spark, accounts, [make_fact(key, "2024-01", 1) for key in keys * 2]
    )
    assert values(boundary_star.summaries("year"), "account_count", "fact_count") == [
        (9, 18)
    ]


def test_prorating_quarter_across_months_preserves_total(spark):
    facts = [
        make_fact(1, "2024-01", 100, period_end_key=20240331),
        make_fact(1, "2024-05", 7, period_end_key=20240101),
    ]
    prorated_df = timing.prorated_months(
        support.make_star(spark, [make_account(1, "Rent")], facts)
    )
    assert sorted(values(prorated_df.drop("account_type"))) == [
        ("2024-01", 100, Decimal("34.07")),
        ("2024-02", 0, Decimal("31.86")),
        ("2024-03", 0, Decimal("34.07")),
        ("2024-05", 7, 7),
    ]


def test_fact_created_on_last_closing_day_is_not_late(spark):
    facts = [
        make_fact(1, "2024-12", 200, created_at=datetime(2025, 1, 10, 23, 59)),
        make_fact(1, "2024-10", -50, created_at=datetime(2025, 1, 11)),
    ]
    profit_df = timing.profit_after_close(
        support.make_star(spark, [make_account(1, "A", "revenue")], facts), 10
    )
    assert values(profit_df) == [("2024-Q4", 200, 1, -50, 150, -25.0)]


def test_sql_query_resolves_tables_views_and_parameters(spark, star):
    spark.range(1).createOrReplaceTempView("v_top_accounts")
    query = """
        SELECT percent_of(cogs, revenue), (SELECT count(*) FROM dim_account)
        FROM v_profit_loss WHERE year_quarter = :quarter"""
    assert values(catalog.query(star, query, {"quarter": "2024-Q1"})) == [(63.64, 6)]
    with pytest.raises(AnalysisException, match="v_top_accounts"):
        catalog.query(star, "SELECT * FROM v_top_accounts")
