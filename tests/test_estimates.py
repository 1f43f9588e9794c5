"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyhouse.plans import breakdowns
from tallyhouse.plans.sql_parts import FACTS_WITH_ACCOUNTS, YEAR_MONTH
from tallyhouse.reports import estimates
from tests.support import make_account, connect_duckdb, make_fact, make_star, values

EXACT_ACTIVE_ACCOUNTS_SQL = f"""
SELECT grain, period, account_type, count(*), count(DISTINCT account_key)
FROM (SELECT account_type, account_key, unnest(['month', 'quarter', 'year', 'all']) AS grain,
             unnest([{YEAR_MONTH}, year_quarter, year::TEXT, 'all']) AS period FROM {FACTS_WITH_ACCOUNTS})
GROUP BY ALL
"""

SORTED_AMOUNTS_SQL = f"""
SELECT account_category, account_type, year, count(*), list(amount ORDER BY amount)
FROM {FACTS_WITH_ACCOUNTS} WHERE account_category IS NOT NULL GROUP BY ALL
"""


def test_approx_active_accounts_are_within_five_percent(spark, data_root, any_size):
    data_dir = str(data_root / "sf0.1")
    with connect_duckdb(data_dir) as connection:
        exact_counts = {
            row[:4]: row[4]
            for row in connection.sql(EXACT_ACTIVE_ACCOUNTS_SQL).fetchall()
        }
    approx_counts = {
        row[:4]: row[4]
        for row in values(breakdowns.approx_active_accounts(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - count) <= 0.05 * count
        for key, count in exact_counts.items()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, data_root, any_size
):
    data_dir = str(data_root / "sf0.1")
    with connect_duckdb(data_dir) as connection:
        amounts_by_group = {
            row[:4]: row[4] for row in connection.sql(SORTED_AMOUNTS_SQL).fetchall()
        }
    quantiles_df = breakdowns.approx_amount_quantiles(spark, data_dir)
    quantiles_by_group = {row[:4]: row[4:] for row in values(quantiles_df)}
    assert quantiles_by_group.keys() == amounts_by_group.keys()
    for group, amounts in amounts_by_group.items():
        tolerance = 0.005 * len(amounts) + 1
        for probability, estimate in zip(
            estimates.QUANTILES.values(), quantiles_by_group[group], strict=True
        ):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_for_extreme_amounts(spark):
    max_amount = Decimal("999999999999999999.99")
    facts = [
        make_fact(1, "2024-01", amount) for amount in (-max_amount, "0.07", max_amount)
    ]
    quantiles_df = estimates.estimate_amount_quantiles(
        make_star(spark, [make_account(1, "A", category="C")], facts)
    )
    assert values(quantiles_df, *estimates.QUANTILES) == [
        (-max_amount, Decimal("0.07"), max_amount, max_amount)
    ]


def test_quantiles_distinguish_decimals_that_round_to_same_double(spark, any_size):
    large_amount = Decimal("223456789012345678.00")
    amounts = [
        -5,
        *[large_amount + Decimal(cents) / 100 for cents in range(98)],
        3 * large_amount,
    ]
    facts = [
        make_fact(1, "2023-01", 7),
        *[make_fact(1, "2024-01", amount) for amount in amounts],
    ]
    quantiles_df = estimates.estimate_amount_quantiles(
        make_star(spark, [make_account(1, "A", category="C")], facts)
    )
    quantiles_2023, quantiles_2024 = values(
        quantiles_df.orderBy("year"), *estimates.QUANTILES
    )
    assert quantiles_2023 == (7, 7, 7, 7)
    ranks = [amounts.index(amount) + 1 for amount in quantiles_2024]
    assert ranks == pytest.approx([1, 50, 90, 99], abs=1)
