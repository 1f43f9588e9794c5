"""Tests for the category, forecast and clustering models on held-out and synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import pytest

from tallyhouse import schemas
from tallyhouse.models import category_model, forecasts, meanings
from tallyhouse.operators.star import Star
from tallyhouse.sources.dataset import read_table
from tests.support import make_account, make_fact, frame, make_star, values

JUNE = datetime(2025, 6, 30, 23, 59)
JULY = datetime(2025, 7, 1)


def test_category_model_is_accurate_and_can_be_reloaded(spark, data_root, tmp_path):
    accounts = read_table(spark, data_root / "sf0.1", "dim_account")
    reviews = read_table(spark, data_root / "sf0.1", "category_reviews")
    training = category_model.train_category_model(
        accounts, reviews, JULY, str(tmp_path / "model")
    )

    proposals = values(
        training.proposals, "split", "label", "predicted_category", "confidence"
    )
    assert len(proposals) == accounts.count()
    assert all(0 <= confidence <= 1 for *_, confidence in proposals)
    accuracy = mean(
        label == pred for split, label, pred, _ in proposals if split == "test"
    )
    assert training.test_accuracy == pytest.approx(accuracy)
    assert accuracy >= 0.9

    new_accounts = [
        make_account(1, "Hotel Stays (Newtown)"),
        make_account(2, "HOTEL STAYS (NEWTOWN)"),
        make_account(3, ""),
    ]
    model = category_model.CategoryModel.load(spark, str(tmp_path / "model"))
    predictions = model.predict(frame(spark, schemas.ACCOUNTS, new_accounts))
    title_case, upper_case, empty_name = values(
        predictions, "predicted_category", "confidence"
    )
    assert title_case == upper_case
    assert title_case[0] == "Travel & Entertainment"
    assert empty_name[0] is not None


@pytest.mark.parametrize(
    ("first_review", "proposal"), [(JUNE, "Revenue"), (JULY, None)]
)
def test_labels_with_one_or_no_training_account(
    spark, tmp_path, first_review, proposal
):
    accounts = frame(
        spark, schemas.ACCOUNTS, [make_account(key, "Same") for key in (1, 2, 3)]
    )
    reviews = [
        (1, 1, "Taxes & Fees", first_review),
        (2, 1, "Revenue", first_review),
        (3, 1, None, JULY),
        (4, 2, "Taxes & Fees", JULY),
        (5, 99, "Taxes & Fees", JUNE),
    ]
    training = category_model.train_category_model(
        accounts,
        frame(spark, schemas.CATEGORY_REVIEWS, reviews),
        JULY,
        str(tmp_path / "model"),
    )
    assert sorted(values(training.proposals)) == [
        (1, "train" if proposal else "test", "Revenue", proposal, proposal and 1.0),
        (2, "test", "Taxes & Fees", proposal, proposal and 1.0),
        (3, "unlabelled", None, proposal, proposal and 1.0),
    ]


def test_account_forecasts_beat_prior_year_mean_baseline(spark, data_root):
    star = Star.read(spark, data_root / "sf0.1")
    prior_year_totals = defaultdict(list)
    monthly_totals = star.in_year(2024).totals("account_key", "month")
    for key, total in values(monthly_totals, "account_key", "total_amount"):
        prior_year_totals[key].append(float(total))

    rows = forecasts.account_months(star, 2025).collect()
    assert set(Counter(row.account_key for row in rows).values()) == {12}
    assert all(row.lower_bound <= row.forecast <= row.upper_bound for row in rows)
    observed = [(row, float(row.actual)) for row in rows if row.actual is not None]
    error = median(abs(actual - row.forecast) for row, actual in observed)
    baseline_error = median(
        abs(actual - mean(prior_year_totals[row.account_key]))
        for row, actual in observed
    )
    assert error <= 0.7 * baseline_error
    coverage = mean(
        row.lower_bound <= actual <= row.upper_bound for row, actual in observed
    )
    assert 0.7 <= coverage <= 0.95


def test_forecast_captures_seasonality_and_growth_without_leakage(spark):
    history = [(year, month) for year in (2022, 2023, 2024) for month in range(1, 13)]
    facts = [make_fact(1, f"{y}-{m}", m * 100 * 1.5 ** (y - 2022)) for y, m in history]
    facts += [
        make_fact(1, "2023-03", 99999),
        make_fact(1, "2025-01", 7),
        make_fact(1, "2026-01", 7),
    ]
    facts += [make_fact(2, f"{y}-{m}", 0) for y, m in history if m != 6]
    facts += [make_fact(3, f"{y}-{m}", 1) for y, m in history[:24]]
    facts += [make_fact(4, f"{y}-{m}", 1) for y, m in [*history[13:], (2025, 1)]]
    accounts = [make_account(key, f"A{key}") for key in (1, 2, 3, 4)]
    result = forecasts.account_months(make_star(spark, accounts, facts), 2025)
    assert sorted(values(result, "account_key", "month", "actual", "forecast")) == [
        *[
            (1, month, 7 if month == 1 else None, month * 337.5)
            for month in range(1, 13)
        ],
        *[(2, month, None, 0.0) for month in range(1, 13)],
    ]


def test_linear_trend_with_missing_quarters_has_zero_margin(spark):
    quarters = {"2023-01": 0, "2023-04": 1, "2023-10": 3, "2024-10": 7}
    facts = [
        make_fact(1, month, 10**11 + 10**9 * step) for month, step in quarters.items()
    ]
    (row,) = forecasts.next_quarter(
        make_star(spark, [make_account(1, "A", category="C")], facts)
    ).collect()
    assert (row.forecast_quarter, row.point_count) == ("2025-Q1", 4)
    assert (row.slope, row.forecast, row.margin) == pytest.approx(
        (1e9, 1.08e11, 0), abs=0.01
    )


def test_rare_predictive_term_is_retained_in_large_vocabulary(spark):
    site_terms_expr = "array_join(transform(sequence(1, 40), n -> 'site' || (id div 4 * 40 + n)), ' ')"
    accounts = spark.range(7000).selectExpr(
        f"if(id < 3, 'zeppelin hire', {site_terms_expr}) AS account_name",
        "'expense' AS account_type",
        "string(NULL) AS parent_account_name",
        "if(id < 3 OR id % 4 = 0, 'Travel', 'Office') AS label",
    )
    model = category_model.CategoryModel.fit(accounts)
    new_accounts = frame(
        spark, schemas.ACCOUNTS, [make_account(1, "Zeppelin hire"), make_account(2, "")]
    )
    assert values(model.predict(new_accounts), "predicted_category") == [
        ("Travel",),
        ("Office",),
    ]


def make_branch_accounts(concepts, num_branches):
    """Build one account per branch for each (type, heading, name variants) concept.

    Return the accounts and a map from account key to expected cluster key, which is the lowest
    account key of the same concept.
    """
    rng = random.Random(9)
    accounts = [make_account(0, "?!")]
    expected_clusters = {0: 0}
    for branch in range(num_branches):
        for index, (account_type, heading, variants) in enumerate(concepts):
            variant = "Packeging" if (branch, index) == (3, 2) else rng.choice(variants)
            key = len(accounts)
            suffix = f"(site{branch}x{branch})"
            parent = heading and f"{heading} {suffix}"
            accounts.append(
                make_account(key, f"{variant} {suffix}", account_type, heading, parent)
            )
            expected_clusters[key] = index + 1
    return accounts, expected_clusters


ACCOUNT_CONCEPTS = [
    ("revenue", None, ["Web Takings"]),
    ("cogs", None, ["Goods"]),
    ("cogs", "Goods", ["Packaging"]),
    ("cogs", "Goods", ["Raw Materials", "Supplies Bought"]),
    ("expense", None, ["Premises"]),
    ("expense", "Premises", ["Electricity", "Power Bills"]),
    ("expense", "Premises", ["Cleaning Crew", "Caretaking"]),
    ("expense", None, ["Wages"]),
]


def test_clusters_accounts_across_branches_typos_and_synonyms(spark):
    accounts, expected_clusters = make_branch_accounts(ACCOUNT_CONCEPTS, 30)
    clusters = meanings.cluster_accounts(
        make_star(spark, accounts, [make_fact(3, "2024-01", 5)])
    )
    assert dict(values(clusters, "account_key", "cluster_key")) == expected_clusters
    packaging = clusters.where("cluster_key = 3")
    assert set(values(packaging, "cluster_name", "cluster_size", "cluster_amount")) == {
        ("packaging", 30, 5)
    }


def test_detects_synonyms_when_some_branches_lack_the_heading(spark):
    accounts, expected_clusters = make_branch_accounts(ACCOUNT_CONCEPTS, 30)
    for shop in range(150):
        for account_type, base_name in (
            ("revenue", "Web Takings"),
            ("expense", "Wages"),
        ):
            name = f"{base_name} (shop{shop}y{shop})"
            accounts.append(make_account(len(accounts), name, account_type, None, name))
    clusters = meanings.cluster_accounts(make_star(spark, accounts))
    assert expected_clusters.items() <= set(
        values(clusters, "account_key", "cluster_key")
    )


def test_merges_three_synonyms_under_high_cardinality_heading(spark):
    concepts = [
        *ACCOUNT_CONCEPTS,
        ("expense", "Premises", ["Heating", "Warmth", "Boiler Fuel"]),
    ]
    concepts += [("expense", "Premises", [f"thing{i}"]) for i in range(200)]
    concepts += [("cogs", "Goods", [f"ware{i}"]) for i in range(30)]
    accounts, expected_clusters = make_branch_accounts(concepts, 45)
    clusters = meanings.cluster_accounts(make_star(spark, accounts))
    assert dict(values(clusters, "account_key", "cluster_key")) == expected_clusters
