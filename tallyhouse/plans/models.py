"""Plans that fit a model to a dataset and return its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import category_model, forecasts, meanings, pair_reviews
from tallyhouse.operators.star import Star
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.scratch import Scratch


def learn_categories(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2025, 7, 1),
    model_path: str = "",
) -> DataFrame:
    """Train a classifier on accountants' reviews and predict a category for every account."""
    accounts = read_table(spark, data_dir, "dim_account")
    reviews = read_table(spark, data_dir, "category_reviews")
    path = model_path or Scratch(spark, "category-model").path
    return category_model.train_category_model(
        accounts, reviews, test_from, path
    ).proposals


def forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's revenue and costs per category, with a margin of error."""
    return forecasts.next_quarter(Star.read(spark, data_dir))


FORECAST_NEXT_QUARTER_SQL = f"""
WITH points AS (
    SELECT account_type, account_category, year * 4 + quarter AS t, sum(amount)::DOUBLE AS total
    FROM {sql.FACTS_WITH_ACCOUNTS} WHERE account_category IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT account_type, account_category, regr_slope(total, t) AS slope,
           regr_intercept(total, t) AS intercept, (SELECT max(t) FROM points) AS latest
    FROM points GROUP BY account_type, account_category HAVING count(*) >= 4)
SELECT account_type, account_category,
       printf('%d-Q%d', latest // 4, latest % 4 + 1) AS forecast_quarter,
       count(*)::INT AS point_count, slope, intercept + slope * (latest + 1) AS forecast,
       2 * sqrt(sum((total - intercept - slope * t) ^ 2) / (count(*) - 2)) AS margin
FROM points JOIN lines USING (account_type, account_category) GROUP BY ALL
"""


def forecast_account_months(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return a year of monthly forecasts and actuals for each account with enough history."""
    return forecasts.account_months(Star.read(spark, data_dir), year)


def cluster_account_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by semantic similarity and compute each cluster's total."""
    return meanings.cluster_accounts(Star.read(spark, data_dir))


def learn_account_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equivalent accounts using accountant-labeled pairs and compute cluster totals."""
    pair_labels = pair_reviews.get_latest_verdicts(
        read_table(spark, data_dir, "meaning_reviews")
    )
    return meanings.cluster_accounts(Star.read(spark, data_dir), pair_labels)
