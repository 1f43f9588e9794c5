"""Display-ready datasets for the profit and loss dashboard."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions import money
from tallyhouse.functions.text import truncate_label
from tallyhouse.operators.ranking import amount_desc_order, top_n
from tallyhouse.operators.star import Star
from tallyhouse.reports import standard, views
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch

TOP_ACCOUNTS = 5
TOP_CATEGORIES = 6
ACCOUNT_LABEL_WIDTH = 20
CATEGORY_LABEL_WIDTH = 25

PROFIT_LINES = ("revenue", "cogs", "expenses", "gross_profit", "net_profit")
PROFIT_SERIES = {
    "revenue": "Revenue",
    "expenses": "Expenses",
    "net_profit": "Net Profit",
}


class Overview(NamedTuple):
    """The latest year's profit and trends, and the top accounts of every year."""

    profit_loss: DataFrame
    trends: DataFrame
    top_accounts: DataFrame

    @property
    def top_expenses(self) -> DataFrame:
        return self.top_accounts.where(F.col("account_type") == "expense")

    @property
    def top_revenue(self) -> DataFrame:
        return self.top_accounts.where(F.col("account_type") == "revenue")

    def as_one_table(self) -> DataFrame:
        """Union all four sections into rows of (section, period, label, position, amount, percent)."""
        id_cols = ["year_quarter", "profit_margin_percent"]
        profit = self.profit_loss.unpivot(
            id_cols, list(PROFIT_LINES), "label", "amount"
        ).selectExpr(
            "'profit_loss' AS section",
            "year_quarter AS period",
            "label",
            "0 AS position",
            "amount",
            "if(label = 'net_profit', profit_margin_percent, NULL) AS percent",
        )
        trends = self.trends.selectExpr(
            "'trends' AS section",
            "year_month AS period",
            "account_type AS label",
            "0 AS position",
            "month_total AS amount",
            "mom_change_percent AS percent",
        )
        rankings = self.top_accounts.withColumn("section", _top_list_name()).selectExpr(
            "section",
            "string(year) AS period",
            "account_name AS label",
            "rank_in_type_year AS position",
            "total_amount AS amount",
            "double(NULL) AS percent",
        )
        return union_all([profit, trends, rankings])


def _top_list_name() -> Column:
    return F.when(F.col("account_type") == "expense", "top_expenses").otherwise(
        "top_revenue"
    )


def _top_accounts(star: Star) -> DataFrame:
    return standard.top_accounts(star.of_type("expense", "revenue"), limit=TOP_ACCOUNTS)


def latest_year(facts: DataFrame) -> int | None:
    """Return the latest year with facts, or None if there are none."""
    return facts.agg(F.max("year")).first()[0]


def _monthly_and_account_totals(star: Star) -> list[Star]:
    """Pre-aggregate a page's data in one scan: by account type and month, and by account and year."""
    grains = [
        ("account_type", *views.QUARTER_COLUMNS, "month"),
        (*views.ACCOUNT_COLUMNS, "year"),
    ]
    return star.totalled(grains, Scratch(star.facts.sparkSession, "dashboard"))


def overview(star: Star) -> Overview:
    """Build the reports for the overview page, retaining all their columns."""
    year, (monthly_totals, account_totals) = run_concurrently(
        star.facts.sparkSession,
        partial(latest_year, star.facts),
        partial(_monthly_and_account_totals, star),
    )
    return Overview(
        standard.profit_loss_report(monthly_totals, year),
        standard.trend_report(monthly_totals, year),
        _top_accounts(account_totals),
    )


def recent_revenue(star: Star, year: int | None) -> DataFrame:
    """Return a year's months with revenue in order, without padding to twelve from earlier years."""
    revenue_trend = views.monthly_trend(star.in_year(year).of_type("revenue"))
    return top_n(revenue_trend, [F.col("month")], 12).select(
        "position", "year_month", "month_total"
    )


def charts(star: Star) -> DataFrame:
    """Return one row per data point and series for the profit, top-account and revenue charts."""
    monthly_totals, account_totals = _monthly_and_account_totals(star)
    year = latest_year(monthly_totals.facts)
    # An unpartitioned window is safe here: there is only one row per calendar quarter.
    recency_window = Window.orderBy(F.desc("year"), F.desc("quarter"))
    profit = (
        views.profit_loss(monthly_totals)
        .withColumn("position", F.row_number().over(recency_window))
        .withColumnsRenamed(PROFIT_SERIES)
        .unpivot(
            ["position", "year_quarter"],
            list(PROFIT_SERIES.values()),
            "series",
            "value",
        )
        .select(F.lit("profit_loss"), "position", "series", "year_quarter", "value")
    )
    rankings = _top_accounts(account_totals.in_year(year)).select(
        _top_list_name(),
        "rank_in_type_year",
        F.lit("amount"),
        truncate_label("account_name", ACCOUNT_LABEL_WIDTH),
        "total_amount",
    )
    revenue = recent_revenue(monthly_totals, year).select(
        F.lit("revenue_trend"),
        "position",
        F.lit("Revenue"),
        "year_month",
        "month_total",
    )
    columns = ("chart", "position", "series", "label", "value")
    return union_all(
        standard.cast_decimals_to_double(df.toDF(*columns))
        for df in (profit, rankings, revenue)
    )


def headline_metrics(star: Star) -> DataFrame:
    """Return all-time revenue, profit and expenses and the latest quarter's margin, with display labels."""
    latest_margin = F.max_by("profit_margin_percent", F.struct("year", "quarter"))
    metrics = views.with_profit(views.aggregate_income(star, "year", "quarter")).agg(
        money.zero_if_null(F.sum("revenue")).alias("total_revenue"),
        money.zero_if_null(F.sum("net_profit")).alias("total_profit"),
        money.zero_if_null(F.sum("expenses")).alias("total_expenses"),
        money.zero_if_null(latest_margin).alias("latest_margin_percent"),
    )
    rounded_margin = F.col("latest_margin_percent").cast("decimal(38,1)")
    labelled_metrics = metrics.select(
        "*",
        money.dollar_label("total_revenue").alias("revenue_label"),
        money.dollar_label("total_profit").alias("profit_label"),
        money.dollar_label("total_expenses").alias("expenses_label"),
        F.concat(rounded_margin.cast("string"), F.lit("%")).alias("margin_label"),
    )
    return standard.cast_decimals_to_double(labelled_metrics)


def expense_share(star: Star, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top expense categories by peak quarterly total, with their share of all expenses."""
    quarterly_totals = (
        star.of_type("expense")
        .categorized()
        .totals("account_category", "year", "quarter")
    )
    category_totals = quarterly_totals.groupBy("account_category").agg(
        F.sum("total_amount").alias("total_amount"),
        F.max("total_amount").alias("best_quarter"),
    )
    all_expenses = quarterly_totals.agg(F.sum("total_amount")).scalar()
    top_categories = top_n(
        category_totals, amount_desc_order("best_quarter", "account_category"), limit
    )
    return top_categories.withColumn("all_expenses", all_expenses).select(
        "position",
        "account_category",
        truncate_label("account_category", CATEGORY_LABEL_WIDTH).alias("label"),
        F.col("total_amount").cast("double"),
        money.whole_percent("total_amount", "all_expenses").alias("share_percent"),
    )
