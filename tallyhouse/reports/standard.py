"""Standard reports: filtered, sorted views with amounts cast to double for presentation.

Passing None, year 0 or account type '' disables the corresponding filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import gathered
from tallyhouse.operators.ranking import TOP_ROWS_PER_TASK, top_per_group
from tallyhouse.operators.star import Star
from tallyhouse.reports import views


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
    ]
    return df.selectExpr(
        *[
            f"double({name}) AS {name}" if name in decimal_columns else name
            for name in df.columns
        ]
    )


def zero_as_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace exact zeros with null, for displays that leave a zero margin or change blank."""
    return df.withColumns({name: F.nullifzero(name) for name in columns})


def _filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    return df.where(F.col("year") == year) if year else df


def monthly_report(
    star: Star, year: int | None = None, account_type: str | None = None
) -> DataFrame:
    """Return amounts and active account counts per month and account type, newest month first."""
    filtered_star = (
        star.in_year(year)
        .of_type(account_type)
        .using(dates=_filter_by_year(star.dates, year))
    )
    summary = gathered(views.monthly_summary(filtered_star))
    return cast_decimals_to_double(
        summary.orderBy(F.desc("year"), F.desc("month"), "account_type")
    )


def category_report(star: Star, account_type: str | None = None) -> DataFrame:
    """Return amounts, account and fact counts per category and quarter, largest total first."""
    summary = views.category_performance(star.of_type(account_type))
    tiebreakers = ("account_category", "account_type", "year_quarter")
    return cast_decimals_to_double(
        summary.orderBy(F.desc("total_amount"), *tiebreakers)
    )


def profit_loss_report(star: Star, year: int | None = None) -> DataFrame:
    """Return revenue, costs, profit and margin per quarter, newest first."""
    summary = gathered(views.profit_loss(star.in_year(year)))
    return cast_decimals_to_double(summary.orderBy(F.desc("year"), F.desc("quarter")))


def yoy_report(star: Star, year: int | None = None) -> DataFrame:
    """Return year-over-year growth per category, newest year first, then highest growth."""
    growth = views.growth_in_year(star, year) if year else views.yoy_growth(star)
    sort_order = (
        F.desc("current_year"),
        F.desc("growth_percent"),
        "account_category",
        "account_type",
    )
    return cast_decimals_to_double(growth.orderBy(*sort_order))


def trend_report(
    star: Star, year: int | None = None, account_type: str | None = None
) -> DataFrame:
    """Return monthly totals and month-over-month changes, newest first.

    The year filter is applied last, so January is still compared with the previous December.
    """
    trend = _filter_by_year(views.monthly_trend(star.of_type(account_type)), year)
    return cast_decimals_to_double(
        trend.orderBy(F.desc("year"), F.desc("month"), "account_type")
    )


def top_accounts(
    star: Star,
    period: str = "yearly",
    limit: int = 10,
    year: int | None = None,
    account_type: str | None = None,
) -> DataFrame:
    """Return the ``limit`` largest accounts per type and period ('yearly' or 'quarterly')."""
    if period not in views.RANKINGS:
        raise ValueError(
            f"period must be one of {', '.join(views.RANKINGS)}, not {period!r}"
        )
    ranking = views.RANKINGS[period]
    totals = views.totals_by_account_name(
        star.in_year(year).of_type(account_type), ranking
    )
    group_columns = ["account_type", *ranking.period]
    top_rows = top_per_group(
        totals, group_columns, views.largest_account_first(), limit, ranking.rank
    )
    if limit <= TOP_ROWS_PER_TASK:
        top_rows = gathered(top_rows)
    sort_order = (F.desc("year"), F.desc("total_amount"), *group_columns, ranking.rank)
    return cast_decimals_to_double(top_rows.orderBy(*sort_order))


def ledger_report(star: Star) -> DataFrame:
    """Return the wide ledger, sorted by newest period and then by account name.

    ``fact_key`` is the last sort key to avoid skew: it lets a high-volume account's rows for one
    day be split across partitions.
    """
    return views.wide_ledger(star).orderBy(
        F.desc("period_start"), "account_name", "fact_key"
    )
