"""Forecasts per category and per account. All series are fitted at once using aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import periods
from tallyhouse.operators.star import Star

MIN_QUARTERS = 4
MIN_MONTHS = 24
# The annual growth factor is clamped to this range and compounded for at most GROWTH_YEARS.
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0
GROWTH_YEARS = 10
# Fraction of an account's historical errors covered by the prediction interval.
INTERVAL_COVERAGE = 0.8


def next_quarter(star: Star) -> DataFrame:
    """Extrapolate each category's least-squares trend to the quarter after the latest one.

    ``margin`` is twice the residual standard error. Squared residuals are summed directly, because
    the sum-of-squares shortcut suffers catastrophic cancellation on a nearly linear series.
    """
    series_keys = ["account_type", "account_category"]
    quarterly_totals = star.categorized().totals(*series_keys, "year", "quarter")
    points = quarterly_totals.select(
        *series_keys,
        periods.quarter_index().alias("number"),
        F.col("total_amount").cast("double").alias("total"),
    )
    # Referencing the total lets the subquery reuse the aggregation and avoids a second scan.
    target_quarter = points.agg(
        F.max(F.when(F.isnotnull("total"), F.col("number"))) + 1
    ).scalar()

    series_window = Window.partitionBy(series_keys)
    fitted = points.withColumns(
        {
            "slope": F.regr_slope("total", "number").over(series_window),
            "mean_total": F.avg("total").over(series_window),
            "mean_number": F.avg("number").over(series_window),
        }
    )
    year, quarter = periods.year_and_quarter(F.col("number"))
    predicted = F.expr("mean_total + slope * (number - mean_number)")
    return (
        fitted.groupBy(*series_keys, "slope", "mean_total", "mean_number")
        .agg(
            F.count("*").cast("int").alias("point_count"),
            F.sum((F.col("total") - predicted) ** 2).alias("squared_residuals"),
        )
        .where(F.col("point_count") >= MIN_QUARTERS)
        .withColumn("number", target_quarter)
        .select(
            *series_keys,
            periods.quarter_label(year, quarter).alias("forecast_quarter"),
            "point_count",
            "slope",
            predicted.alias("forecast"),
            F.expr("2 * sqrt(squared_residuals / (point_count - 2))").alias("margin"),
        )
    )


def account_months(star: Star, year: int) -> DataFrame:
    """Return monthly forecasts, intervals and actuals for active accounts with enough history.

    Only years before ``year`` are used for fitting. An account's growth factor is its median
    year-over-year monthly ratio. Historical totals are compounded forward to ``year``, and each
    month's forecast is the median for that calendar month, or the overall median if it has no
    history. Medians are robust to the outliers and duplicate postings in real ledgers. Prediction
    intervals come from the account's own historical errors.

    After one shuffle by account, each step handles at most one row per account, year and month.
    """
    account_window = Window.partitionBy("account_key")
    month_window = Window.partitionBy("account_key", "month").orderBy("year")
    past = F.col("past")
    prior = F.col("year_before")
    growth = F.col("growth")
    has_prior_year = F.lag("year").over(month_window) == F.col("year") - 1
    ratio = F.coalesce(
        F.median(F.when(past * prior > 0, past / prior)).over(account_window),
        F.lit(1.0),
    )
    history = (
        star.where(F.col("year") <= year)
        .totals("account_key", "year", "month")
        .repartition("account_key")
        .withColumn(
            "past", F.when(F.col("year") < year, F.col("total_amount").cast("double"))
        )
        .withColumn(
            "year_before", F.when(has_prior_year, F.lag("past").over(month_window))
        )
        .withColumn(
            "growth", F.least(F.greatest(ratio, F.lit(MIN_GROWTH)), F.lit(MAX_GROWTH))
        )
        .withColumn(
            "grown", past * growth ** F.least(year - F.col("year"), F.lit(GROWTH_YEARS))
        )
        .withColumn(
            "typical",
            F.median("grown").over(Window.partitionBy("account_key", "month")),
        )
    )

    def collect_by_month(value: Column) -> Column:
        entries = F.collect_set(F.when(value.isNotNull(), F.struct("month", value)))
        return F.map_from_entries(entries)

    relative_error = F.abs(F.try_divide(past, prior * growth) - 1)
    models = (
        history.groupBy("account_key")
        .agg(
            F.count("past").alias("months_known"),
            F.bool_or(F.col("year") == year - 1).alias("is_current"),
            F.median("grown").alias("level"),
            F.coalesce(
                F.percentile(relative_error, INTERVAL_COVERAGE), F.lit(1.0)
            ).alias("error"),
            collect_by_month(F.col("typical")).alias("typical"),
            collect_by_month(
                F.when(F.col("year") == year, F.col("total_amount"))
            ).alias("actual"),
        )
        .where((F.col("months_known") >= MIN_MONTHS) & F.col("is_current"))
    )
    return (
        models.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .withColumn("forecast", F.expr("coalesce(typical[month], level)"))
        .selectExpr(
            "account_key",
            "month",
            "actual[month] AS actual",
            "forecast",
            "forecast - abs(forecast) * error AS lower_bound",
            "forecast + abs(forecast) * error AS upper_bound",
        )
    )
