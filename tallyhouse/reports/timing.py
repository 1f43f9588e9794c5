"""Reports on how period proration and late-arriving facts affect reported figures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.periods import month_label
from tallyhouse.operators.star import Star
from tallyhouse.reports import views


def prorated_months(star: Star) -> DataFrame:
    """Return monthly totals per account type, both as booked and prorated by day.

    Other reports assign a quarterly fact entirely to its first month, distorting monthly trends.
    Facts are aggregated per period before proration, and shares are rounded cumulatively, so both
    columns reconcile to the cent. A period without a valid end date is assigned to its first day.
    """

    def parse_date_key(key_col: str) -> Column:
        return F.try_to_date(F.col(key_col).cast("string"), "yyyyMMdd")

    def prorate_before(cutoff_expr: str) -> Column:
        elapsed_days = f"datediff(least(greatest({cutoff_expr}, first_day), last_day + 1), first_day)"
        return money.prorate_amount(
            "total_amount", elapsed_days, "datediff(last_day, first_day) + 1"
        )

    booked_month_start = F.make_date("year", "month", F.lit(1))
    month_starts = F.expr(
        "sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)"
    )
    booked_amount = F.when(F.col("months_in") == 0, F.col("total_amount"))
    prorated_amount = prorate_before("add_months(month_start, 1)") - prorate_before(
        "month_start"
    )
    return (
        star.totals(
            "account_type", "year", "month", "period_start_key", "period_end_key"
        )
        .withColumn(
            "first_day",
            F.coalesce(parse_date_key("period_start_key"), booked_month_start),
        )
        .withColumn(
            "last_day", F.greatest("first_day", parse_date_key("period_end_key"))
        )
        .select("*", F.posexplode(month_starts).alias("months_in", "month_start"))
        .withColumn(
            "year_month", month_label(F.year("month_start"), F.month("month_start"))
        )
        .groupBy("year_month", "account_type")
        .agg(
            money.zero_if_null(money.total(booked_amount)).alias("booked_amount"),
            money.total(prorated_amount).alias("prorated_amount"),
        )
    )


def profit_after_close(star: Star, closing_days: int) -> DataFrame:
    """Compare each quarter's net profit ``closing_days`` after its end with the current value."""
    next_quarter_start = F.add_months(
        F.make_date("year", F.lit(1), F.lit(1)), F.col("quarter") * 3
    )
    is_late = F.col("created_at").cast("date") >= F.date_add(
        next_quarter_start, closing_days
    )
    flagged_star = star.using(facts=star.facts.withColumn("is_late", is_late))
    subtotals = views.with_profit(
        views.aggregate_income(flagged_star, "year_quarter", "is_late")
    )
    quarterly_totals = subtotals.groupBy("year_quarter").agg(
        F.expr("sum(if(is_late, 0, net_profit)) AS profit_at_close"),
        F.expr("sum(if(is_late, fact_count, 0)) AS late_facts"),
        F.expr("sum(if(is_late, net_profit, 0)) AS late_change"),
        F.sum("net_profit").alias("net_profit"),
    )
    return quarterly_totals.withColumn(
        "change_percent", money.percent("late_change", "profit_at_close")
    )
