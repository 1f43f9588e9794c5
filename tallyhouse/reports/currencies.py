"""Profit and loss in the base currency, at monthly exchange rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.periods import month_index
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.reports import views
from tallyhouse.sources.scratch import materialize


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Return (code, rate_month, rate, is_carried) for every month from a currency's first valid rate.

    Each month uses its latest published rate, ignoring null, zero and negative rates. Missing months
    are forward-filled. The table ends one month after the latest rate of any currency, and that
    final month's rates apply to all later months.
    """
    valid_rates = rates.where(
        (F.col("rate") > 0) & (money.normalize_currency_code() != money.BASE_CURRENCY)
    )
    group_cols = money.normalize_currency_code().alias("code"), month_index().alias(
        "since"
    )
    latest_rates = valid_rates.groupBy(*group_cols).agg(
        F.max_by("rate", F.struct("published_at", "rate_id")).alias("rate")
    )
    next_rate_month = F.lead("since").over(Window.partitionBy("code").orderBy("since"))
    valid_until = F.coalesce(
        next_rate_month - 1, valid_rates.agg(F.max(month_index()) + 1).scalar()
    )
    return (
        latest_rates.withColumn("until", valid_until)
        .withColumn("rate_month", F.explode(F.sequence("since", "until")))
        .selectExpr("code", "rate_month", "rate", "rate_month > since AS is_carried")
    )


def convert_to_base_currency(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert fact amounts to the base currency, rounded to cents, or to null if there is no rate.

    Adds ``is_carried`` and ``is_unconverted``. Forward-filling the rates allows an equi-join.
    """
    filled_rates = materialize(monthly_rates(rates), "rates")
    max_month = filled_rates.agg(F.max("rate_month")).scalar()
    join_keys = {
        "code": money.normalize_currency_code(),
        "rate_month": F.least(month_index(), max_month),
    }
    joined = lookup_join(
        facts.withColumns(join_keys),
        filled_rates,
        list(join_keys),
        "left",
        spread_by=["fact_key"],
    )
    amount = F.when(F.col("code") == money.BASE_CURRENCY, F.col("amount"))
    amount = amount.otherwise(F.round(F.col("amount") * F.col("rate"), 2))
    return joined.withColumns({"amount": amount, "is_unconverted": amount.isNull()})


def converted_profit_loss(star: Star, rates: DataFrame) -> DataFrame:
    """Return converted quarterly profit and loss, counting facts with forward-filled or missing rates."""

    def count_flagged_facts(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col("fact_count")).otherwise(0))

    converted_star = star.using(facts=convert_to_base_currency(star.facts, rates))
    subtotals = views.aggregate_income(
        converted_star, "year_quarter", "is_carried", "is_unconverted"
    )
    fact_count, *sum_exprs = [F.sum(name).alias(name) for name in views.INCOME_COLUMNS]
    count_exprs = [
        count_flagged_facts("is_carried").alias("carried_count"),
        count_flagged_facts("is_unconverted").alias("unconverted_count"),
    ]
    return views.with_profit(
        subtotals.groupBy("year_quarter").agg(fact_count, *count_exprs, *sum_exprs)
    )
