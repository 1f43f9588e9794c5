"""Approximate aggregates from fixed-size sketches, built in one pass regardless of fact table size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.periods import month_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILE_GROUP = ["account_category", "account_type", "year"]
# Below this magnitude, distinct amounts remain distinct when cast to double.
MAX_EXACT_DOUBLE_AMOUNT = 1e13
RANK_STEPS = 500


def estimate_active_accounts(star: Star) -> DataFrame:
    """Estimate the distinct active accounts per type for each month, quarter, year and overall.

    Sketches are built from facts only at the monthly grain, then merged for longer periods.
    """
    sketch = F.hll_sketch_agg("account_key", SKETCH_BITS).alias("accounts")
    period_labels = {
        "month": month_label(),
        "quarter": F.col("year_quarter"),
        "year": F.col("year").cast("string"),
        "all": F.lit("all"),
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts"))
    return (
        star.totals("account_type", "year", "month", "year_quarter", also=[sketch])
        .withColumns(period_labels)
        .unpivot(
            ["account_type", "fact_count", "accounts"],
            list(period_labels),
            "grain",
            "period",
        )
        .groupBy("grain", "period", "account_type")
        .agg(
            F.sum("fact_count").alias("fact_count"), estimate.alias("account_estimate")
        )
    )


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Estimate amount quantiles per category, account type and year.

    Every estimate is an amount present in the data. The sketch stores doubles, which lose precision
    only for very large amounts; only those require a second scan of the facts.
    """
    accounts = star.categorized().accounts.select("account_key", *QUANTILE_GROUP[:2])
    facts = star.looking_up(star.facts, accounts, "account_key")
    probabilities = list(QUANTILES.values())
    approx_quantiles = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    agg_exprs = F.count("*").alias("fact_count"), approx_quantiles.alias("rough")
    estimates = materialize(facts.groupBy(QUANTILE_GROUP).agg(*agg_exprs), "quantiles")

    is_lossy = F.exists(
        "rough", lambda estimate: F.abs(estimate) >= MAX_EXACT_DOUBLE_AMOUNT
    )
    quantile_cols = {
        name: F.col("rough")[index].cast(AMOUNT) for index, name in enumerate(QUANTILES)
    }
    lossless_df = estimates.where(~is_lossy).withColumns(quantile_cols)
    lossy_df = estimates.where(is_lossy)
    if lossy_df.isEmpty():
        return lossless_df.drop("rough")
    joined = lookup_join(
        facts, lossy_df, QUANTILE_GROUP, spread_by=["fact_key"], frequency="fact_count"
    )
    refined_cols = [
        _resolve_quantile_amount(index).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return lossless_df.unionByName(
        joined.groupBy(lossy_df.columns).agg(*refined_cols)
    ).drop("rough")


def _resolve_quantile_amount(quantile_index: int) -> Column:
    """Build an aggregate expression that resolves a quantile estimate to a stored decimal amount.

    Among amounts that cast to the same double as the estimate, select the one at the quantile's rank.
    Their offsets from the estimate are small enough for a second sketch to store without loss.
    """
    estimate = F.col("rough")[quantile_index]
    amount = F.col("amount")
    matches_estimate = amount.cast("double") == estimate
    base = estimate.cast("decimal(22,2)")
    probabilities = F.expr(
        f"array({', '.join(f'{step / RANK_STEPS}D' for step in range(RANK_STEPS + 1))})"
    )
    offset = F.when(matches_estimate, (amount - base).cast("double"))
    count_below = F.count_if(amount.cast("double") < estimate)
    rank = list(QUANTILES.values())[quantile_index] * F.count("*") - count_below
    relative_rank = F.least(
        F.greatest(rank / F.count_if(matches_estimate), F.lit(0)), F.lit(1)
    )
    offset_quantiles = F.percentile_approx(offset, probabilities, QUANTILE_ACCURACY)
    return (
        base
        + offset_quantiles[F.round(relative_rank * RANK_STEPS).cast("int")].cast(AMOUNT)
    ).cast(AMOUNT)
