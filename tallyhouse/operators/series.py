"""Per-account time series: gap-filled monthly totals, coverage and outliers.

Facts are aggregated per account and month before any window function, so window partition size is
bounded by the number of calendar months, regardless of how many facts an account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.periods import month_index, month_index_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize


def gap_filled_series(star: Star) -> DataFrame:
    """Return every month from each account's first to its last, with null amounts for gaps."""
    window = Window.partitionBy("account_key").orderBy("number")
    monthly_totals = star.totals("account_key", "year", "month").withColumn(
        "number", month_index()
    )
    fill_end = F.coalesce(F.lead("number").over(window) - 1, "number")
    gap_filled = (
        monthly_totals.withColumn("before_next", fill_end)
        .select(
            "account_key",
            "total_amount",
            F.posexplode(F.sequence("number", "before_next")).alias(
                "since_active", "number"
            ),
        )
        .withColumn("amount", F.when(F.col("since_active") == 0, F.col("total_amount")))
        .withColumn("so_far", F.sum("amount").over(window))
    )
    prior_year_running_total = money.zero_if_null(F.lag("so_far", 12).over(window))
    return gap_filled.select(
        "account_key",
        month_index_label(F.col("number")).alias("year_month"),
        "amount",
        F.isnull("amount").alias("is_gap"),
        (F.col("amount") - F.lag("amount").over(window)).alias("mom_change"),
        (F.col("so_far") - prior_year_running_total).alias("trailing_12_total"),
    )


def account_coverage(star: Star) -> DataFrame:
    """Return each account's first and last active month, with statistics on the gaps in between."""
    window = Window.partitionBy("account_key").orderBy("number")
    gap = F.col("number") - F.lag("number").over(window) - 1
    metrics = {
        "active_months": F.count("*"),
        "missing_months": F.sum("gap"),
        "gap_count": F.count_if(F.col("gap") > 0),
        "longest_gap": F.max("gap"),
    }
    coverage = (
        star.facts.select("account_key", month_index().alias("number"))
        .distinct()
        .withColumn("gap", gap)
        .groupBy("account_key")
        .agg(
            month_index_label(F.min("number")).alias("first_month"),
            month_index_label(F.max("number")).alias("last_month"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    sparsity = money.percent("bigint(missing_months)", "missing_months + active_months")
    return (
        star.accounts.join(coverage, "account_key", "left")
        .select(
            "account_key",
            "first_month",
            "last_month",
            *[money.zero_if_null(name).cast("int").alias(name) for name in metrics],
        )
        .withColumn("sparsity_percent", sparsity)
    )


def find_outlier_facts(
    facts: DataFrame, min_facts: int = 12, max_z_score: float = 3.0
) -> DataFrame:
    """Return facts more than ``max_z_score`` standard deviations from their account's mean."""
    amount = F.col("amount").cast("double")
    is_eligible = (F.count("*") >= min_facts) & (F.min(amount) < F.max(amount))
    account_stats = facts.groupBy("account_key").agg(
        is_eligible.alias("is_judged"),
        F.count("*").alias("fact_count"),
        F.avg(amount).alias("mean_amount"),
        F.stddev_samp(amount).alias("stddev_amount"),
    )
    eligible_stats = materialize(
        account_stats.where("is_judged").drop("is_judged"), "account-statistics"
    )
    return (
        lookup_join(
            facts,
            eligible_stats,
            "account_key",
            spread_by=["fact_key"],
            frequency="fact_count",
        )
        .withColumn(
            "z_score", F.try_divide(amount - F.col("mean_amount"), "stddev_amount")
        )
        .where(F.abs("z_score") > max_z_score)
        .select(
            "fact_key",
            "account_key",
            "amount",
            "mean_amount",
            "stddev_amount",
            "z_score",
        )
    )
