"""Financial metrics and alerts computed incrementally from a stream of facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import is_broadcastable
from tallyhouse.functions import money
from tallyhouse.operators.star import Star
from tallyhouse.reports import views
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.revisions import latest_revisions
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import Delivery, Trigger, start

BASELINE_MONTHS = 6
MIN_BASELINE_MONTHS = 3
SPIKE_FACTOR = 3
ACCOUNT_YEAR_KEY = ("account_key", "year")


def track_profit_loss(
    facts: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the ``live_profit_loss`` table. Late facts update their quarter, however old it is.

    Each micro-batch is aggregated against the account dimension, as in a batch job, and added to
    the existing totals.
    """

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        totals = views.aggregate_income(
            Star.of(snapshot).using(facts=batch.rows), *views.QUARTER_COLUMNS
        )
        if snapshot.has("live_profit_loss"):
            totals = (
                totals.unionByName(
                    snapshot.table("live_profit_loss").select(totals.columns)
                )
                .groupBy(*views.QUARTER_COLUMNS)
                .agg(*[F.sum(name).alias(name) for name in views.INCOME_COLUMNS])
            )
        snapshot.replace(
            "live_profit_loss", views.with_profit(totals).drop("gross_profit")
        )
        batch.commit(snapshot)

    return start("profit_loss", facts, warehouse, process_batch, trigger)


def watch_spikes(
    facts: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Log alerts for monthly expense totals above three times the mean of the previous six months.

    The state has one row per account and year, with that year's monthly totals and the preceding
    baseline months. Each micro-batch therefore emits everything needed to re-evaluate the affected
    years, and appends their alerts without reading history. A late fact can raise or clear an alert.

    Known non-expense accounts are excluded from the state if their keys can be broadcast.
    """

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        expense_accounts = Star.of(snapshot).accounts.where(
            F.col("account_type") == "expense"
        )
        with Scratch(warehouse.spark, "delivery") as scratch:
            # Materialize first, because the join may skip rows that must reach the state store.
            yearly_spikes = scratch.keep(
                batch.rows.select(*ACCOUNT_YEAR_KEY, _detect_spikes().alias("spikes"))
            )
            batch.log(
                snapshot,
                "spike_alerts",
                yearly_spikes.join(expense_accounts, "account_key", "left_semi"),
            )
        batch.commit(snapshot)

    non_expense_accounts = Star.of(warehouse.snapshot()).accounts.where(
        "lower(account_type) <> 'expense'"
    )
    if is_broadcastable(
        non_expense_accounts := non_expense_accounts.select("account_key")
    ):
        facts = facts.join(
            F.broadcast(non_expense_accounts), "account_key", "left_anti"
        )
    return start(
        "spike_alerts",
        _aggregate_account_years(facts),
        warehouse,
        process_batch,
        trigger,
    )


def spike_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the current result of ``watch_spikes``."""
    yearly_spikes = latest_revisions(warehouse.table("spike_alerts"), ACCOUNT_YEAR_KEY)
    return yearly_spikes.select(*ACCOUNT_YEAR_KEY, F.inline("spikes"))


def _aggregate_account_years(facts: DataFrame) -> DataFrame:
    """Aggregate monthly ``totals`` per account and year, preceded by prior-year baseline months."""
    in_next_baseline = F.col("month") > 12 - BASELINE_MONTHS
    year_offsets = F.when(in_next_baseline, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    exploded = facts.withColumn("ahead", F.explode(year_offsets)).selectExpr(
        "account_key", "year + ahead AS year", "month - 12 * ahead AS month", "amount"
    )
    totals = [
        money.total(F.when(F.col("month") == month, F.col("amount")))
        for month in range(1 - BASELINE_MONTHS, 13)
    ]
    return exploded.groupBy("account_key", "year").agg(F.array(*totals).alias("totals"))


def _detect_spikes() -> Column:
    """Build the array of spike alerts for a row of ``_aggregate_account_years``."""

    def build_month_stats(month: Column) -> Column:
        baseline_totals = F.array_compact(F.slice("totals", month, BASELINE_MONTHS))
        return F.struct(
            month.alias("month"),
            F.get("totals", month + (BASELINE_MONTHS - 1)).alias("month_total"),
            F.aggregate(baseline_totals, F.lit(0).cast(money.TOTAL), F.try_add).alias(
                "baseline"
            ),
            F.size(baseline_totals).alias("baseline_months"),
        )

    def is_spike(stats: Column) -> Column:
        count = stats["baseline_months"]
        total = stats["baseline"]
        exceeds_threshold = stats["month_total"] * count > total * SPIKE_FACTOR
        return (count >= MIN_BASELINE_MONTHS) & (total > 0) & exceeds_threshold

    def with_baseline_mean(stats: Column) -> Column:
        mean = stats["baseline"].cast("double") / stats["baseline_months"]
        return stats.withField("baseline", mean)

    monthly_stats = F.transform(F.sequence(F.lit(1), F.lit(12)), build_month_stats)
    return F.transform(F.filter(monthly_stats, is_spike), with_baseline_mean)
