"""Group financial close: build a consolidated dollar ledger with no double counting.

Facts pass through these stages in order, each operating on the output of the previous one:

1. ``booked``: all stored facts.
2. ``matched``: facts with a matching account.
3. ``deduplicated``: only the latest copy of facts that were loaded more than once.
4. ``single_source``: only facts from the highest-priority source for each account and period.
5. ``convertible``: facts with an exchange rate for their month or an earlier one.
6. ``converted``: the same facts, converted to dollars.

The stages don't run as separate jobs. One scan of the keys evaluates all of them, and a second
scan labels each fact with the stage that filters it out, if any.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import gathered
from tallyhouse.functions import money
from tallyhouse.operators.facts import latest_fact
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.overlap import PERIOD_KEYS, SOURCE_PRIORITY, with_trusted_flag
from tallyhouse.operators.star import Star
from tallyhouse.reports import currencies
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

STAGES = (
    "booked",
    "matched",
    "deduplicated",
    "single_source",
    "convertible",
    "converted",
)
LEDGER, REMOVED = "closed_ledger", "removed_facts"


def close_books(
    warehouse: Warehouse,
    rates: DataFrame,
    source_order: Sequence[str] = SOURCE_PRIORITY,
) -> DataFrame:
    """Write every fact to ``closed_ledger`` or to ``removed_facts``, and return ``profit_bridge``.

    Both tables contain all fact columns plus ``account_type``. The ledger adds ``dollar_amount``,
    and ``removed_facts`` adds the ``removed_at`` stage. Both overwrite the previous close in a
    single commit. The star schema is not modified.
    """
    snapshot = warehouse.snapshot()
    with Scratch(warehouse.spark, "closing") as scratch:
        classified = scratch.keep(
            classify_facts(Star.of(snapshot), rates, source_order, scratch)
        )
        is_retained = F.isnull("removed_at")
        ledger, removed = run_concurrently(
            warehouse.spark,
            partial(
                snapshot.replace,
                LEDGER,
                classified.where(is_retained).drop("removed_at"),
            ),
            partial(
                snapshot.replace,
                REMOVED,
                classified.where(~is_retained).drop("dollar_amount"),
            ),
        )
    snapshot.commit()
    return profit_bridge(ledger, removed)


def classify_facts(
    star: Star, rates: DataFrame, source_order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return every fact with its ``account_type``, ``dollar_amount`` and ``removed_at`` stage.

    Deduplication retains at least one fact per account and period, so it doesn't affect which
    source takes priority.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_facts = star.facts.withColumn("record", F.struct("source_record_id"))
    group_keys = ["account_key", *PERIOD_KEYS]
    copy_count = F.count("*").alias("copies")
    latest_key = latest_fact("fact_key")["fact_key"].alias("latest_key")
    entries = scratch.keep(
        keyed_facts.groupBy(*group_keys, "record").agg(latest_key, copy_count)
    )
    account_periods = entries.groupBy(group_keys).agg(F.count("*").alias("records"))
    trusted_flags = scratch.keep(
        with_trusted_flag(account_periods, star.accounts, source_order)
    )
    entry_lookup = scratch.keep(
        lookup_join(entries, trusted_flags, group_keys, frequency="records")
    )

    converted = currencies.convert_to_base_currency(
        keyed_facts.withColumn("booked_amount", F.col("amount")), rates
    )
    salting_options = {"spread_by": ["fact_key"], "frequency": "copies"}
    removed_at = (
        F.when(F.isnull("latest_key"), "matched")
        .when(F.col("fact_key") != F.col("latest_key"), "deduplicated")
        .when(~F.col("is_trusted"), "single_source")
        .when(F.col("is_unconverted"), "convertible")
    )
    amount_columns = {
        "amount": F.col("booked_amount"),
        "dollar_amount": F.col("amount"),
    }
    joined = lookup_join(
        converted, entry_lookup, [*group_keys, "record"], "left", **salting_options
    ).withColumns(amount_columns)
    added_columns = "account_type", "dollar_amount", removed_at.alias("removed_at")
    return joined.select(*star.facts.columns, *added_columns)


def profit_bridge(ledger: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the fact count, profit and change in profit after each stage, per quarter.

    Before the last stage, amounts are summed without currency conversion.
    """
    facts = ledger.unionByName(removed, allowMissingColumns=True)
    totals = facts.groupBy("year_quarter", "account_type", "removed_at").agg(
        F.count("*").alias("facts"),
        money.total().alias("booked"),
        money.total("dollar_amount").alias("dollars"),
    )
    stages = F.lit(list(STAGES))
    removal_step = F.array_position(stages, F.col("removed_at")) - 1
    is_retained = F.isnull("removed_at") | (F.col("step") < removal_step)
    amount = F.when(F.col("stage") == STAGES[-1], F.col("dollars")).otherwise(
        F.col("booked")
    )
    line_items = {"revenue": "revenue", "cogs": "cogs", "expenses": "expense"}
    previous_profit = F.lag("net_profit").over(
        Window.partitionBy("year_quarter").orderBy("step")
    )
    return (
        totals.select("*", F.posexplode(stages).alias("step", "stage"))
        .withColumn("amount", F.when(is_retained, amount))
        .groupBy("year_quarter", "stage", "step")
        .agg(
            money.zero_if_null(F.sum(F.when(is_retained, F.col("facts")))).alias(
                "fact_count"
            ),
            *[
                money.zero_if_null(money.sum_by_account_types(account_type)).alias(
                    line_item
                )
                for line_item, account_type in line_items.items()
            ],
        )
        .selectExpr("*", "revenue - cogs - expenses AS net_profit")
        .transform(gathered)
        .withColumn("profit_change", F.col("net_profit") - previous_profit)
        .orderBy("year_quarter", "step")
        .drop("step")
    )
