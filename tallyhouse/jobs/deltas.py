"""Incremental loading: insert new entries, update restated ones, and skip unchanged ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money, periods
from tallyhouse.jobs import star_writer
from tallyhouse.jobs.loading import CUSTOM_SOURCE, prepare_records
from tallyhouse.jobs.run_log import Run
from tallyhouse.operators import cleaning, dimensions, facts
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.operators.star import Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

ENTRY_VERSION_COLUMNS = (
    "record_id",
    "account_id",
    "period_start",
    "period_end",
    "source_record_id",
    "amount",
)
DECISION_COLUMNS = (
    *ENTRY_VERSION_COLUMNS,
    "stored_fact_key",
    "stored_amount",
    "action",
)
VERSION_COLUMNS = (
    *ENTRY_VERSION_COLUMNS,
    "currency",
    "source_system",
    "delivery_id",
    "extracted_at",
)


def merge_records(
    warehouse: Warehouse,
    raw_records: DataFrame,
    source: str = CUSTOM_SOURCE,
    rules: CategoryRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert records in a single run and return the merge action for each entry.

    An entry is identified by account, period and source record id. A restated fact keeps its key,
    and only year partitions containing restated facts are rewritten. Actions are recorded in the
    ``merge_decisions`` table. Merging the same input again leaves the facts unchanged.
    """
    records = prepare_records(raw_records)
    with Run(warehouse, source) as run, Scratch(warehouse.spark, "merge") as scratch:
        staged = star_writer.stage(run, records, scratch)
        accepted = cleaning.accepted(staged)
        stored = Star.of(warehouse.snapshot())
        decisions, run.result.records_failed, *_, accounts = run_concurrently(
            warehouse.spark,
            partial(_determine_merge_actions, run, accepted, stored),
            cleaning.get_rejected_records(staged).count,
            partial(star_writer.write_rejects, run, staged),
            partial(star_writer.add_days, run, accepted),
            partial(star_writer.add_sources, run, accepted),
            partial(_add_accounts, run, accepted, rules, scratch),
        )
        _apply_merge_actions(run, decisions, accounts)
    return decisions.select(*DECISION_COLUMNS)


def _add_accounts(
    run: Run, accepted: DataFrame, rules: CategoryRules, scratch: Scratch
) -> DataFrame:
    accounts = star_writer.keyed_accounts(run, accepted, rules, scratch)
    new_accounts = dimensions.build_new_account_rows(accounts, run.started_at)
    run.result.accounts_added = run.change.append("dim_account", new_accounts).count()
    return accounts


def _determine_merge_actions(run: Run, accepted: DataFrame, stored: Star) -> DataFrame:
    """Record merge actions, comparing only against facts that start in the incoming date range."""
    min_start, max_start = accepted.agg(
        F.min("period_start"), F.max("period_start")
    ).first()
    stored_in_range = (
        stored.starting_between(min_start, max_start)
        if min_start
        else stored.where(F.lit(False))
    )
    latest_versions = facts.get_latest_versions(accepted.select(*VERSION_COLUMNS))
    decisions = star_writer.with_key_offsets(
        facts.compare_with_stored(latest_versions, stored_in_range)
    )
    return run.change.append(
        "merge_decisions", decisions.withColumn("run_id", F.lit(run.result.run_id))
    )


def _apply_merge_actions(run: Run, decisions: DataFrame, accounts: DataFrame) -> None:
    action = F.col("action")
    (
        key_range_stats,
        update_count,
        run.result.records_processed,
        run.result.amount_loaded,
    ) = decisions.agg(
        facts.FactKeyRange.measure(),
        F.count_if(action == "update"),
        F.count_if(action != "unchanged"),
        money.zero_if_null(
            money.total(F.col("amount") - money.zero_if_null("stored_amount"))
        ),
    ).first()
    updates = decisions.where(action == "update").select(
        F.col("stored_fact_key").alias("fact_key"),
        F.col("stored_year").alias("year"),
        "amount",
        "currency",
        periods.timestamp_ntz_literal(run.started_at).alias("updated_at"),
    )
    if update_count:
        run.change.update("fact_financials", updates, "fact_key")
        run.change.drop("monthly_metrics")
    inserts = decisions.where(action == "insert")
    star_writer.append_facts(
        run, inserts, accounts, facts.FactKeyRange(*key_range_stats)
    )
