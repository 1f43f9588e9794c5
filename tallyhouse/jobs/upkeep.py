"""Maintenance jobs that refresh, clean up and compact warehouse tables between loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.periods import timestamp_ntz_literal, month_label, utc_now
from tallyhouse.jobs.account_writer import compact_account_log, write_accounts
from tallyhouse.jobs.keys import highest_keys, stage_accounts
from tallyhouse.operators import cleaning, dimensions, facts, overlap
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.operators.star import Star
from tallyhouse.reports.breakdowns import monthly_statements
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.warehouse import Warehouse, repartition_for_write

METRICS_WATERMARK = "monthly_metrics_covered_until"


def extend_calendar(warehouse: Warehouse, raw_records: DataFrame) -> DataFrame:
    """Append the dates missing from ``dim_date`` for these records, and return the new rows."""
    snapshot = warehouse.snapshot()
    accepted = cleaning.accepted(cleaning.validate_records(raw_records))
    new_dates = snapshot.append(
        "dim_date", dimensions.find_missing_dates(snapshot.table("dim_date"), accepted)
    )
    snapshot.commit()
    return new_dates


def merge_sources(warehouse: Warehouse, raw_records: DataFrame) -> DataFrame:
    """Append new source systems, and return the dimension with an ``is_new`` flag."""
    snapshot, now = warehouse.snapshot(), utc_now()
    accepted = cleaning.accepted(cleaning.validate_records(raw_records))
    existing_sources = snapshot.table("dim_source")
    max_key = highest_keys(snapshot)["source_key"]
    snapshot.append(
        "dim_source",
        dimensions.build_new_source_rows(existing_sources, accepted, now, max_key),
    )
    snapshot.commit()
    is_new = F.col("created_at") == timestamp_ntz_literal(now)
    return snapshot.table("dim_source").withColumn("is_new", is_new)


def upsert_accounts(
    warehouse: Warehouse, raw_records: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert accounts from multiple batches, and return the dimension with each row's ``action``.

    Equivalent to one run per batch in ascending order, but in a single pass: an account is created
    by its earliest batch and takes its attributes from the latest.
    """
    snapshot, now = warehouse.snapshot(), utc_now()
    incoming_accounts = dimensions.extract_distinct_accounts(
        cleaning.accepted(cleaning.validate_records(raw_records)),
        rules,
        described_by=dimensions.latest_batch_order(),
        introduced_by=F.struct("batch_id", "record_id"),
    )
    with Scratch(warehouse.spark, "accounts") as scratch:
        write_accounts(
            snapshot, stage_accounts(snapshot, incoming_accounts, scratch), now
        )
    snapshot.commit()
    action = (
        F.when(F.col("created_at") == timestamp_ntz_literal(now), "inserted")
        .when(F.col("updated_at") == timestamp_ntz_literal(now), "updated")
        .otherwise("kept")
    )
    return snapshot.table("dim_account").withColumn("action", action)


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table with the latest fact for each entry, and return it.

    Each retained fact records the count and total amount of its removed duplicates.
    """
    snapshot = warehouse.snapshot()
    deduplicated = facts.deduplicate(snapshot.table("fact_financials"))
    written_facts = snapshot.replace("fact_financials", deduplicated)
    snapshot.drop("monthly_metrics")
    snapshot.commit()
    return written_facts


def resolve_source_overlap(
    warehouse: Warehouse, source_order: Sequence[str] = overlap.SOURCE_PRIORITY
) -> DataFrame:
    """Overwrite the fact table, keeping only the highest-priority source for each entry.

    Facts without a matching account are excluded. Returns kept and dropped totals per quarter,
    account type and source.
    """
    snapshot = warehouse.snapshot()
    star = Star.of(snapshot)
    with Scratch(warehouse.spark, "overlap") as scratch:
        overlap_decisions = scratch.keep(overlap.judge_parts(star, source_order))
        snapshot.replace(
            "fact_financials",
            overlap.filter_trusted_facts(star.facts, overlap_decisions),
        )
        totals = materialize(
            overlap.overlap_totals(overlap_decisions), "overlap-totals"
        )
    snapshot.drop("monthly_metrics")
    snapshot.commit()
    return totals


def refresh_monthly_metrics(
    warehouse: Warehouse, until: datetime | None = None
) -> DataFrame:
    """Incrementally refresh ``monthly_metrics`` with facts loaded before ``until`` (default: all).

    The table is committed with a load-time watermark, and each refresh reads only facts loaded
    after it, regardless of which month they belong to. Jobs that restate or remove facts drop the
    table, so the next refresh rebuilds it.
    """
    snapshot = warehouse.snapshot()
    star = Star.of(snapshot)
    loaded_at = F.col("created_at")
    watermark = (
        snapshot.marks.get(METRICS_WATERMARK)
        if snapshot.has("monthly_metrics")
        else None
    )
    if watermark:
        star = star.where(
            loaded_at > timestamp_ntz_literal(datetime.fromisoformat(watermark))
        )
    if until:
        star = star.where(loaded_at < timestamp_ntz_literal(until))

    group_keys = ["year_month", "account_type"]
    partial_totals = star.totals("year", "month", "account_type").select(
        month_label().alias("year_month"),
        "account_type",
        F.col("total_amount").alias("total"),
        "fact_count",
        F.lit(None).cast(money.TOTAL).alias("previous_total"),
        F.col("fact_count").alias("added_count"),
    )
    if snapshot.has("monthly_metrics"):
        carry_forward_columns = {
            "previous_total": F.col("total"),
            "added_count": F.lit(0),
        }
        partial_totals = partial_totals.unionByName(
            snapshot.table("monthly_metrics").withColumns(carry_forward_columns)
        )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name not in group_keys
    ]
    refreshed = snapshot.replace(
        "monthly_metrics", partial_totals.groupBy(group_keys).agg(*sum_exprs)
    )

    max_loaded_at = star.facts.agg(F.max(loaded_at).cast("string")).first()[0]
    snapshot.marks[METRICS_WATERMARK] = max_loaded_at or watermark
    snapshot.commit()
    return refreshed


def export_monthly_statements(
    warehouse: Warehouse, months: list[str] | None = None
) -> DataFrame:
    """Write statements for the given months (default: all), and return all published statements.

    ``monthly_statements`` is partitioned by month; re-exporting a month overwrites its partition.
    """
    snapshot = warehouse.snapshot()
    statements = monthly_statements(Star.of(snapshot))
    if months is not None:
        statements = statements.where(F.col("year_month").isin(months))
    snapshot.replace_partitions(
        "monthly_statements", statements.hint("rebalance", "year_month")
    )
    snapshot.commit()
    return snapshot.table("monthly_statements")


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table to compact the small files left by repeated small loads."""
    snapshot = warehouse.snapshot()
    if table == "dim_account":
        compact_account_log(snapshot)
    snapshot.replace(table, repartition_for_write(table, snapshot.table(table)))
    snapshot.commit()
