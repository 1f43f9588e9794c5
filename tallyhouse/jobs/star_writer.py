"""Shared write path for all loads: clean once, merge the dimensions, then append the facts."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import money
from tallyhouse.functions.periods import timestamp_ntz_literal
from tallyhouse.jobs.account_writer import AccountWriter, write_accounts
from tallyhouse.jobs.keys import highest_keys, stage_accounts
from tallyhouse.jobs.run_log import Run
from tallyhouse.operators import cleaning, dimensions
from tallyhouse.operators.categories import CategoryRules
from tallyhouse.operators.facts import FactKeyRange, resolve_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch


def write_records(
    run: Run,
    records: DataFrame,
    rules: CategoryRules,
    merge: AccountWriter = write_accounts,
) -> None:
    """Write raw records to the star schema or the rejects, and record counts in ``run.result``.

    In addition to the record fields, ``records`` needs a ``record_id``, a ``delivery_id`` and a
    sortable ``position``. Each account's attributes come from its first record. Extraction and
    cleaning run once into a staging table, from which later steps read only the columns they need.
    """
    spark = run.change.spark
    with Scratch(spark, "load") as scratch:
        staged = stage(run, records, scratch)
        accepted = cleaning.accepted(staged)
        stats, *_, accounts = run_concurrently(
            spark,
            partial(_count, staged),
            partial(write_rejects, run, staged),
            partial(add_days, run, accepted),
            partial(add_sources, run, accepted),
            partial(keyed_accounts, run, accepted, rules, scratch),
        )
        *_, run.result.accounts_added = run_concurrently(
            spark,
            partial(merge, run.change, accounts, run.started_at),
            partial(
                append_facts, run, accepted, accounts, FactKeyRange(*stats["block"])
            ),
            accounts.where("is_new").count,
        )
    run.result.records_processed = stats["accepted"]
    run.result.records_failed = stats["rejected"]
    run.result.amount_loaded = stats["amount"]


def stage(run: Run, records: DataFrame, scratch: Scratch) -> DataFrame:
    """Validate and stage records in a scratch table while computing the key high-water marks."""
    validated = with_key_offsets(
        cleaning.clear_unused_raw_fields(cleaning.validate_records(records))
    )
    staged, _ = run_concurrently(
        scratch.spark,
        partial(scratch.keep, validated),
        partial(highest_keys, run.change),
    )
    return staged


def with_key_offsets(rows: DataFrame) -> DataFrame:
    """Add row ids for a ``FactKeyRange``. The ids are nondeterministic until materialized."""
    return rows.withColumn("slot", F.monotonically_increasing_id())


def _count(staged: DataFrame) -> Row:
    is_accepted = F.isnull("error_type")
    return staged.agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count("error_type").alias("rejected"),
        money.zero_if_null(
            money.total(F.when(is_accepted, F.col("clean_amount")))
        ).alias("amount"),
        FactKeyRange.measure().alias("block"),
    ).first()


def write_rejects(run: Run, assessed: DataFrame) -> None:
    """Quarantine any records that failed validation."""
    result = run.result
    rejects = cleaning.get_rejected_records(assessed)
    result.rejects_path = run.change.add_rejects(rejects, result.source, result.run_id)


def add_days(run: Run, accepted: DataFrame) -> None:
    """Add missing dates to ``dim_date``, rewriting it in full so it stays in a single folder."""
    existing_dates = run.change.table("dim_date")
    run.change.replace(
        "dim_date",
        existing_dates.unionByName(
            dimensions.find_missing_dates(existing_dates, accepted)
        ),
    )


def add_sources(run: Run, accepted: DataFrame) -> None:
    """Add new source systems to ``dim_source``."""
    existing_sources = run.change.table("dim_source")
    max_key = highest_keys(run.change)["source_key"]
    new_sources = dimensions.build_new_source_rows(
        existing_sources, accepted, run.started_at, max_key
    )
    run.change.replace("dim_source", existing_sources.unionByName(new_sources))


def keyed_accounts(
    run: Run, accepted: DataFrame, rules: CategoryRules, scratch: Scratch
) -> DataFrame:
    """Stage the records' distinct accounts in a scratch table with existing or new keys."""
    distinct_accounts = dimensions.extract_distinct_accounts(
        accepted, rules, F.col("position")
    )
    return stage_accounts(run.change, distinct_accounts, scratch)


def append_facts(
    run: Run, accepted: DataFrame, accounts: DataFrame, block: FactKeyRange
) -> None:
    """Append materialized, accepted records as facts with new keys, using keyed ``accounts``."""
    loaded_at = timestamp_ntz_literal(run.started_at)
    high_water_marks = highest_keys(run.change)
    metadata_columns = {
        "fact_key": block.key(high_water_marks["fact_key"]),
        "created_at": loaded_at,
        "updated_at": loaded_at,
        "run_id": F.lit(run.result.run_id),
    }
    keyed_records = resolve_keys(accepted, accounts, run.change.table("dim_source"))
    facts = keyed_records.withColumns(metadata_columns).selectExpr(
        *schemas.WAREHOUSE_TABLES["fact_financials"]
    )
    # Sort by period so Parquet statistics let quarter filters skip the rest of the year.
    run.change.append(
        "fact_financials", facts.sortWithinPartitions("year", "period_start_key")
    )
    high_water_marks["fact_key"] += block.length
