"""Audit queries over loaded warehouse data, by run, batch, document and account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import union_all
from tallyhouse.functions import money
from tallyhouse.jobs.run_log import LoadResult
from tallyhouse.operators.dimensions import ACCOUNT_ATTRIBUTES
from tallyhouse.operators.star import Star
from tallyhouse.sources.warehouse import Warehouse


def run_totals(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Sum the given runs' logged counts per source, with a grand total under the source 'all'."""
    return (
        warehouse.table("load_runs")
        .where(F.col("run_id").isin([result.run_id for result in results]))
        .rollup("source_system")
        .agg(*[F.sum(name).alias(name) for name in schemas.LOAD_COUNTS])
        .fillna({"source_system": "all"})
    )


def get_run_facts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the facts appended by a run, joined to the current dimensions."""
    snapshot = warehouse.snapshot()
    facts_df = snapshot.written_rows("fact_financials").where(F.col("run_id") == run_id)
    star = Star.of(snapshot).using(facts=facts_df)
    return star.joined("account_id", *ACCOUNT_ATTRIBUTES, "source_account_id")


def account_activity(star: Star) -> DataFrame:
    """Return the fact count, total and first and last period start for each account with facts."""
    facts_by_account = star.with_start_day("date").facts.groupBy("account_key")
    activity_df = facts_by_account.agg(
        F.count("*").alias("fact_count"),
        money.total().alias("total_amount"),
        F.min("date").alias("first_period"),
        F.max("date").alias("last_period"),
    )
    account_columns = (
        "account_key",
        "account_id",
        *ACCOUNT_ATTRIBUTES,
        "source_system",
        "source_account_id",
    )
    return (
        star.accounts.select(*account_columns)
        .join(activity_df, "account_key")
        .drop("account_key")
    )


def _aggregate_outcomes(
    facts_df: DataFrame, rejects_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    dfs = [
        facts_df.select(*keys, "account_key", "amount"),
        rejects_df.select(*keys, "error_type"),
    ]
    return (
        union_all(dfs, fill_missing=True)
        .groupBy(*keys)
        .agg(
            F.count("account_key").alias("records_processed"),
            F.count("error_type").alias("records_failed"),
            F.count_distinct("account_key").alias("account_count"),
            money.zero_if_null(money.total()).alias("amount_loaded"),
        )
    )


def batch_totals(warehouse: Warehouse) -> DataFrame:
    """Return the fact, reject and account counts and the amount loaded for each batch.

    Intended for warehouses loaded from raw records.
    """
    snapshot = warehouse.snapshot()
    outcomes_df = _aggregate_outcomes(
        snapshot.table("fact_financials"), snapshot.rejects(), ["delivery_id"]
    )
    return outcomes_df.withColumnRenamed("delivery_id", "batch_id")


def document_totals(warehouse: Warehouse) -> DataFrame:
    """Return each input document's status, amount loaded, and fact, reject and account counts."""
    snapshot = warehouse.snapshot()
    star = Star.of(snapshot)
    facts_df = star.looking_up(star.facts, star.source_names(), "source_key")
    outcomes_df = _aggregate_outcomes(
        facts_df, snapshot.rejects(), ["source_system", "delivery_id"]
    )
    join_keys = ["source_system", "doc_id"]
    return (
        snapshot.table("load_documents")
        .select(*join_keys, "status")
        .join(outcomes_df.withColumnRenamed("delivery_id", "doc_id"), join_keys, "left")
        .fillna(0)
    )
