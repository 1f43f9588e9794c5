"""Two strategies for upserting materialized, keyed accounts into the account dimension.

Batch loads use copy-on-write and rewrite the affected key ranges. To avoid that rewrite on every
delivery, streams use merge-on-read: they append changed accounts to a revision log, which star
schema readers apply on top of the dimension. The log is compacted once it reaches a set fraction of
the dimension's size, which limits write amplification.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions
from tallyhouse.sources.revisions import (
    ACCOUNT_REVISIONS_TABLE,
    current_table,
    apply_revisions,
)
from tallyhouse.sources.warehouse import Snapshot, repartition_for_write

LOG_COMPACTION_RATIO = 0.25
MAX_LOG_FOLDERS = 32

AccountWriter = Callable[[Snapshot, DataFrame, datetime], None]


def write_accounts(change: Snapshot, accounts: DataFrame, moment: datetime) -> None:
    """Upsert accounts directly into the dimension, rewriting only the affected key ranges."""
    compact_account_log(change)
    merged_df = _merge_into_dimension(
        change.partitions_of("dim_account", accounts), accounts, moment, ()
    )
    change.replace_partitions(
        "dim_account", repartition_for_write("dim_account", merged_df)
    )


def log_accounts(
    change: Snapshot,
    accounts: DataFrame,
    moment: datetime,
    also_overwrite: tuple[str, ...] = (),
) -> None:
    """Append account revisions to the log. ``also_overwrite`` may include new columns."""
    current_df = current_table(change, "dim_account")
    matched_df = current_df.join(accounts, "account_id", "left_semi").select(
        current_df.columns
    )
    # Multiple streams share the log, so use the warehouse commit version as the revision number.
    revisions_df = _merge_into_dimension(matched_df, accounts, moment, also_overwrite)
    revisions_df = revisions_df.withColumn("revision", F.lit(change.version))
    if change.has(ACCOUNT_REVISIONS_TABLE):
        log_df = change.table(ACCOUNT_REVISIONS_TABLE)
        has_new_columns = not set(revisions_df.columns) <= set(log_df.columns)
        if (
            has_new_columns
            or len(change.parts(ACCOUNT_REVISIONS_TABLE)) >= MAX_LOG_FOLDERS
        ):
            revisions_df = log_df.unionByName(revisions_df, allowMissingColumns=True)
            change.drop(ACCOUNT_REVISIONS_TABLE)
    change.append(ACCOUNT_REVISIONS_TABLE, revisions_df.hint("rebalance"))
    if (
        change.table(ACCOUNT_REVISIONS_TABLE).count()
        >= LOG_COMPACTION_RATIO * change.table("dim_account").count()
    ):
        compact_account_log(change)


def compact_account_log(change: Snapshot) -> None:
    """Merge any logged revisions into the affected dimension partitions, then drop the log."""
    if change.has(ACCOUNT_REVISIONS_TABLE):
        affected_df = change.partitions_of(
            "dim_account", change.table(ACCOUNT_REVISIONS_TABLE)
        )
        compacted_df = repartition_for_write(
            "dim_account", apply_revisions(change, affected_df)
        )
        change.replace_partitions("dim_account", compacted_df)
        change.drop(ACCOUNT_REVISIONS_TABLE)


def _merge_into_dimension(
    target_df: DataFrame,
    accounts: DataFrame,
    moment: datetime,
    also_overwrite: tuple[str, ...],
) -> DataFrame:
    if missing_columns := [
        name for name in also_overwrite if name not in target_df.columns
    ]:
        target_df = target_df.unionByName(
            accounts.select(missing_columns).limit(0), allowMissingColumns=True
        )
    merged_df = dimensions.merge_accounts(target_df, accounts, moment, also_overwrite)
    return merged_df.select(target_df.columns)
