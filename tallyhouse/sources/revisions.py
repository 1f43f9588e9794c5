"""Append-only change logs, with rows versioned by an increasing ``revision``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import Snapshot

# Change log of accounts upserted by streaming jobs since ``dim_account`` was last written.
ACCOUNT_REVISIONS_TABLE = "account_revisions"


def latest_revisions(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a change log, keeping the row with the highest ``revision`` for each key."""
    columns = changes.drop("revision").columns
    latest = F.max_by(
        F.struct(*[name for name in columns if name not in key_cols]), "revision"
    )
    deduplicated = changes.groupBy(*key_cols).agg(latest.alias("latest"))
    return deduplicated.select(*key_cols, "latest.*").select(columns)


def current_table(state: Snapshot, name: str) -> DataFrame:
    """Read a warehouse table, applying pending revisions if it is ``dim_account``."""
    table = state.table(name)
    return apply_revisions(state, table) if name == "dim_account" else table


def apply_revisions(state: Snapshot, accounts: DataFrame) -> DataFrame:
    """Return ``accounts`` with the latest revisions from the change log upserted."""
    if not state.has(ACCOUNT_REVISIONS_TABLE):
        return accounts
    changes = state.table(ACCOUNT_REVISIONS_TABLE)
    unchanged = accounts.join(changes, "account_key", "left_anti").select(
        accounts.columns
    )
    return unchanged.unionByName(
        latest_revisions(changes, ["account_key"]), allowMissingColumns=True
    )
