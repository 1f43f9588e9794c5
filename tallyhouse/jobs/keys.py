"""Surrogate key allocation for a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.dimensions import with_account_keys
from tallyhouse.sources.revisions import current_table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Snapshot

SURROGATE_KEYS = ("fact_key", "account_key", "source_key")
KEY_HIGH_WATER_MARKS = "highest_keys_in_facts"


def highest_keys(change: Snapshot) -> dict[str, int]:
    """Return the high-water mark that new keys must exceed for each of the ``SURROGATE_KEYS``.

    Attached facts may reference a missing account or source, and reusing that key would link the
    orphaned facts to a new dimension row. The fact table is scanned only once per warehouse: the
    result is cached in ``change.marks``, and callers that append facts must advance its
    ``fact_key``.
    """
    if not change.has("fact_financials"):
        return dict.fromkeys(SURROGATE_KEYS, 0)
    if KEY_HIGH_WATER_MARKS not in change.marks:
        max_key_exprs = [zero_if_null(F.max(key)).alias(key) for key in SURROGATE_KEYS]
        change.marks[KEY_HIGH_WATER_MARKS] = (
            change.table("fact_financials").agg(*max_key_exprs).first().asDict()
        )
    return change.marks[KEY_HIGH_WATER_MARKS]


def retire_keys(change: Snapshot) -> None:
    """Prevent reuse of existing account and source keys, even after their rows are deleted."""
    high_water_marks = highest_keys(change)
    for table, key in (("dim_account", "account_key"), ("dim_source", "source_key")):
        dimension = current_table(change, table)
        high_water_marks[key] = max(
            high_water_marks[key], dimension.agg(zero_if_null(F.max(key))).first()[0]
        )


def stage_accounts(
    change: Snapshot, accounts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign existing or new keys to distinct accounts and materialize them in a scratch table."""
    existing_accounts = current_table(change, "dim_account")
    max_key = highest_keys(change)["account_key"]
    return scratch.keep(with_account_keys(accounts, existing_accounts, max_key))
