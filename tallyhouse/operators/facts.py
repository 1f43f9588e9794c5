"""Build facts from accepted records, and deduplicate and compare versions of the same entry."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import is_broadcastable
from tallyhouse.functions import money, periods
from tallyhouse.operators.joins import with_hash_join_hint, join_null_safe, lookup_join
from tallyhouse.operators.star import Star

# With the account, these form an entry's natural key. A null source_record_id differs from ''.
ENTRY_KEY_COLUMNS = ("period_start_key", "period_end_key", "source_record_id")

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
ROW_BITS = 33


class FactKeyRange(NamedTuple):
    """The fact key range for materialised rows with a ``slot`` from ``monotonically_increasing_id``.

    Slots are unique but sparse. Interleaving the partitions packs them into a range about as
    long as the row count, without a shuffle.
    """

    partitions: int
    rows_per_partition: int

    @staticmethod
    def _partition_and_row() -> tuple[Column, Column]:
        return F.shiftright("slot", ROW_BITS), F.col("slot").bitwiseAND(2**ROW_BITS - 1)

    @classmethod
    def measure(cls) -> Column:
        """Return an aggregate expression for ``partitions`` and ``rows_per_partition``."""
        return F.struct(
            *[money.zero_if_null(F.max(part) + 1) for part in cls._partition_and_row()]
        )

    @property
    def length(self) -> int:
        return self.partitions * self.rows_per_partition

    def key(self, last_key: int) -> Column:
        """Return each row's key, from ``last_key + 1`` to at most ``last_key + length``."""
        partition_id, row_index = self._partition_and_row()
        return row_index * self.partitions + partition_id + (last_key + 1)


def with_period_keys(records: DataFrame) -> DataFrame:
    """Add both date keys, and the year, quarter and month in which the period starts."""
    return records.withColumns(
        {
            "period_start_key": periods.date_key("period_start"),
            "period_end_key": periods.date_key("period_end"),
            **periods.period_columns("period_start"),
        }
    )


def resolve_keys(
    records: DataFrame, accounts: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add the account, source and date keys to accepted records that have a ``slot``.

    ``accounts`` only needs the accounts referenced by the records, a small subset of the dimension.
    """
    source_keys = sources.groupBy(F.col("source_name").alias("source_system")).agg(
        F.min("source_key").alias("source_key")
    )
    account_keys = with_hash_join_hint(accounts.select("account_id", "account_key"))
    salt_options = {"spread_by": ["slot"], "counted_in": records}
    with_source = lookup_join(records, source_keys, "source_system", **salt_options)
    return with_period_keys(
        lookup_join(with_source, account_keys, "account_id", **salt_options)
    )


def latest_fact(*columns: str) -> Column:
    """Return an aggregate expression selecting ``columns`` from the most recently loaded fact."""
    return F.max_by(F.struct(*columns), F.struct("created_at", "fact_key"))


def deduplicate(facts: DataFrame) -> DataFrame:
    """Keep each entry's latest fact, with its duplicates' ``removed_count`` and ``removed_amount``."""
    columns = facts.drop("removed_count", "removed_amount").columns
    entry_keys = ("account_key", *ENTRY_KEY_COLUMNS)
    entries = facts.groupBy(*entry_keys).agg(
        latest_fact(*[name for name in columns if name not in entry_keys]).alias(
            "latest"
        ),
        (F.count("*") - 1).alias("removed_count"),
        F.sum("amount").alias("entry_total"),
    )
    removed_amount = (F.col("entry_total") - F.col("amount")).cast(money.TOTAL)
    return entries.select("*", "latest.*").select(
        *columns, "removed_count", removed_amount.alias("removed_amount")
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the most recently extracted accepted record for each entry."""
    entry_keys = ("account_id", "period_start", "period_end", "source_record_id")
    payload = F.struct(*[name for name in records.columns if name not in entry_keys])
    latest = F.max_by(payload, F.struct("extracted_at", "record_id"))
    return (
        records.groupBy(*entry_keys)
        .agg(latest.alias("latest"))
        .select(*entry_keys, "latest.*")
    )


def compare_with_stored(versions: DataFrame, star: Star) -> DataFrame:
    """Add the key, year and amount of each version's stored fact, and the ``action`` to take."""
    entry_keys = ("account_id", *ENTRY_KEY_COLUMNS)
    incoming = with_period_keys(versions)
    account_ids = star.accounts.select("account_key", "account_id")
    stored = star.looking_up(star.facts, account_ids, "account_key")
    incoming_keys = incoming.select(*entry_keys)
    if is_broadcastable(incoming_keys):
        stored = join_null_safe(
            stored, F.broadcast(incoming_keys), entry_keys, "left_semi"
        )
    latest_values = latest_fact("fact_key", "year", "amount", "currency")
    latest = stored.groupBy(*entry_keys).agg(latest_values.alias("old"))

    old = F.col("old")
    is_unchanged = (old["amount"] == F.col("amount")) & (
        old["currency"] == F.col("currency")
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    return join_null_safe(incoming, latest, entry_keys, "left").select(
        *versions.columns,
        old["fact_key"].alias("stored_fact_key"),
        old["year"].alias("stored_year"),
        old["amount"].alias("stored_amount"),
        action.alias("action"),
    )
