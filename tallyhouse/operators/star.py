"""The star schema and the shared fact-to-account join logic used by all reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import built_once, is_broadcastable
from tallyhouse.functions import money
from tallyhouse.operators.joins import (
    LANE,
    with_hash_join_hint,
    lookup_join,
    salted_join,
)
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.revisions import current_table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Snapshot

# An account has about one fact a month, so pre-aggregating by these barely reduces the row count.
FINE_GRAIN_COLUMNS = {"month", "month_key", "year_month", "period_start_key"}
SINGLE_FACT_MEASURES = (
    "amount",
    "1L AS fact_count",
    "amount AS min_amount",
    "amount AS max_amount",
)


@built_once
def _merge_partial_aggregates() -> tuple[Column, ...]:
    """Return the expressions that merge the partial aggregates from ``Star.booked``."""
    return (
        money.total().alias("amount"),
        F.sum("fact_count").alias("fact_count"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    )


class Star:
    """The fact table and its account, date and source dimensions, loaded lazily by table name.

    All results computed through ``booked`` or ``totals`` follow the same conventions: facts with
    no matching account are excluded, duplicate facts are all counted, each period is attributed
    entirely to its start date, and amounts are summed without currency conversion.
    """

    def __init__(
        self, table_loader: Callable[[str], DataFrame], state: Snapshot | None = None
    ):
        """``state`` is the warehouse snapshot, if any, that this star represents in full."""
        self.open_table = cache(table_loader)
        self.state = state

    @classmethod
    def of(cls, state: Snapshot) -> Star:
        """Create a star from a warehouse snapshot."""
        return cls(partial(current_table, state), state)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star from the tables in a dataset directory."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def facts(self) -> DataFrame:
        return self.open_table("fact_financials")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.open_table("dim_account")

    @cached_property
    def dates(self) -> DataFrame:
        return self.open_table("dim_date")

    @cached_property
    def sources(self) -> DataFrame:
        return self.open_table("dim_source")

    @property
    def has_few_accounts(self) -> bool:
        """Whether the account dimension is small enough to broadcast or hold in a single task."""
        return is_broadcastable(self.accounts)

    def using(self, **tables: DataFrame) -> Star:
        """Return a copy with ``facts``, ``accounts``, ``dates`` or ``sources`` replaced."""
        new_star = type(self)(self.open_table)
        vars(new_star).update(vars(self) | tables, state=None)
        return new_star

    def where(self, condition: Column) -> Star:
        """Filter facts by a condition on fact table columns."""
        return self.using(facts=self.facts.where(condition))

    def in_year(self, year: int | None) -> Star:
        """Filter facts to one year; None or 0 disables the filter."""
        return self.where(F.col("year") == year) if year else self

    def in_quarters(self, *labels: str) -> Star:
        """Filter facts to quarters such as 2024-Q1, with a year filter for partition pruning."""
        years = [F.lit(label.partition("-")[0]).try_cast("int") for label in labels]
        return self.where(
            F.col("year").isin(years) & F.col("year_quarter").isin(*labels)
        )

    def starting_between(self, start_date: date, end_date: date) -> Star:
        """Filter to facts whose period starts within an inclusive date range."""
        date_keys = [
            day.year * 10000 + day.month * 100 + day.day
            for day in (start_date, end_date)
        ]
        year_filter = F.col("year").between(start_date.year, end_date.year)
        return self.where(year_filter & F.col("period_start_key").between(*date_keys))

    def of_type(self, *account_types: str | None) -> Star:
        """Filter accounts by type; passing only None or '' disables the filter."""
        if not any(account_types):
            return self
        return self.using(
            accounts=self.accounts.where(F.col("account_type").isin(*account_types))
        )

    def categorized(self) -> Star:
        """Filter to accounts with a non-null category."""
        return self.using(
            accounts=self.accounts.where(F.col("account_category").isNotNull())
        )

    def calendar(self, join_key: str, *columns: Column | str) -> DataFrame:
        """Select date dimension columns, aliasing ``date_key`` to the fact column ``join_key``.

        The date dimension has one row per day regardless of fact volume, so it is always broadcast.
        """
        return F.broadcast(
            self.dates.select(F.col("date_key").alias(join_key), *columns)
        )

    def with_start_day(self, *columns: str) -> Star:
        """Add date dimension columns for each fact's period start, dropping unmatched facts."""
        start_dates = self.calendar("period_start_key", *columns)
        return self.using(
            facts=self.facts.drop(*columns).join(start_dates, "period_start_key")
        )

    def fully_linked(self) -> Star:
        """Filter to facts with a matching source, start date and end date, like the wide ledger."""
        facts = self.looking_up(self.facts, self.sources, "source_key", "left_semi")
        for join_key in ("period_start_key", "period_end_key"):
            facts = facts.join(self.calendar(join_key), join_key, "left_semi")
        return self.using(facts=facts)

    def looking_up(
        self, facts: DataFrame, dimension: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Run ``lookup_join`` on fact-derived rows, detecting hot keys in this star's facts."""
        return lookup_join(
            facts,
            dimension,
            join_key,
            how,
            spread_by=["fact_key"],
            counted_in=self.facts,
        )

    def source_names(self) -> DataFrame:
        """Return each ``source_key`` with its name aliased to ``source_system``."""
        return self.sources.selectExpr("source_key", "source_name AS source_system")

    def joined(self, *account_columns: str) -> DataFrame:
        """Inner join facts to all dimensions, adding date, source and the given account columns."""
        accounts = with_hash_join_hint(
            self.accounts.select("account_key", *account_columns)
        )
        start_columns = (
            F.col("date").alias("period_start"),
            "month_name",
            "year_month",
        )
        end_column = F.col("date").alias("period_end")
        facts_with_source = self.looking_up(
            self.facts, self.source_names(), "source_key"
        )
        return (
            self.looking_up(facts_with_source, accounts, "account_key")
            .join(self.calendar("period_start_key", *start_columns), "period_start_key")
            .join(self.calendar("period_end_key", end_column), "period_end_key")
        )

    def _accounts_with(self, columns: Sequence[str]) -> DataFrame:
        attributes = [name for name in columns if name not in self.facts.columns]
        return self.accounts.selectExpr("account_key", *attributes)

    def booked(self, *columns: str) -> DataFrame:
        """Return partial aggregates with ``account_key`` and the given fact and account columns.

        Each row summarizes ``fact_count`` facts that sum to ``amount`` and range from
        ``min_amount`` to ``max_amount``; callers do the final aggregation. If the accounts are
        small enough to broadcast, there is one row per fact and no shuffle. Otherwise facts are
        shuffled once: pre-aggregated per account when that reduces the row count or
        ``account_key`` is requested, or else unaggregated, with skewed account keys salted.
        """
        grain = [
            name for name in self.facts.columns if name in ("account_key", *columns)
        ]
        accounts = self._accounts_with(columns)
        if is_broadcastable(accounts):
            fact_measures = self.facts.selectExpr(*grain, *SINGLE_FACT_MEASURES)
            return fact_measures.join(F.broadcast(accounts), "account_key")
        if FINE_GRAIN_COLUMNS.intersection(grain) and "account_key" not in columns:
            fact_measures = self.facts.selectExpr(
                *grain, *SINGLE_FACT_MEASURES, "fact_key"
            )
            return salted_join(
                fact_measures,
                with_hash_join_hint(accounts),
                ["account_key"],
                spread_by=["fact_key"],
            )
        per_account = self.facts.groupBy(grain).agg(
            F.sum("amount").alias("amount"),
            F.count("*").alias("fact_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        return per_account.join(with_hash_join_hint(accounts), "account_key")

    def totals(self, *columns: str, also: Sequence[Column] = ()) -> DataFrame:
        """Group ``booked`` to get ``total_amount``, ``fact_count`` and the ``also`` aggregates."""
        amount, fact_count, *_ = _merge_partial_aggregates()
        grouped = self.booked(*columns).groupBy(*columns)
        return grouped.agg(amount, fact_count, *also).withColumnRenamed(
            "amount", "total_amount"
        )

    def summaries(self, *columns: str) -> DataFrame:
        """Return ``totals`` plus an exact distinct ``account_count`` and the min and max amounts.

        Rows pre-aggregated per account only need a row count. After a salted join, accounts are
        counted within their partitions, and only salted keys are tracked for deduplication. After
        a broadcast join, each task records its accounts in bitmaps of 64 consecutive keys per
        long, which shuffles far less data than the individual keys.
        """
        partials = self.booked(*columns)
        account_count_sql = "count(*)"
        if LANE in partials.columns:
            per_salt = partials.groupBy(*columns, "account_key", LANE).agg(
                *_merge_partial_aggregates()
            )
            salted_account = F.when(F.col(LANE) > 0, F.col("account_key")).alias(
                "split_account"
            )
            accounts_agg = F.count("*").alias("seen")
            partials = per_salt.groupBy(*columns, salted_account).agg(
                accounts_agg, *_merge_partial_aggregates()
            )
            account_count_sql = "sum(if(split_account IS NULL, seen, 1))"
        elif is_broadcastable(self._accounts_with(columns)):
            accounts_agg = F.expr(
                "bit_or(shiftleft(1L, int(account_key & 63))) AS seen"
            )
            bitmap_buckets = partials.groupBy(*columns, F.shiftright("account_key", 6))
            partials = bitmap_buckets.agg(accounts_agg, *_merge_partial_aggregates())
            account_count_sql = "sum(bit_count(seen))"
        account_count = F.expr(account_count_sql).alias("account_count")
        merged = partials.groupBy(*columns).agg(
            account_count, *_merge_partial_aggregates()
        )
        return merged.withColumnRenamed("amount", "total_amount")

    def totalled(self, grains: Sequence[Sequence[str]], scratch: Scratch) -> list[Star]:
        """Aggregate facts by several grouping sets in one scan and materialize the result.

        Returns one star per grain, each supporting ``booked`` and ``totals`` on its own columns.
        """
        columns = list(dict.fromkeys(name for grain in grains for name in grain))
        grouped = self.booked(*columns).groupingSets(grains, *columns)
        materialized = scratch.keep(
            grouped.agg(F.grouping_id().alias("grain"), *_merge_partial_aggregates())
        )
        grouping_masks = [
            "".join("01"[name not in grain] for name in columns) for grain in grains
        ]
        grain_dfs = [
            materialized.where(F.col("grain") == int(mask, 2))
            for mask in grouping_masks
        ]
        return [_PreAggregatedStar(self.open_table).using(facts=df) for df in grain_dfs]

    def account_totals(self) -> DataFrame:
        """Return ``total_amount`` and ``fact_count`` per account key, including orphaned keys."""
        return self.facts.groupBy("account_key").agg(
            money.total().alias("total_amount"), F.count("*").alias("fact_count")
        )


class _PreAggregatedStar(Star):
    """A star whose facts are materialized ``booked`` rows that already include account columns."""

    def of_type(self, *account_types: str | None) -> Star:
        if not any(account_types):
            return self
        return self.where(F.col("account_type").isin(*account_types))

    def booked(self, *columns: str) -> DataFrame:
        return self.facts
