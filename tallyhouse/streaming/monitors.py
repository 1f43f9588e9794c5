"""Streaming monitors for raw records and the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money
from tallyhouse.functions.periods import truncate_to_hour, seconds_between
from tallyhouse.operators import cleaning
from tallyhouse.operators.runs import COMPLETED, FAILED, STARTED
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.revisions import latest_revisions
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import (
    Delivery,
    Trigger,
    deduplicate_stream,
    write_changelog,
    start,
)

SOURCE_HOUR_KEY = ("source_system", "hour_start")
ENTRY_KEY = ("account_id", "period_start", "period_end", "source_record_id")
STALL_TIMEOUT_SECONDS = 3600
LATEST_EVENT = "latest_run_event_at"


def watch_reject_rates(
    raw_records: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Count deduplicated records and rejects per source and extraction hour."""
    validated = cleaning.validate_records(raw_records).select(
        "record_id",
        "error_type",
        cleaning.or_default("source_system").alias("source_system"),
        truncate_to_hour("extracted_at").alias("hour_start"),
    )
    hourly_counts = (
        deduplicate_stream(validated, "record_id")
        .groupBy(*SOURCE_HOUR_KEY)
        .agg(
            F.count("*").alias("record_count"),
            *[
                F.count_if(F.col("error_type") == kind).alias(kind)
                for kind in cleaning.ERROR_TYPES
            ],
        )
    )
    rate = money.percent(" + ".join(cleaning.ERROR_TYPES), "record_count")
    return write_changelog(
        "reject_rates",
        hourly_counts.withColumn("reject_percent", rate),
        warehouse,
        trigger,
    )


def reject_rates(warehouse: Warehouse) -> DataFrame:
    """Return the current result of ``watch_reject_rates``."""
    return latest_revisions(warehouse.table("reject_rates"), SOURCE_HOUR_KEY)


def watch_restatements(
    raw_records: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Report entries whose amount differs between versions, ordering versions by extraction time.

    The state holds each entry's first and latest version and its minimum and maximum amount, so its
    size per entry is constant regardless of the number of versions.
    """
    version = F.struct("extracted_at", "record_id", "amount")
    accepted = cleaning.accepted(cleaning.validate_records(raw_records))
    restated = (
        deduplicate_stream(
            accepted.select(*ENTRY_KEY, "extracted_at", "record_id", "amount"),
            "record_id",
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("version_count"),
            F.min(version).alias("first"),
            F.max(version).alias("latest"),
            (F.min("amount") < F.max("amount")).alias("is_restated"),
        )
        .where("is_restated")
        .select(
            F.col("latest.record_id").alias("latest_record_id"),
            *ENTRY_KEY,
            "version_count",
            F.col("first.amount").alias("first_amount"),
            F.col("latest.amount").alias("latest_amount"),
            (F.col("latest.amount") - F.col("first.amount"))
            .cast(money.TOTAL)
            .alias("net_change"),
            F.col("latest.extracted_at").alias("latest_at"),
        )
    )
    return write_changelog("restatements", restated, warehouse, trigger)


def restatements(warehouse: Warehouse) -> DataFrame:
    """Return the current result of ``watch_restatements``."""
    return latest_revisions(warehouse.table("restatements"), ENTRY_KEY)


def watch_stalled_runs(
    events: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Log alerts for runs that took over an hour or are still open over an hour after starting.

    The current time is the maximum event time seen. A run can time out without a new event of its
    own, so open runs from the last hour are kept in ``watched_runs`` and re-evaluated on every
    micro-batch. Each batch appends results only for runs that have new events or just timed out.
    """
    status = F.col("status")
    event = F.struct("event_at", "event_id", "source_system")
    first_start = F.min(F.when(status == STARTED, event))
    runs = events.groupBy("run_id").agg(
        first_start["source_system"].alias("source_system"),
        first_start["event_at"].alias("started_at"),
        F.min(F.when(status.isin(COMPLETED, FAILED), F.col("event_at"))).alias(
            "ended_at"
        ),
        F.max("event_at").alias("latest_at"),
    )
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    is_open = started_at.isNotNull() & ended_at.isNull()
    is_slow = seconds_between(started_at, ended_at) > STALL_TIMEOUT_SECONDS

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        with Scratch(warehouse.spark, "delivery") as scratch:
            changed = scratch.keep(batch.rows)
            previous_max = F.lit(snapshot.marks.get(LATEST_EVENT)).cast("timestamp_ntz")
            max_event_time = changed.agg(
                F.greatest(F.max("latest_at"), previous_max).cast("string")
            ).first()[0]
            candidates = changed.drop("latest_at").withColumn("is_changed", F.lit(True))
            if snapshot.has("watched_runs"):
                unchanged = snapshot.table("watched_runs").join(
                    changed, "run_id", "left_anti"
                )
                candidates = candidates.unionByName(
                    unchanged.withColumn("is_changed", F.lit(False))
                )

            elapsed = seconds_between(
                started_at, F.lit(max_event_time).cast("timestamp_ntz")
            )
            is_overdue = is_open & (elapsed > STALL_TIMEOUT_SECONDS)
            alert = F.when(is_slow, "slow").when(is_overdue, "unfinished")
            updates = candidates.where(F.col("is_changed") | is_overdue).withColumn(
                "alert", alert
            )
            batch.log(snapshot, "stalled_runs", updates.drop("is_changed"))
            snapshot.replace(
                "watched_runs",
                candidates.where(is_open & ~is_overdue).drop("is_changed"),
            )
        snapshot.marks[LATEST_EVENT] = max_event_time
        batch.commit(snapshot)

    return start("stalled_runs", runs, warehouse, process_batch, trigger)


def stalled_runs(warehouse: Warehouse) -> DataFrame:
    """Return the current result of ``watch_stalled_runs``."""
    return latest_revisions(warehouse.table("stalled_runs"), ["run_id"]).dropna(
        subset="alert"
    )
