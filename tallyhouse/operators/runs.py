"""Load run states and health metrics, derived from the status event log.

All results aggregate over a run's events, so they tolerate duplicate and out-of-order events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import is_broadcastable
from tallyhouse.functions import money
from tallyhouse.functions.periods import month_label, seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.sources.scratch import materialize

STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"

EVENT_DETAILS = (
    "source_system",
    "status",
    "records_processed",
    "records_failed",
    "error_message",
)


def _aggregate_runs(events: DataFrame) -> DataFrame:
    latest_event = F.max_by(
        F.struct(*EVENT_DETAILS, "event_at"), F.struct("event_at", "event_id")
    )
    started_at = F.min(F.when(F.col("status") == STARTED, F.col("event_at")))
    has_ended = F.col("status").isin(COMPLETED, FAILED)
    return (
        events.groupBy("run_id")
        .agg(
            latest_event.alias("current"),
            started_at.alias("started_at"),
            F.min("event_at").alias("first_at"),
        )
        .select("run_id", "current.*", "started_at", "first_at")
        .withColumn("completed_at", F.when(has_ended, F.col("event_at")))
        .withColumn(
            "duration_seconds",
            seconds_between(F.col("started_at"), F.col("completed_at")),
        )
    )


def get_latest_run_states(events: DataFrame) -> DataFrame:
    """Return the latest state of each run. A failure logged after completion takes precedence."""
    duration = F.col("duration_seconds").cast("double")
    return _aggregate_runs(events).select(
        "run_id", *EVENT_DETAILS, "started_at", "completed_at", duration
    )


def load_health(events: DataFrame) -> DataFrame:
    """Compute outcome counts, reject rate and exact median duration per source and month.

    A run belongs to the month of its first event. Spark's ``median`` collects each group in a
    single task, so this ranks durations across tasks and averages the middle one or two instead.
    """
    group_cols = ["source_system", "year_month"]
    status = F.col("status")
    seconds = F.col("seconds")
    runs = _aggregate_runs(events).select(
        "run_id",
        "source_system",
        month_label(F.year("first_at"), F.month("first_at")).alias("year_month"),
        "status",
        "records_processed",
        "records_failed",
        F.when(status == COMPLETED, F.col("duration_seconds")).alias("seconds"),
    )
    runs = materialize(runs, "runs")
    monthly_stats = runs.groupBy(group_cols).agg(
        F.count("*").alias("run_count"),
        F.count_if(status == COMPLETED).alias("completed_runs"),
        F.count_if(status == FAILED).alias("failed_runs"),
        F.count_if(~status.isin(COMPLETED, FAILED)).alias("unfinished_runs"),
        F.sum("records_processed").alias("records_processed"),
        F.sum("records_failed").alias("records_failed"),
    )

    durations = runs.where(seconds.isNotNull()).select(*group_cols, "seconds", "run_id")
    ranked = rank_rows(
        durations,
        group_cols,
        [seconds, F.col("run_id")],
        "rank",
        is_broadcastable(durations),
    )
    medians = (
        lookup_join(
            ranked, durations.groupBy(group_cols).count(), group_cols, frequency="count"
        )
        .where(F.abs(F.col("rank") * 2 - F.col("count") - 1) <= 1)
        .groupBy(group_cols)
        .agg(F.avg(seconds).cast("double").alias("median_seconds"))
    )
    failed_sql = f"CAST(records_failed AS {money.TOTAL})"
    reject_percent = money.percent(failed_sql, f"{failed_sql} + records_processed")
    return monthly_stats.withColumn("reject_percent", reject_percent).join(
        medians, group_cols, "left"
    )
