"""Quarantining invalid records for review and replaying them after simple format repairs."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.periods import timestamp_ntz_literal, utc_now
from tallyhouse.jobs.loading import CUSTOM_SOURCE, prepare_records
from tallyhouse.operators import cleaning
from tallyhouse.session import run_concurrently
from tallyhouse.sources.rejects import write_rejects
from tallyhouse.sources.scratch import materialize

RECOVERED = "recovered"


class ReplayResult(NamedTuple):
    """Per-record replay outcomes and the output paths for recovered and rejected records."""

    outcomes: DataFrame
    recovered_path: str
    rejects_path: str | None


def quarantine(
    raw_records: DataFrame, folder: str, source: str = CUSTOM_SOURCE
) -> str | None:
    """Write invalid records to ``folder`` as CSV and return the output path, if any."""
    rejects = cleaning.get_rejected_records(
        cleaning.validate_records(prepare_records(raw_records))
    )
    return write_rejects(rejects, folder, source)


def replay(rejects: DataFrame, folder: str, source: str = "replay") -> ReplayResult:
    """Deduplicate, repair and revalidate rejected records.

    Recovered records are written in the raw schema, ready for ``load_records``. Records that still
    fail are written as new rejects with an updated rejection reason.
    """
    run_id, now = str(uuid.uuid4()), utc_now()
    # Rejects from export files have no record id, so identical rows aren't treated as duplicates.
    has_record_id = F.isnotnull("record_id")
    deduplicated = (
        rejects.where(has_record_id)
        .distinct()
        .unionByName(rejects.where(~has_record_id))
    )
    retry_records = deduplicated.withColumnRenamed("error_type", "first_error").drop(
        "error_message"
    )
    revalidated = materialize(
        cleaning.validate_records(cleaning.repair_formats(retry_records)), "replay"
    )

    is_valid = F.isnull("error_type")
    batch_columns = {
        "batch_id": F.col("delivery_id"),
        "extracted_at": timestamp_ntz_literal(now),
    }
    recovered = (
        revalidated.where(is_valid)
        .withColumns(batch_columns)
        .select(*schemas.RAW_RECORDS)
    )
    recovered_path = f"{folder}/recovered_{now:%Y%m%d_%H%M%S}_{run_id[:8]}"
    rejects_path, _ = run_concurrently(
        rejects.sparkSession,
        partial(
            write_rejects,
            cleaning.get_rejected_records(revalidated),
            folder,
            source,
            run_id,
        ),
        partial(recovered.write.parquet, recovered_path),
    )

    outcomes = revalidated.select(
        "record_id",
        "first_error",
        F.coalesce("error_type", F.lit(RECOVERED)).alias("outcome"),
        F.when(is_valid, F.col("account_id")).alias("account_id"),
        F.when(is_valid, F.col("start_day")).alias("period_start"),
        F.when(is_valid, F.col("end_day")).alias("period_end"),
        F.when(is_valid, F.col("clean_amount")).alias("amount"),
    )
    return ReplayResult(outcomes, recovered_path, rejects_path)
