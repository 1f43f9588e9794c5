"""Read and write rejected records as CSV for manual review and later retry."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.periods import utc_now
from tallyhouse.sources.dataset import literal_table

# RFC 4180 quoting. Surrounding whitespace and embedded line breaks are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_rejects(
    rejects: DataFrame, folder: str, source: str, run_id: str | None = None
) -> str | None:
    """Write rejected records to ``failed_SOURCE_TIME_RUN`` in ``folder`` and return the path.

    Writes nothing and returns None if there are no rejects.
    """
    if rejects.isEmpty():
        return None
    safe_source = re.sub(r"[^\w.-]", "_", source)
    short_run_id = (run_id or uuid.uuid4().hex)[:8]
    path = f"{folder}/failed_{safe_source}_{utc_now():%Y%m%d_%H%M%S}_{short_run_id}"
    rejects.select(*schemas.REJECTS).hint("rebalance").write.options(**CSV_OPTIONS).csv(
        path
    )
    return path


def read_rejects(spark: SparkSession, *paths: str | None) -> DataFrame:
    """Read the records written by ``write_rejects``, preserving their values exactly."""
    input_paths = [path for path in paths if path]
    if not input_paths:
        return literal_table(spark, schemas.REJECTS)
    # Null is written as an empty field and '' as a quoted one. The reader only distinguishes them
    # if nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schemas.to_ddl(schemas.REJECTS)).csv(input_paths)
