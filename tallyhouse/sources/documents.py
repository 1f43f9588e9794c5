"""Read, parse and write exported JSON files, represented as one row per document."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import built_once, estimate_size_bytes
from tallyhouse.functions import nested
from tallyhouse.functions.oversized import DocumentShape
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import ANY_FILE_AGE, StoragePath

VALID = "valid"
BYTES_PER_TASK = 32 << 20
SMALL_FILE_BYTES = 256 << 10

JSON_FILES = {
    "format": "binaryFile",
    "pathGlobFilter": "*.json",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
}
FILE_COLUMNS = (
    "_metadata.file_name AS escaped_name",
    "convert_timezone('UTC', modificationTime) AS received_at",
    "string(content) AS body",
)

EnvelopeCheck = Callable[[nested.Reader, Column], Column]


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` file in a directory into the documents schema.

    A file with a numeric name, such as ``1042.json``, uses that number as its ``doc_id``, which
    sets its load order. Other files follow, ordered by file name (stored as ``sort_name``), and
    use a hash of the name as a stable ID.
    """
    scan = spark.read.load(str(folder), **JSON_FILES)
    files = scan.selectExpr(*FILE_COLUMNS)
    num_files = len(scan._jdf.inputFiles())
    size_bytes = estimate_size_bytes(scan)
    num_tasks = max(
        min(spark.sparkContext.defaultParallelism, num_files),
        size_bytes // BYTES_PER_TASK,
        1,
    )
    if files.coalesce(num_tasks).count() < num_files:
        files = _with_empty_files(files)
    if size_bytes < num_files * SMALL_FILE_BYTES:
        # Spark packs only a few dozen files per task, however small, and groups the largest ones.
        # The optimizer would remove a coalesce placed directly before the shuffle.
        return _to_documents(files.coalesce(2 * num_tasks)).repartition(
            num_tasks, "file_name"
        )
    return _to_documents(files)


def stream_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files arriving in a directory as documents. See also ``find_unscanned_files``."""
    scan = spark.readStream.load(str(folder), **JSON_FILES, **ANY_FILE_AGE)
    return _to_documents(scan.selectExpr(*FILE_COLUMNS))


def _to_documents(files: DataFrame) -> DataFrame:
    name = F.url_decode(F.replace("escaped_name", F.lit("+"), F.lit("%2B")))
    numeric_id = F.regexp_extract(name, r"\A(0|-?[1-9][0-9]*)\.json\z", 1).try_cast(
        "bigint"
    )
    return files.select(
        F.coalesce(numeric_id, F.xxhash64(name)).alias("doc_id"),
        name.alias("file_name"),
        "received_at",
        "body",
        F.when(numeric_id.isNull(), name).alias("sort_name"),
    )


def _with_empty_files(files: DataFrame) -> DataFrame:
    """Add zero-byte files, which Spark lists but never scans, so that validation rejects them."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    # Keep the scan's file listing in the JVM instead of transferring it to Python.
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_names = DataFrame(paths_ds.toDF(), spark).select(_escaped_name("value"))
    empty_files = file_names.join(files, "escaped_name", "left_anti")
    return files.unionByName(empty_files, allowMissingColumns=True)


def _escaped_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1).alias("escaped_name")


def find_unscanned_files(
    batch_df: DataFrame, source_log: StoragePath, batch_id: int
) -> DataFrame:
    """Find the empty JSON files that a streaming source logged for a micro-batch but did not scan.

    They are returned as documents with a null body. The result is empty if there is no source log.
    """
    for log in (source_log / str(batch_id), source_log / f"{batch_id}.compact"):
        if log.exists():
            entries = batch_df.sparkSession.read.json(
                log.path, "path string, batchId bigint"
            )
            files = entries.where(
                (F.col("batchId") == batch_id) & F.col("path").endswith(".json")
            )
            col_types = {"received_at": "timestamp_ntz", "body": "string"}
            null_cols = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in col_types.items()
            ]
            logged_files = _to_documents(
                files.select(_escaped_name("path"), *null_cols)
            )
            return logged_files.join(batch_df, "file_name", "left_anti")
    return batch_df.limit(0)


def write_export_folder(documents: DataFrame, folder_uri: str) -> None:
    """Write each document to an existing directory as ``DOC_ID.json``.

    The executors write each file atomically, so failed or retried tasks are safe.
    """
    target = folder_uri.replace("s3a://", "s3://", 1)

    def write_partition(rows: Iterator[Row]) -> None:
        if target.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            folder = os.path.normpath(target.removeprefix("file:"))
        else:
            filesystem, folder = fs.FileSystem.from_uri(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        for doc_id, body in rows:
            with filesystem.open_output_stream(temp_path) as file:
                file.write(f"{body or ''}\n".encode())
            filesystem.move(temp_path, f"{folder}/{doc_id}.json")

    documents.select("doc_id", "body").foreachPartition(write_partition)


@dataclass(frozen=True)
class DocumentParser:
    """Parses documents of one format and assigns each a validation ``status``.

    ``envelope_fault`` checks a document that has a ``data`` entry and returns an error code or null.
    """

    shape: DocumentShape
    envelope_fault: EnvelopeCheck

    def parse(self, documents: DataFrame) -> DataFrame:
        """Add the parsed ``document``, its ``status`` and, if it is invalid, its ``invalid_body``.

        A quick pre-scan checks for documents that exceed Spark's size limits. Only those fall back
        to parsing in Python. Already parsed documents are returned unchanged.
        """
        return self.extract(documents, lambda parsed: parsed)

    def extract(
        self, documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply the lazy ``transform`` to the result of ``parse``.

        Planning a tree traversal is slow, so the plan for the common case (no oversized documents)
        is built concurrently with the pre-scan.
        """
        if "document" in documents.columns:
            return transform(documents)
        parsed = self._first_try(documents)
        oversized_count, fast_path_result = run_concurrently(
            documents.sparkSession,
            lambda: nested.count_oversized(documents, self.shape),
            lambda: transform(parsed),
        )
        return (
            transform(self._recovered(parsed)) if oversized_count else fast_path_result
        )

    @contextmanager
    def cached(self, documents: DataFrame) -> Iterator[DataFrame]:
        """Yield the ``parse`` result without ``body``, cached so each document is read only once."""
        parsed = self._first_try(documents).drop("body").persist()
        try:
            yield (
                self._recovered(parsed)
                if parsed.where("is_oversized").count()
                else parsed
            )
        finally:
            parsed.unpersist()

    def _first_try(self, documents: DataFrame) -> DataFrame:
        # Spark rejects objects with duplicate keys by default; this keeps the last value instead.
        documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        if "sort_name" not in documents.columns:
            documents = documents.withColumn("sort_name", F.lit(None).cast("string"))
        return self._judged(nested.parse(documents, self.shape), "body")

    def _recovered(self, parsed: DataFrame) -> DataFrame:
        reparsed = nested.parse_oversized(
            parsed.where("is_oversized"), "invalid_body", self.shape
        )
        regular = parsed.where("NOT is_oversized")
        return regular.unionByName(
            self._judged(reparsed, "invalid_body"), allowMissingColumns=True
        )

    def _judged(self, parsed: DataFrame, body_col: str) -> DataFrame:
        validated = parsed.withColumn(
            "status", _validation_status(self.envelope_fault, nested.Reader.of(parsed))
        )
        return validated.withColumn(
            "invalid_body", F.when(F.col("status") != VALID, F.col(body_col))
        )


@built_once
def _validation_status(envelope_fault: EnvelopeCheck, reader: nested.Reader) -> Column:
    document = F.col("document")
    return (
        F.when(~nested.is_complete(document), "invalid_json")
        .when(~nested.has_value(document, "data"), "missing_data")
        .otherwise(F.coalesce(envelope_fault(reader, document), F.lit(VALID)))
    )
