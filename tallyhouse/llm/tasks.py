"""Helpers for running vectorized code on size-bounded Arrow batches in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm import documents
from tallyhouse.session import using_defaults
from tallyhouse.sources.scratch import Scratch

# Vectorized code needs roughly 30x the size of its input text in memory.
BATCH_BYTES = 2 << 20
BATCH_ROWS = 4096

STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold a batch in memory while it is split into smaller ones.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES),
}

Columns = dict[str, object]
Batches = Iterator[pa.RecordBatch]

_SUPPLIED: WeakSet[SparkContext] = WeakSet()


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a shared scratch directory for an operator's intermediate tables, deleted on exit."""
    with using_defaults(spark, STEP_SETTINGS), Scratch(spark, purpose) as scratch:
        yield scratch


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that tasks can import it even if it isn't installed."""
    sc = spark.sparkContext
    if sc in _SUPPLIED:
        return
    package_dir = Path(tallyhouse.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = Scratch(spark, "library") / f"tallyhouse-{uuid.uuid4().hex}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _SUPPLIED.add(sc)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to array or list."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but group by the ``key`` column and call ``func`` once per group."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return rows.groupBy(key).applyInArrow(process_group, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch of ``rows``, which must have a ``text`` column."""
    return map_partitions(
        rows, lambda batches: map(func, split_batches(batches)), schema
    )


def annotate(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: str
) -> DataFrame:
    """Add the columns that ``func`` computes from Arrow arrays of ``text`` and ``extra_cols``.

    All other columns stay in the JVM.
    """
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_annotations(*inputs: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch(list(inputs), ["text", *extra_cols])])
        results = [
            pa.RecordBatch.from_pydict(func(*batch.columns), arrow_schema)
            for batch in batches
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    passthrough_cols = documents.columns_except(docs, *spark_schema.names)
    return docs.select(
        *passthrough_cols,
        F.inline(F.array(compute_annotations(documents.text(), *extra_cols))),
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices that hold about ``BATCH_BYTES`` of text or one oversized text."""
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).to_numpy()
        cumulative_bytes = np.cumsum(
            np.maximum(text_bytes, BATCH_BYTES // BATCH_ROWS), dtype=np.int64
        )
        for start, stop in runs(cumulative_bytes // BATCH_BYTES):
            yield batch.slice(start, stop - start)


def batch_by_group(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``BATCH_BYTES`` without splitting groups."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        rows_per_chunk = max(
            1, batch.num_rows * BATCH_BYTES // max(1, 4 * batch.nbytes)
        )
        for offset in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(offset, rows_per_chunk)
            keys = chunk[key].to_numpy()
            if buffered_bytes >= BATCH_BYTES and keys[-1] != last_key:
                split_index = int(np.argmax(keys != last_key))
                yield pa.Table.from_batches([*buffer, chunk.slice(0, split_index)])
                buffer = []
                buffered_bytes = 0
                chunk = chunk.slice(split_index)
            buffer.append(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive equal values."""
    starts = np.flatnonzero(mark_group_starts(values)).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def mark_group_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into flat arrays of (range indices, values)."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each (left, right) index pair in place, keeping the minimum label."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        unique_labels, codes = np.unique(labels, return_inverse=True)
        parents = np.arange(len(unique_labels))
        endpoints = (codes[left], codes[right])
        np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels[:] = unique_labels[parents[codes]]
