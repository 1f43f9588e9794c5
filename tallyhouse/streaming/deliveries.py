"""Apply each micro-batch (``Delivery``) of a stream to a warehouse exactly once."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.session import using_defaults
from tallyhouse.sources.files import ANY_FILE_AGE, StoragePath
from tallyhouse.sources.warehouse import Snapshot, Warehouse, WarehouseError

# Keyword arguments for ``DataStreamWriter.trigger``. Defaults to ``availableNow``.
Trigger = Mapping[str, Any] | None

# Without watermarks state is never evicted, so by default it is kept on disk and off the heap.
# Changelog checkpointing stays off: with it, Spark 4.1 can fail to reload a killed task's store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Sentinel that replaces a stream's last batch ID once its output has been truncated.
HALTED = "halted"


class Delivery(NamedTuple):
    """A micro-batch: its rows, batch ID, key in ``Snapshot.marks`` and stream checkpoint path."""

    rows: DataFrame
    number: int
    mark: str
    checkpoint: StoragePath

    def acknowledge(self, snapshot: Snapshot) -> None:
        """Mark this micro-batch as applied, effective when ``snapshot`` is committed."""
        snapshot.marks[self.mark] = self.number

    def commit(self, snapshot: Snapshot) -> None:
        self.acknowledge(snapshot)
        snapshot.commit()

    def log(self, snapshot: Snapshot, table: str, df: DataFrame) -> None:
        """Append new row versions to a changelog table, to be read with ``latest_revisions``."""
        snapshot.append(table, df.withColumn("revision", F.lit(self.number)))


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: schemas.Schema,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, with a soft limit of ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schemas.to_ddl(schema)).options(**ANY_FILE_AGE)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task that holds the key's state.
    To avoid skew when a producer keeps resending one row, each Arrow batch is deduplicated locally
    before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Delivery], None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a stream that passes new and updated rows to ``process_batch``, which must commit them.

    After a restart, Spark replays the last micro-batch. The batch ID stored in the warehouse shows
    whether it was already committed. The checkpoint is stored in the warehouse too, so the two
    can't be mismatched.
    """
    snapshot = warehouse.snapshot()
    checkpoint = (
        warehouse.root / "_streams" / snapshot.marks.get(f"checkpoint_{name}", name)
    )
    if _last_applied_delivery(snapshot, name) >= 0 and not checkpoint.exists():
        raise WarehouseError(
            f"{checkpoint.path} is gone, so it is unknown what has been applied"
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > _last_applied_delivery(warehouse.snapshot(), name):
            process_batch(Delivery(batch_df, batch_id, f"stream_{name}", checkpoint))
        else:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    with using_defaults(df.sparkSession, STATE_SETTINGS):
        return (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(handle_batch)
            .start()
        )


def _last_applied_delivery(snapshot: Snapshot, name: str) -> int:
    batch_id = snapshot.marks.get(f"stream_{name}", -1)
    if batch_id == HALTED:
        raise WarehouseError(
            f"a refresh has emptied the output of {name}; it has to start afresh"
        )
    return batch_id


def mark_halted(snapshot: Snapshot, name: str) -> None:
    """Prevent a stream whose output is being truncated from resuming from its checkpoint."""
    if f"stream_{name}" in snapshot.marks:
        snapshot.marks[f"stream_{name}"] = HALTED


def reset_stream(warehouse: Warehouse, name: str) -> None:
    """Give a halted stream a new checkpoint so that its next run reprocesses all of its input.

    Remove files loaded by the refresh from the input before that run, or they are counted twice.
    """
    snapshot = warehouse.snapshot()
    if snapshot.marks.pop(f"stream_{name}", None) != HALTED:
        raise WarehouseError(
            f"{name} isn't halted, and would apply its feed a second time"
        )
    snapshot.marks[f"checkpoint_{name}"] = f"{name}-{uuid.uuid4().hex}"
    snapshot.commit()


def write_changelog(
    name: str, df: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Append every new version of a result row to the table ``name``, with its ``revision``.

    The cost of a micro-batch scales with the rows it changes, not with the size of the result.
    """

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        batch.log(snapshot, name, batch.rows)
        batch.commit(snapshot)

    return start(name, df, warehouse, process_batch, trigger)
