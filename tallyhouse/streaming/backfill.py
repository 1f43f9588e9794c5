"""Replay stored tables through a streaming job to backfill its output or to test it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import run_concurrently, using_defaults
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.scratch import Scratch
from tallyhouse.streaming.deliveries import read_feed


def backfill(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``tables`` through a job in several micro-batches, in arbitrary order.

    ``start_job`` takes one stream per table and must stop after processing the available data. It
    is restarted from its checkpoint for each micro-batch, as it would be by a scheduler.
    """
    spark = tables[0].sparkSession
    # Use one state store per core instead of Spark's default 200, and unload them between runs.
    state_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    with Scratch(spark, "backfill") as scratch, using_defaults(spark, state_settings):
        queues = [
            _DeliveryQueue(table, scratch / str(index))
            for index, table in enumerate(tables)
        ]
        run_concurrently(spark, *[partial(queue.fill, num_batches) for queue in queues])
        while sum(queue.deliver_next() for queue in queues):
            start_job(*[queue.feed() for queue in queues]).awaitTermination()


class _DeliveryQueue:
    """A table's micro-batches, staged until they are moved into the stream's input directory."""

    def __init__(self, table: DataFrame, folder: StoragePath):
        self.table = table
        self.waiting = folder / "waiting"
        self.inbox = folder / "inbox"

    def fill(self, num_batches: int) -> None:
        bucket = F.pmod(F.xxhash64(*self.table.columns), F.lit(num_batches))
        self.table.withColumn("delivery", bucket).write.parquet(
            self.waiting.path, partitionBy="delivery"
        )
        if not self.waiting.folder_names():
            self.table.write.parquet(f"{self.waiting.path}/empty")
        self.inbox.make_folder()

    def deliver_next(self) -> bool:
        """Move the next staged batch into the input directory. Return False if none is left."""
        pending = self.waiting.folder_names()
        if pending:
            (self.waiting / pending[0]).move_to(
                self.inbox / pending[0].replace("=", "-")
            )
        return bool(pending)

    def feed(self) -> DataFrame:
        return read_feed(
            self.table.sparkSession, self.inbox.path, dict(self.table.dtypes)
        )
