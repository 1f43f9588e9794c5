"""DataFrame sizing, partitioning and column helpers shared by sources and operators."""

from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A file scan of this size may run as a single task.
MIN_SPLIT_BYTES = 4 << 20
# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 16 << 10

T = TypeVar("T")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether one task may hold all rows, by the session's ``autoBroadcastJoinThreshold``.

    Ask this of stored tables and their projections, filters and aggregates; the estimate doesn't
    see through ``explode``. Data of unknown size is never small.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive transformations.

    A larger scan already has enough tasks and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    if not MIN_TASK_BYTES < size < cores * MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(min(cores, size // MIN_TASK_BYTES + 1))


def gathered(totals: DataFrame) -> DataFrame:
    """Repartition aggregated totals to one partition. Use only with a few rows per calendar period.

    The upstream aggregation stays parallel. Downstream windows and sorts need no further shuffle,
    and a sort doesn't recompute the aggregation to sample its range boundaries.
    """
    return totals.repartition(1)


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds column expressions, per SparkContext.

    Every column operation is a JVM call, and a large expression takes thousands. Streams and
    dashboards would otherwise incur that overhead on every delivery and request.
    """

    @cache
    def build_cached(_: SparkContext, *args: Hashable) -> T:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a plain projection into every downstream filter on it, which would parse
    the same text several times. It does not do this for generator output.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, fill_missing), dfs)
