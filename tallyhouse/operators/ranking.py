"""Ranking and top-k operators that never sort a group of unknown size in a single task.

``sort_cols`` are always sorted ascending; ``amount_desc_order`` builds the most common ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

# Up to this limit, Spark keeps only each group's top rows in every task before the shuffle.
TOP_ROWS_PER_TASK = 1000
# A full ranking uses at most 2 ** 15 range buckets, which also bounds the broadcast size.
MAX_RANGE_BITS = 15


def amount_desc_order(amount: Column | str, *tie_breakers: str) -> list[Column]:
    """Build sort columns for amount descending, then tie-breakers ascending with nulls last."""
    sort_cols = [F.negative(amount)]
    for name in tie_breakers:
        sort_cols += [F.col(name).isNull(), F.col(name)]
    return sort_cols


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column],
    rank_col: str,
    groups_are_small: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``.

    Callers that have checked the group sizes can set ``groups_are_small`` to use a plain window.
    Otherwise rows are range partitioned into buckets of roughly equal size. Each bucket is ranked
    independently, then offset by the number of the group's rows in earlier buckets.
    """
    if groups_are_small:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))

    bucketed = _with_range_bucket(df, [*map(F.col, group_cols), *sort_cols])
    keys = [*group_cols, "_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    group_key = F.struct(*keys)
    # Only a bucket's first group can start in an earlier bucket, so one offset per bucket is enough.
    offsets = (
        bucketed.groupBy(keys)
        .count()
        .withColumn("_shift", running_count - F.col("count"))
        .groupBy("_range")
        .agg(
            F.max("_shift").alias("_shift"),
            F.max_by(group_key, "_shift").alias("_shifted"),
        )
    )
    offset = F.when(group_key == F.col("_shifted"), F.col("_shift")).otherwise(0)
    return (
        bucketed.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(keys).orderBy(*sort_cols))
        )
        .join(F.broadcast(offsets), "_range", "left")
        .select(*df.columns, (F.col(rank_col) + offset).alias(rank_col))
    )


def _with_range_bucket(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Add a ``_range`` bucket id that is non-decreasing in ``sort_cols`` order.

    Boundaries are full sort keys, so even rows with equal amounts can be split across buckets.
    They are sampled by hash, which is uniform and, unlike ``repartitionByRange`` sampling,
    deterministic when part of the plan is recomputed.
    """
    num_bits = min(
        (4 * get_shuffle_partitions(df.sparkSession)).bit_length(), MAX_RANGE_BITS
    )
    sort_key = F.struct(
        *[column.alias(f"by_{index}") for index, column in enumerate(sort_cols)]
    )
    keyed = df.withColumn("_key", sort_key)
    key_hash = F.xxhash64("_key")
    sample = keyed.groupBy(F.pmod(key_hash, 2**num_bits - 1)).agg(
        F.min(F.struct(key_hash, "_key")).alias("pick")
    )
    bounds = sample.agg(F.sort_array(F.collect_list("pick._key"))).scalar()

    bucketed = keyed.select("*", bounds.alias("_bounds"), F.lit(0).alias("_range"))
    for bit in reversed(range(num_bits)):
        in_upper_half = F.get("_bounds", F.col("_range") + (2**bit - 1)) <= F.col(
            "_key"
        )
        step = F.when(in_upper_half, 2**bit).otherwise(0)
        bucketed = bucketed.withColumn("_range", F.col("_range") + step)
    return bucketed.drop("_key", "_bounds")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``."""
    if limit <= TOP_ROWS_PER_TASK:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        ranked = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked = rank_rows(df, group_cols, sort_cols, rank_col)
    return ranked.where(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n(
    df: DataFrame,
    sort_cols: Sequence[Column],
    limit: int | None,
    rows_are_few: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows overall (all rows if None), sorted by their rank, ``position``."""
    if limit is not None and limit <= TOP_ROWS_PER_TASK:
        df = df.orderBy(*sort_cols).limit(limit)
        rows_are_few = True
    ranked = rank_rows(df, [], sort_cols, "position", groups_are_small=rows_are_few)
    if limit is not None:
        ranked = ranked.where(F.col("position") <= limit)
    return ranked.orderBy("position").select(F.col("position").cast("int"), *df.columns)
