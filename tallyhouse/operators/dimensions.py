"""Inserts and updates for the calendar, source and account dimensions, from accepted records."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import periods
from tallyhouse.functions.text import title_case
from tallyhouse.operators.categories import CategoryRules, categorize

# The date range that the calendar always covers, even for dates without facts.
BASE_CALENDAR_RANGE = (date(2020, 1, 1), date(2026, 12, 31))

# Account attributes that a later batch may overwrite (SCD Type 1).
ACCOUNT_ATTRIBUTES = (
    "account_name",
    "account_type",
    "account_category",
    "parent_account_name",
)

ACCOUNT_KEY_BUCKETS = 8192
SOURCE_KEY_BUCKETS = 16


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate one ``date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    start = F.lit(start_date.isoformat()).cast("date")
    return offsets.select(F.date_add(start, F.col("id").cast("int")).alias("date"))


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build a calendar dimension row for each ``date``."""
    return (
        dates.withColumns(periods.period_columns("date"))
        .withColumns(
            {
                "date_key": periods.date_key("date"),
                "month_name": F.date_format(
                    F.make_date(F.lit(2000), "month", F.lit(15)), "MMMM"
                ),
                "year_month": periods.month_label(),
            }
        )
        .selectExpr(*schemas.DATES)
    )


def find_missing_dates(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return calendar rows for base-range dates and period bounds missing from ``existing``."""
    bounds = records.select(
        F.explode(F.array("period_start", "period_end")).alias("date")
    )
    dates = bounds.union(
        generate_date_range(existing.sparkSession, *BASE_CALENDAR_RANGE)
    ).distinct()
    return build_calendar_rows(dates.join(existing, "date", "left_anti"))


def assign_surrogate_keys(
    df: DataFrame,
    existing: DataFrame,
    id_col: str,
    key_col: str,
    lanes: int,
    last_key: int = 0,
) -> DataFrame:
    """Look up or generate a surrogate key per unique ``id_col``, flagging new ones with ``is_new``.

    New keys exceed ``last_key`` and all existing keys. A global row number would send all rows
    through one task, so rows are hashed into ``lanes`` buckets, and bucket i takes every
    ``lanes``-th key starting at offset i. A recomputed task therefore assigns the same keys. If
    ``existing`` has duplicate ids, the lowest key is used so that the join doesn't duplicate rows.
    """
    existing_keys = existing.groupBy(id_col).agg(F.min(key_col).alias(key_col))
    max_key = existing.agg(F.greatest(F.max(key_col), F.lit(last_key))).scalar()
    bucket = F.pmod(F.xxhash64(id_col), F.lit(lanes))
    row_index = (
        F.row_number().over(Window.partitionBy("is_new", bucket).orderBy(id_col)) - 1
    )
    return (
        df.join(existing_keys, id_col, "left")
        .withColumn("is_new", F.isnull(key_col))
        .withColumn("_step", row_index.cast("bigint") * lanes + bucket + 1)
        .withColumn(key_col, F.coalesce(key_col, max_key + F.col("_step")))
        .drop("_step")
    )


def build_new_source_rows(
    existing: DataFrame, records: DataFrame, loaded_at: datetime, last_key: int = 0
) -> DataFrame:
    """Build rows for source systems missing from ``existing``. Names must match exactly."""
    names = records.selectExpr("source_system AS source_name").distinct()
    now = periods.timestamp_ntz_literal(loaded_at)
    description = F.concat(title_case("source_name"), F.lit(" Data Source"))
    return (
        assign_surrogate_keys(
            names, existing, "source_name", "source_key", SOURCE_KEY_BUCKETS, last_key
        )
        .where("is_new")
        .withColumns(
            {"source_description": description, "created_at": now, "updated_at": now}
        )
        .selectExpr(*schemas.SOURCES)
    )


def latest_batch_order(
    batch_id: str = "batch_id", record_id: str = "record_id"
) -> Column:
    """Return a sort key that orders by batch id descending, then by record id ascending."""
    return F.struct(
        F.bitwise_not(batch_id).alias("batch"), F.col(record_id).alias("record")
    )


def extract_distinct_accounts(
    records: DataFrame,
    rules: CategoryRules,
    described_by: Column,
    introduced_by: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Deduplicate accepted records into one categorised row per account.

    Attributes and ``keep`` columns come from the first record ordered by ``described_by``; source
    identifiers come from the first ordered by ``introduced_by``. Records are partially aggregated
    before the shuffle, and the rules then run once per account.
    """
    parent = F.col("parent_account").alias("parent_account_name")
    attributes = F.struct("account_name", "account_type", parent, *keep)
    origin = F.struct("source_system", "source_account_id")
    deduplicated = records.groupBy("account_id").agg(
        F.min_by(attributes, described_by).alias("description"),
        F.min_by(
            origin, described_by if introduced_by is None else introduced_by
        ).alias("origin"),
    )
    accounts = deduplicated.select("account_id", "description.*", "origin.*")
    return categorize(accounts, rules).drop("matched_on", "rule_id")


def with_account_keys(
    accounts: DataFrame, existing: DataFrame, last_key: int = 0
) -> DataFrame:
    """Add ``account_key`` and ``is_new`` to the output of ``extract_distinct_accounts``."""
    return assign_surrogate_keys(
        accounts, existing, "account_id", "account_key", ACCOUNT_KEY_BUCKETS, last_key
    )


def build_new_account_rows(incoming: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build dimension rows for the keyed accounts flagged ``is_new``."""
    now = periods.timestamp_ntz_literal(loaded_at)
    initial_values = {"is_parent": F.lit(False), "created_at": now, "updated_at": now}
    return incoming.where("is_new").drop("is_new").withColumns(initial_values)


def merge_accounts(
    existing: DataFrame,
    incoming: DataFrame,
    loaded_at: datetime,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Upsert keyed accounts into the dimension. Materialise ``incoming`` first; it is read twice.

    Matched accounts take the incoming attributes and ``extra_cols``, including a null parent. They
    keep their surrogate key, creation time and source identifiers.
    """
    update_cols = (*ACCOUNT_ATTRIBUTES, *extra_cols)
    update = F.struct(
        *update_cols,
        F.lit(False).alias("is_parent"),
        periods.timestamp_ntz_literal(loaded_at).alias("updated_at"),
    )
    is_unmatched = F.isnull("_update")
    values = {
        name: F.when(is_unmatched, F.col(name)).otherwise(F.col("_update")[name])
        for name in (*update_cols, "is_parent", "updated_at")
    }
    updates = incoming.select("account_id", update.alias("_update"))
    merged = (
        existing.join(updates, "account_id", "left").withColumns(values).drop("_update")
    )
    return merged.unionByName(
        build_new_account_rows(incoming, loaded_at), allowMissingColumns=True
    )
