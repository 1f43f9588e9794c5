"""Data quality checks for incoming records and stored facts, as Parquet enforces no constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import with_columns_once
from tallyhouse.functions import money
from tallyhouse.functions.periods import month_index, month_index_label
from tallyhouse.functions.text import strip
from tallyhouse.operators import cleaning
from tallyhouse.operators.star import Star

ACCOUNT_TYPES = ("revenue", "cogs", "expense", "other")

REQUIRED_FIELDS = (
    "account_name",
    "account_type",
    "source_system",
    "period_start",
    "period_end",
    "amount",
    "currency",
)

FOREIGN_KEYS = ("account_key", "source_key", "period_start_key", "period_end_key")


def find_constraint_violations(records: DataFrame) -> DataFrame:
    """Return the not-null, length, range and uniqueness violations in the raw records.

    Each record's violations are packed into a bitmask, so the duplicate id check shuffles only two
    integers per record and no string columns.
    """
    amount = F.col("trimmed_amount")
    checks = {(name, "not_null"): F.isnull(name) for name in REQUIRED_FIELDS}
    checks |= {
        (name, "length"): F.length(name) > n for name, n in schemas.MAX_LENGTHS.items()
    }
    checks["amount", "range"] = money.parse_amount(amount).isNull() & money.is_number(
        amount
    )
    bits = {check: 1 << index for index, check in enumerate(checks)}
    violation_mask = sum(
        F.when(checks[check], bit).otherwise(0) for check, bit in bits.items()
    )

    is_duplicate = F.col("row_count") > 1
    failed = {
        check: F.col("breaches").bitwiseAND(bit) > 0 for check, bit in bits.items()
    }
    failed["record_id", "unique"] = is_duplicate
    violations = F.array_compact(
        F.array(*[F.when(failed[check], F.lit([*check])) for check in failed])
    )
    return (
        with_columns_once(records, trimmed_amount=strip("amount"))
        .groupBy("record_id")
        .agg(
            F.bit_or(violation_mask).alias("breaches"), F.count("*").alias("row_count")
        )
        .where((F.col("breaches") > 0) | is_duplicate)
        .withColumn("check", F.explode(violations))
        .selectExpr(
            "record_id", "check[0] AS column_name", "check[1] AS rule", "row_count"
        )
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact and foreign key that has no match in its dimension table."""

    def match_flag(key: str) -> Column:
        return F.lit(True).alias(f"has_{key}")

    facts = star.facts.select("fact_key", "amount", *FOREIGN_KEYS)
    for key, dimension in (
        ("source_key", star.sources),
        ("account_key", star.accounts),
    ):
        facts = star.looking_up(
            facts, dimension.select(key, match_flag(key)), key, "left"
        )
    for key in ("period_start_key", "period_end_key"):
        facts = facts.join(star.calendar(key, match_flag(key)), key, "left")

    missing_keys = [
        F.when(F.isnull(f"has_{key}"), F.col(key)).alias(key) for key in FOREIGN_KEYS
    ]
    return (
        facts.select("fact_key", "amount", *missing_keys)
        .dropna(how="all", subset=list(FOREIGN_KEYS))
        .unpivot(
            ["fact_key", "amount"], list(FOREIGN_KEYS), "column_name", "missing_key"
        )
        .where(F.isnotnull("missing_key"))
        .select("fact_key", "column_name", "missing_key", "amount")
    )


def build_scorecard(records: DataFrame) -> DataFrame:
    """Count duplicate, missing, malformed and defaulted values per source."""
    checks = {
        "blank_names": F.col("clean_name") == "",
        "odd_types": ~F.col("account_type").isin(*ACCOUNT_TYPES),
        "bad_dates": F.isnull("start_day") | F.isnull("end_day"),
        "reversed_periods": F.col("end_day") < F.col("start_day"),
        "bad_amounts": F.isnull("clean_amount"),
        "zero_amounts": F.col("clean_amount") == 0,
        "assumed_currency": F.isnull("currency"),
        "odd_currency": ~F.col("currency").rlike(r"\A[A-Z]{3}\z"),
    }
    return (
        cleaning.validate_records(records)
        .groupBy(cleaning.or_default("source_system").alias("source_system"))
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("record_id")).alias("repeated_rows"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )


def source_freshness(star: Star) -> DataFrame:
    """Return each source's fact count, first and latest month, and last load time."""
    month_idx = month_index()
    source_stats = star.facts.groupBy("source_key").agg(
        F.count("*").alias("fact_count"),
        month_index_label(F.min(month_idx)).alias("first_month"),
        month_index_label(F.max(month_idx)).alias("latest_month"),
        F.max("year").alias("latest_year"),
        F.max("created_at").alias("last_loaded_at"),
    )
    return (
        star.source_names()
        .join(source_stats, "source_key", "full")
        .fillna({"fact_count": 0})
    )
