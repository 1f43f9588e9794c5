"""Cleaning raw records: each one is either accepted in typed form or rejected with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import built_once, with_columns_once
from tallyhouse.functions import money
from tallyhouse.functions.identity import account_id
from tallyhouse.functions.periods import parse_day
from tallyhouse.functions.text import strip
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules, categorize

# Default values for null fields.
DEFAULTS = {
    "account_name": "",
    "account_type": "other",
    "source_system": "unknown",
    "currency": "USD",
    "amount": "0",
}

# Rejection reasons, in order of precedence.
ERROR_TYPES = ("invalid_dates", "invalid_amount", "too_long")

# Maps each parsed column to the raw column it replaces in an accepted record.
PARSED_TO_RAW_COLUMNS = {
    "clean_name": "account_name",
    "start_day": "period_start",
    "end_day": "period_end",
    "clean_amount": "amount",
}

NORMALIZED_COLUMNS = (
    "account_id",
    "account_name",
    "account_type",
    "account_category",
    "parent_account",
    "source_system",
    "source_account_id",
    "period_start",
    "period_end",
    "amount",
    "currency",
    "source_record_id",
)


@built_once
def or_default(name: str) -> Column:
    """Return a raw column with nulls replaced by its default value."""
    return F.coalesce(name, F.lit(DEFAULTS[name]))


@built_once
def _parsed_columns() -> dict[str, Column]:
    return {
        "clean_name": strip(or_default("account_name")),
        "start_day": parse_day(F.col("period_start")),
        "end_day": parse_day(F.col("period_end")),
        "clean_amount": money.parse_amount(F.col("_amount")),
    }


@built_once
def _validation_columns() -> dict[str, Column]:
    checks = [
        (
            F.isnull("start_day"),
            "invalid_dates",
            "period_start is not a year-month-day date",
        ),
        (
            F.isnull("end_day"),
            "invalid_dates",
            "period_end is not a year-month-day date",
        ),
        (
            F.isnull("clean_amount"),
            "invalid_amount",
            "amount is not a number below 10^18 in size",
        ),
    ]
    for name, limit in schemas.MAX_LENGTHS.items():
        is_too_long = F.length("clean_name" if name == "account_name" else name) > limit
        checks.append(
            (is_too_long, "too_long", f"{name} has more than {limit} characters")
        )
    natural_key = account_id(
        or_default("source_system"), or_default("account_type"), "clean_name"
    )
    return {
        "account_id": natural_key,
        "error_message": F.coalesce(
            *[F.when(failed, message) for failed, _, message in checks]
        ),
        "error_type": F.coalesce(
            *[F.when(failed, error_type) for failed, error_type, _ in checks]
        ),
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Parse and validate raw records, leaving the raw columns unchanged.

    Adds ``clean_name``, ``start_day``, ``end_day``, ``clean_amount`` and ``account_id``, plus
    ``error_type`` and ``error_message``, which are null for valid records.
    """
    trimmed = records.withColumn("_amount", strip(or_default("amount")))
    return (
        with_columns_once(trimmed, **_parsed_columns())
        .drop("_amount")
        .withColumns(_validation_columns())
    )


def clear_unused_raw_fields(validated: DataFrame) -> DataFrame:
    """Null out raw values unused by ``accepted`` and ``get_rejected_records`` before persisting."""
    is_rejected = F.isnotnull("error_type")
    return validated.withColumns(
        {
            name: F.when(is_rejected, F.col(name))
            for name in PARSED_TO_RAW_COLUMNS.values()
        }
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records, with typed dates and amounts and with defaults filled in."""
    filled = {
        name: or_default(name) for name in ("account_type", "source_system", "currency")
    }
    return (
        validated.where(F.isnull("error_type"))
        .drop("error_type", "error_message", *PARSED_TO_RAW_COLUMNS.values())
        .withColumnsRenamed(PARSED_TO_RAW_COLUMNS)
        .withColumns(filled)
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with the rejection reason."""
    return validated.where(F.isnotnull("error_type")).drop(
        "account_id", *_parsed_columns()
    )


def with_categories(
    records: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise accepted records, categorising each by its own account and parent names."""
    categorized = categorize(records, rules, parent="parent_account")
    return categorized.select("record_id", *NORMALIZED_COLUMNS)


def normalize(records: DataFrame, rules: CategoryRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid raw records in normalised form, keeping duplicates and zero amounts."""
    return with_categories(accepted(validate_records(records)), rules)


def repair_formats(records: DataFrame) -> DataFrame:
    """Fix common format errors: padded or DD/MM/YYYY dates, and ``$`` or ``,`` in amounts."""
    day_first_pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    dates = {
        name: F.regexp_replace(strip(name), day_first_pattern, "$3-$2-$1")
        for name in ("period_start", "period_end")
    }
    return records.withColumns(
        {**dates, "amount": money.strip_currency_formatting("amount")}
    )
