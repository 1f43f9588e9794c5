"""Date, date key and period label expressions. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:T|\z)"


def parse_day(text: Column) -> Column:
    """Parse the date before any ``T``, ignoring the time and offset. Return null if invalid."""
    return F.when(
        text.rlike(DATE_PATTERN), F.substring_index(text, "T", 1).try_cast("date")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a quarter label, such as ``2024-Q1``."""
    return F.concat(year, F.lit("-Q"), quarter)


def month_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format a month label, such as ``2024-01``."""
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))


def period_columns(date: Column | str) -> dict[str, Column]:
    """Derive the year, quarter, month and quarter label columns from a date."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "year_quarter": quarter_label(F.year(date), F.quarter(date)),
    }


def month_index() -> Column:
    """Convert ``year`` and ``month`` to an index where consecutive months differ by one."""
    return F.col("year") * 12 + F.col("month") - 1


def month_index_label(index: Column) -> Column:
    """Format a ``month_index`` value as a month label."""
    return month_label(F.floor(index / 12), F.pmod(index, 12) + 1)


def quarter_index() -> Column:
    """Convert ``year`` and ``quarter`` to an index where consecutive quarters differ by one."""
    return F.col("year") * 4 + F.col("quarter") - 1


def year_and_quarter(index: Column) -> tuple[Column, Column]:
    """Convert a ``quarter_index`` value back to its year and quarter."""
    return F.floor(index / 4).cast("int"), F.pmod(index, 4) + 1


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)")


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
