"""Money expressions. Amounts are parsed, added and divided as decimals; doubles are for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip

BASE_CURRENCY = "USD"
AMOUNT = "decimal(20,2)"
TOTAL = "decimal(38,2)"

# Spark's casts also accept NaN, Infinity and a trailing d or f, none of which is a valid amount.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DECIMAL_ZERO = r"\A[+-]?(?:0+(?:\.0*)?|\.0+)(?:[eE][+-]?[0-9]+)?\z"


def is_number(text: Column) -> Column:
    """Check whether trimmed text is digits with an optional sign, decimal point and exponent."""
    return text.rlike(DECIMAL_NUMBER)


def is_zero(text: Column) -> Column:
    """Check whether trimmed text represents exactly zero, before any rounding."""
    return text.rlike(DECIMAL_ZERO)


def strip_currency_formatting(text: Column | str) -> Column:
    """Remove thousands separators and dollar signs."""
    return F.replace(F.replace(text, F.lit(",")), F.lit("$"))


def parse_amount(text: Column, sql_type: str = AMOUNT) -> Column:
    """Parse trimmed text directly to a decimal amount, rounding half away from zero to cents.

    Return null if the text is not numeric or overflows the type. The magnitude is checked as a
    double first, because the decimal cast hangs or fails on extreme exponents such as 1e-99999999.
    """
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 0.001, F.lit(0).cast(sql_type)).when(
        magnitude < 1e38, text.try_cast(sql_type)
    )
    return F.when(is_number(text), value)


def parse_double(text: Column) -> Column:
    """Parse trimmed text as a double for display, or return null if it is not numeric."""
    return F.when(is_number(text), text.try_cast("double"))


def normalize_currency_code() -> Column:
    """Trim and uppercase ``currency``, defaulting to the base currency if it is null or blank."""
    return F.coalesce(
        F.nullif(F.upper(strip("currency")), F.lit("")), F.lit(BASE_CURRENCY)
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str = "amount") -> Column:
    """Return the exact decimal sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_by_account_types(*account_types: str) -> Column:
    """Sum ``amount`` over the given account types, or return null if no rows match."""
    return total(F.when(F.col("account_type").isin(*account_types), F.col("amount")))


def mean(sum_col: str = "total_amount", count_col: str = "fact_count") -> Column:
    """Compute an unrounded mean from a sum and count. A decimal ``avg`` rounds to six places."""
    return F.col(sum_col).cast("double") / F.col(count_col)


def _rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a quotient to the nearest integer, ties upward, for a positive divisor.

    High-precision decimal division rounds to six places, which would turn 0.4999996 into 0.5.
    Subtracting the remainder first makes the division exact.
    """
    numerator = f"(2 * {dividend} + {divisor})"
    denominator = f"if({divisor} > 0, 2 * {divisor}, NULL)"
    return f"(({numerator} - pmod({numerator}, {denominator})) / {denominator})"


def percent_sql(part: str, whole: str) -> str:
    """Build the SQL expression for ``percent``."""
    basis_points = _rounded_quotient_sql(f"10000 * abs({part})", f"abs({whole})")
    return f"double({basis_points} * if((({part}) < 0) = (({whole}) < 0), 1, -1)) / 100"


def percent(part: str, whole: str) -> Column:
    """Compute ``part / whole x 100`` from two SQL expressions, rounded to two decimal places.

    Ties round away from zero. Return null if ``whole`` is null or 0. A negative ``whole`` keeps its
    sign.
    """
    return F.expr(percent_sql(part, whole))


def whole_percent(part: str, whole: str) -> Column:
    """Round ``part / whole x 100`` to the nearest integer, ties upward; null if ``whole`` is 0."""
    signed_part = f"if(({whole}) < 0, -100, 100) * ({part})"
    return F.expr(_rounded_quotient_sql(signed_part, f"abs({whole})")).try_cast(
        "bigint"
    )


def prorate_amount(amount: str, part: str, whole: str) -> Column:
    """Compute ``amount x part / whole`` from SQL expressions to the nearest cent, if whole > 0."""
    cents = _rounded_quotient_sql(f"100 * ({amount}) * ({part})", f"({whole})")
    return F.expr(f"{cents} / 100").cast(TOTAL)


def dollar_label(amount: Column | str) -> Column:
    """Format an amount as whole dollars, such as ``$1,235``."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 0), 0))
