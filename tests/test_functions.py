"""Tests for column expressions, checked against known cases and exact arithmetic in Python."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tallyhouse.functions import money, periods, text
from tallyhouse.functions.identity import account_id
from tallyhouse.session import using_settings
from tests.support import frame, values

NO_BREAK_SPACE = chr(0xA0)


def apply_to_inputs(spark, function, inputs, sql_type="string"):
    df = frame(spark, {"x": sql_type}, [(value,) for value in inputs])
    return dict(values(df, "x", function(F.col("x"))))


def test_parse_amount_rounds_exact_value_half_away_from_zero(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00" + "4" + "9" * 50: "0",
        "+5.": "5",
        ".5": "0.5",
        "1.2345e2": "123.45",
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e999": "0",
        "999999999999999999.994": "999999999999999999.99",
    }
    actual = apply_to_inputs(spark, money.parse_amount, expected)
    assert actual == {literal: Decimal(amount) for literal, amount in expected.items()}


def test_parse_amount_returns_null_for_invalid_or_out_of_range_input(spark):
    invalid = ["NaN", "Infinity", "12d", "(5)", "1,000", "1_000", "٣", "1\n", ".", "e5"]
    invalid += ["", None]
    out_of_range = ["1e18", "-999999999999999999.995", "1e2147483647", "1e99999999999"]
    assert set(
        apply_to_inputs(spark, money.parse_amount, invalid + out_of_range).values()
    ) == {None}


def test_is_zero_checks_unrounded_value(spark):
    expected = {
        "0": True,
        "-0.00": True,
        ".0e5": True,
        "0.004": False,
        "": False,
        "0x": False,
    }
    assert apply_to_inputs(spark, money.is_zero, expected) == expected


def test_percentages_are_rounded_exactly(spark):
    rng = random.Random(1)
    cents = [(rng.randint(-999, 999), rng.randint(-400, 400)) for _ in range(500)]
    just_below_half = (10**18 + 5 * 10**15 - 1, 10**20)
    cents += [
        just_below_half,
        (1, 20000),
        (-1, 20000),
        (-1, 200),
        (0, -5),
        (7, 0),
        (10**15, 1),
    ]
    schema = {"part": "decimal(38,2)", "whole": "decimal(38,2)"}
    df = frame(spark, schema, [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents])

    def compute_expected(numerator, denominator):
        if denominator == 0:
            return None, None
        ratio = Fraction(100 * numerator, denominator)
        hundredths = math.floor(abs(ratio) * 100 + Fraction(1, 2))
        return math.copysign(hundredths / 100, ratio), math.floor(
            ratio + Fraction(1, 2)
        )

    actual = values(
        df, money.percent("part", "whole"), money.whole_percent("part", "whole")
    )
    assert actual == [compute_expected(*pair) for pair in cents]


def test_formats_dollar_labels(spark):
    labels = {"1234.50": "$1,235", "-1234.50": "$-1,235", "-0.49": "$0", "2.50": "$3"}
    expected = {Decimal(amount): label for amount, label in labels.items()}
    assert (
        apply_to_inputs(spark, money.dollar_label, expected, "decimal(38,2)")
        == expected
    )


def test_parse_day_reads_date_before_iso_time_separator(spark):
    expected = {
        "2024-01-15": date(2024, 1, 15),
        "2024-1-5": date(2024, 1, 5),
        "2024-02-29T23:59:59-08:00": date(2024, 2, 29),
        "2024-01-15Tomorrow": date(2024, 1, 15),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-01",
        "24-01-15",
        "20240115",
        "0000-01-01",
        "",
    ]
    invalid += [
        " 2024-01-15",
        "2024-01-15 10:30:00",
        "2024-01-15\n",
        "15/01/2024",
        None,
    ]
    actual = apply_to_inputs(spark, periods.parse_day, [*expected, *invalid])
    assert actual == expected | dict.fromkeys(invalid)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500000)
    with using_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        start = periods.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
        end = periods.timestamp_ntz_literal(dst_gap_time)
        actual = values(
            spark.range(1),
            periods.truncate_to_hour(end),
            periods.seconds_between(start, end),
        )
    assert actual == [(datetime(2024, 3, 10, 2), Decimal("3600.5"))]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width = chr(0x200B)
    expected = {
        f"\t{NO_BREAK_SPACE} a b\r\n": "a b",
        text.WHITE_SPACE: "",
        zero_width: zero_width,
    }
    assert apply_to_inputs(spark, text.strip, expected) == expected


def test_title_case_capitalizes_after_any_non_letter(spark):
    expected = {"ab_cD2e": "Ab_Cd2E", "éTÉ-app": "Été-App", "": "", "7": "7"}
    assert apply_to_inputs(spark, text.title_case, expected) == expected


def test_labels_are_truncated_by_code_points(spark):
    expected = {"abc": "abc", "abcd": "abc...", "🎪🎪🎪": "🎪🎪🎪", None: None}
    assert (
        apply_to_inputs(spark, lambda name: text.truncate_label(name, 3), expected)
        == expected
    )


def test_account_ids_are_stable_and_case_insensitive(spark):
    def build_revenue_id(name):
        return account_id(F.lit("quickbooks"), F.lit("revenue"), name)

    assert apply_to_inputs(
        spark, build_revenue_id, ["Revenue", "REVENUE", "Sales Revenue"]
    ) == {
        "Revenue": "5be847a878a7b99f",
        "REVENUE": "5be847a878a7b99f",
        "Sales Revenue": "ea826ed006b17b76",
    }
