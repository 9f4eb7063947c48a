"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plinth.functions import cells, dates, money, text


def assert_maps(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
    assert dict(input_df.select("given", column_fn("given")).collect()) == cases


def test_parses_manually_entered_numbers(spark):
    expected = {
        "12,34,567.50/-": "1234567.50",
        "12abc": "12",
        "\xa0\t\n 7 only": "7",
        ",  5": "5",
        "12500050E-2": "125000.50",
        "1e": "1",
        "5.e1": "50",
        "-.005": "-0.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "0" * 60 + "1": "1",
        "9999999999.994": "9999999999.99",
    }
    expected |= dict.fromkeys(
        [None, "", "Rs 5", "-", ".", "१२", "0e999", "1e-99999999999"], "0"
    )
    overflow_cases = dict.fromkeys(
        ["9999999999.995", "-1e10", "1e999999999", "1e99999999999", "9" * 60]
    )
    assert_maps(
        spark,
        cells.read_number,
        {k: Decimal(v) for k, v in expected.items()} | overflow_cases,
    )


def test_parses_integers(spark):
    cases = {"3rd": 3, "2.0": 2, "25e-1": None, None: 0}
    cases |= {"-2147483648": -(2**31), "2147483648": None}
    assert_maps(spark, cells.read_whole_number, cases)


def test_parses_manually_entered_dates(spark):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "\xa02/29/2024\n", "02/29/2024"], date(2024, 2, 29)
    )
    invalid_inputs = [
        "2023-02-29",
        "31/12/2024",
        "2024-2-9",
        "2/9/24",
        "2024-02-29x",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(spark, cells.read_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_strict_parsers_do_not_normalize_input(spark):
    assert_maps(
        spark, cells.strict_id, {"-7": -7, " 7": None, "7\n": None, str(2**63): None}
    )
    assert_maps(
        spark, cells.strict_money, {"1.005": Decimal("1.01"), "1,000": None, "": None}
    )
    assert_maps(
        spark, cells.strict_date, {"2024-02-29": date(2024, 2, 29), "2/29/2024": None}
    )


def test_formats_numbers_with_indian_digit_grouping(spark):
    def format_no_decimals(column):
        return money.format_indian_number(F.col(column).cast(money.TOTAL), 0)

    def format_two_decimals(column):
        return money.format_indian_number(F.col(column).cast(money.TOTAL), 2)

    assert_maps(
        spark,
        format_no_decimals,
        {"12345678.50": "1,23,45,679", "-999.50": "-1,000", "-0.40": "0"},
    )
    assert_maps(
        spark,
        format_two_decimals,
        {"1234567.5": "12,34,567.50", "-100": "-100.00", "0": "0.00"},
    )


@pytest.mark.parametrize(
    ("percent", "just_short_of_a_boundary"),
    [
        (money.percent, (10**13, 2 * 10**17 + 1)),
        (money.percent_of_price, (49_999_999, 49_999_999 * 20_000 + 1)),
    ],
)
def test_percentages_avoid_double_rounding(spark, percent, just_short_of_a_boundary):
    rng = random.Random(1)
    # (numerator, denominator) pairs, in paise.
    pairs = [
        (20100, 2000000),
        (-20100, 2000000),
        (12344960, 10**8),
        just_short_of_a_boundary,
    ]
    divisors = [-7, 1, 800, 10**12 - 1]
    pairs += [
        (rng.randint(-(10**15), 10**15), rng.choice(divisors)) for _ in range(200)
    ]
    numerators, denominators = (
        [Decimal(paise) / 100 for paise in amounts] for amounts in zip(*pairs)
    )
    input_df = spark.createDataFrame(
        pa.table({"part": numerators, "whole": denominators})
    )
    for numerator, denominator, result in input_df.select(
        "*", percent("part", "whole")
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator) * 10_000
        assert result * 100 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_loose_code_uppercases_and_trims_only_ascii_spaces(spark):
    assert_maps(
        spark, text.loose_code, {" bk1 ": "BK1", "\tbk1\xa0": "\tBK1\xa0", None: None}
    )


def test_month_start_and_fiscal_year(spark):
    assert_maps(
        spark, dates.fiscal_year, {date(2025, 3, 31): 2024, date(2025, 4, 1): 2025}
    )
    month_starts = {
        date(2024, 12, 31): date(2024, 12, 1),
        date(2025, 1, 9): date(2025, 1, 1),
    }
    assert_maps(
        spark, lambda column: dates.month_start(dates.month_index(column)), month_starts
    )
