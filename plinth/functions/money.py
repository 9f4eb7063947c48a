"""Exact decimal arithmetic and formatting for rupee amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plinth.functions.columns import ColumnOrName, column

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
RATE = DecimalType(5, 2)

# Indian digit grouping: match each digit followed by 3, 5, 7, ... digits of the integer part.
_DIGIT_BEFORE_COMMA = r"(\d)(?=(?:\d\d)*\d{3}(?!\d))"


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Cast ``amount`` to ``TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(amount if where is None else F.when(where, column(amount)))
    )


def subtract_amount(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    """Return ``amount - deduction`` cast to ``TOTAL``."""
    return (column(amount) - column(deduction)).cast(TOTAL)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole`` to two decimal places, or null if ``whole`` is 0.

    Ties round away from zero. Spark already rounds decimal quotients, and double rounding can be
    off by 0.01. Subtracting the remainder first gives an exact number of thousandths of a percent.
    """
    scaled = column(part).cast(TOTAL) * 100_000
    divisor = column(whole).cast(TOTAL)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(TOTAL)


def percent_of_positive(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``percent`` if ``whole`` is positive, otherwise null."""
    return F.when(column(whole) > 0, percent(part, whole))


def percent_of_price(paid: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute ``percent`` much more cheaply for a divisor of type ``MONEY``.

    The quotient has a scale of 16. With only 12 digits in the divisor, it cannot be close enough
    to a rounding boundary for double rounding to change the result.
    """
    ratio = F.try_divide(
        column(paid).cast(DecimalType(23, 3)), column(price).cast(MONEY)
    )
    return (F.round(ratio, 4) * 100).cast(TOTAL)


def percent_paid(paid: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the paid percentage of a booking's ``price``; 0 unless the price is positive."""
    return coalesce_zero(F.when(column(price) > 0, percent_of_price(paid, price)))


def format_indian_number(amount: ColumnOrName, scale: int) -> Column:
    """Round ``amount`` to ``scale`` decimals and apply Indian digit grouping (``1,23,45,678``)."""
    return F.regexp_replace(
        F.round(amount, scale).cast("string"), _DIGIT_BEFORE_COMMA, "$1,"
    )
