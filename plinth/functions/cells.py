"""Column expressions that parse numbers and dates from strings without raising on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from plinth.functions.columns import ColumnOrName, column
from plinth.functions.money import MONEY
from plinth.functions.text import trim_chars

# A decimal number with optional sign, fraction and exponent.
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Treated as zero: an empty string, a zero mantissa, or a negative exponent too large to expand.
_ZERO_PATTERN = r"\A(?:[+-]?[0.]*+(?:[eE].*)?|[^eE]++[eE]-0*+\d{6,})\z"
# yyyy-MM-dd and M/d/yyyy, excluding the invalid year 0000.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_SLASH_DATE = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"


def _to_number(number_text: Column, target: DataType) -> Column:
    return F.regexp_replace(number_text, _ZERO_PATTERN, "0").try_cast(target)


def extract_leading_number(cell: ColumnOrName) -> Column:
    """Extract a cell's numeric prefix as a string, ignoring commas; empty if there is none."""
    return F.regexp_extract(trim_chars(F.replace(cell, F.lit(","))), rf"\A{_NUMBER}", 0)


def read_number(cell: ColumnOrName, target: DataType = MONEY) -> Column:
    """Parse a user-entered number such as ``1,25,000/-``; 0 if there is none, null on overflow."""
    return _to_number(F.coalesce(extract_leading_number(cell), F.lit("")), target)


def read_whole_number(cell: ColumnOrName) -> Column:
    """Parse a count with ``read_number``; null if the value is not a 32-bit integer."""
    decimal_value = read_number(cell, DecimalType(38, 28))
    return F.when(decimal_value % 1 == 0, decimal_value.try_cast("int"))


def read_date(cell: ColumnOrName) -> Column:
    """Parse a user-entered ``yyyy-MM-dd`` or ``M/d/yyyy`` date; null if it is invalid."""
    text = trim_chars(cell)
    normalized = F.regexp_replace(text, _SLASH_DATE, "$3-$1-$2")
    return F.when(text.rlike(f"{_ISO_DATE}|{_SLASH_DATE}"), normalized).try_cast("date")


def strict_money(text: ColumnOrName) -> Column:
    """Parse a machine-generated amount; null unless all of ``text`` is a number within range."""
    return F.when(
        column(text).rlike(rf"\A{_NUMBER}\z"), _to_number(column(text), MONEY)
    )


def strict_id(text: ColumnOrName) -> Column:
    """Parse a machine-generated ID; null unless all of ``text`` is a 64-bit integer."""
    return F.when(column(text).rlike(r"\A[+-]?\d++\z"), column(text)).try_cast("long")


def strict_date(text: ColumnOrName) -> Column:
    """Parse a machine-generated date; null unless all of ``text`` is a valid ``yyyy-MM-dd``."""
    return F.when(column(text).rlike(_ISO_DATE), column(text)).try_cast("date")
