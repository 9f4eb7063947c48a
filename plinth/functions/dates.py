"""Date helpers that index months as consecutive integers to simplify gap and range arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.functions.columns import ColumnOrName, column

_FISCAL_YEAR_START_MONTH = 4


def month_index(day: ColumnOrName) -> Column:
    """Return the number of calendar months from January of year 0 to ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def date_to_month_index(day: date) -> int:
    """Return the ``month_index`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.make_date(F.floor(column(index) / 12), F.pmod(index, 12) + 1, F.lit(1))


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the start year of the April-to-March fiscal year containing ``day``."""
    return F.year(day) - (F.month(day) < _FISCAL_YEAR_START_MONTH).cast("int")
