"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: ColumnOrName, right: Column | str) -> Column:
    """Test null-safe inequality between a column and an expression or literal."""
    return ~column(left).eqNullSafe(right)


def first_failure(*checks: tuple[Column, Column | str]) -> Column:
    """Return the message of the first failing ``(failed, message)`` check, or null if none fail."""
    result = F.when(*checks[0])
    for failed, message in checks[1:]:
        result = result.when(failed, message)
    return result


def explode_failures(checks: dict[str, Column]) -> Column:
    """Explode the names of failed checks into one row each. Names must not contain whitespace."""
    # Unlike the array functions that drop nulls, these string functions support codegen.
    names = F.concat_ws(" ", *(F.when(failed, name) for name, failed in checks.items()))
    return F.explode(F.regexp_extract_all(names, F.lit(r"\S+"), 0))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate to the last non-null ``value``, ordered by ``order_by``."""
    return F.max_by(value, F.when(column(value).isNotNull(), column(order_by)))
