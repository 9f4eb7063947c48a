"""Predicates for the declared column constraints. A null violates only ``required``."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.sources.schemas import Field, Table


def violation_conditions(field: Field) -> dict[str, Column]:
    """Map each rule type declared on ``field`` to a predicate that matches violating rows."""
    value = F.col(field.name)
    conditions = {}
    if field.required:
        conditions["null"] = value.isNull()
    if field.max_length is not None:
        conditions["length"] = F.length(value) > field.max_length
    if field.allowed:
        conditions["domain"] = ~value.isin(*field.allowed)
    if field.minimum is not None or field.maximum is not None:
        conditions["range"] = (value < field.minimum) | (value > field.maximum)
    return conditions


def any_of(conditions) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def any_null(*col_names: str) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(F.col(name).isNull() for name in col_names)


def exceeds_max_length(table: Table, *col_names: str) -> Column:
    """Return whether any of the named columns has more characters than ``table`` allows."""
    return any_of(violation_conditions(table[name])["length"] for name in col_names)


def violates_any_rule(table: Table, *col_names: str) -> Column:
    """Return whether any of the named columns violates a rule that ``table`` declares for it."""
    return any_of(
        rule
        for name in col_names
        for rule in violation_conditions(table[name]).values()
    )


def amount_discrepancy() -> Column:
    """Return a receipt's ``amount`` minus its basic amount and tax, which must be exactly 0."""
    return F.col("amount") - F.col("basic_amount") - F.col("gst_amount")
