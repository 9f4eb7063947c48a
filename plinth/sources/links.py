"""Foreign key definitions shared by the audit, deletion and quarantine logic."""

from dataclasses import dataclass
from enum import Enum
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import is_blank
from plinth.operators.rules import any_null
from plinth.sources.schemas import (
    AGREEMENTS,
    ALLOCATION_TABLE,
    BLOCKS,
    BOOKINGS,
    BUYERS,
    PAYMENTS,
    PROJECTS,
    SCHEDULES,
    TEMPLATES,
    UNITS,
    Table,
)


class OnDelete(Enum):
    """The referential action to apply when deleting a referenced parent row."""

    CASCADE = "it goes too"
    REFUSE = "it blocks the deletion, unless another link takes it along"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from the ``columns`` of ``child`` to ``parent``. Strings must match exactly."""

    child: Table
    columns: tuple[str, ...]
    parent: Table
    on_delete: OnDelete
    parent_columns: tuple[str, ...] = ()

    @property
    def rule(self) -> str:
        """The foreign key's name in reports."""
        return ",".join(self.columns)

    def is_given(self) -> Column:
        """Return whether a child row's foreign key is set. Blank template names count as unset."""
        return (
            ~is_blank(*self.columns)
            if self.parent is TEMPLATES
            else ~any_null(*self.columns)
        )

    def targets(self, parent_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the referenced columns, aliased to the child's names, plus ``extra_cols``."""
        column_pairs = zip(self.parent_columns or self.columns, self.columns)
        return parent_df.select(
            *(F.col(name).alias(alias) for name, alias in column_pairs), *extra_cols
        )


FOREIGN_KEYS = (
    ForeignKey(BLOCKS, ("project_id",), PROJECTS, OnDelete.CASCADE),
    ForeignKey(UNITS, ("project_id",), PROJECTS, OnDelete.CASCADE),
    ForeignKey(UNITS, ("project_id", "block_code"), BLOCKS, OnDelete.CASCADE),
    ForeignKey(BOOKINGS, ("project_id",), PROJECTS, OnDelete.CASCADE),
    ForeignKey(BOOKINGS, ("unit_id",), UNITS, OnDelete.REFUSE),
    ForeignKey(BOOKINGS, ("client_id",), BUYERS, OnDelete.REFUSE),
    ForeignKey(
        BOOKINGS, ("schedule_template",), TEMPLATES, OnDelete.REFUSE, ("template_name",)
    ),
    ForeignKey(AGREEMENTS, ("booking_id",), BOOKINGS, OnDelete.CASCADE),
    ForeignKey(AGREEMENTS, ("client_id",), BUYERS, OnDelete.REFUSE),
    ForeignKey(SCHEDULES, ("booking_id",), BOOKINGS, OnDelete.CASCADE),
    ForeignKey(PAYMENTS, ("project_id",), PROJECTS, OnDelete.CASCADE),
    ForeignKey(PAYMENTS, ("booking_id",), BOOKINGS, OnDelete.REFUSE),
    ForeignKey(PAYMENTS, ("schedule_id", "booking_id"), SCHEDULES, OnDelete.CASCADE),
    ForeignKey(ALLOCATION_TABLE, ("payment_id",), PAYMENTS, OnDelete.CASCADE),
    ForeignKey(ALLOCATION_TABLE, ("booking_id",), BOOKINGS, OnDelete.CASCADE),
    ForeignKey(ALLOCATION_TABLE, ("schedule_id",), SCHEDULES, OnDelete.REFUSE),
)


def get_foreign_keys(child: Table) -> list[ForeignKey]:
    """Return the foreign keys defined on ``child``."""
    return [fk for fk in FOREIGN_KEYS if fk.child is child]


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores the full quarantined rows of ``table``."""
    return f"quarantined_{table.name}"


def _topological_sort_tables() -> tuple[Table, ...]:
    sorter = TopologicalSorter()
    for fk in FOREIGN_KEYS:
        sorter.add(fk.child, fk.parent)
    return tuple(sorter.static_order())


# All tables involved in a foreign key, with parents before their children.
DEPENDENCY_ORDER = _topological_sort_tables()
