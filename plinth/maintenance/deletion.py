"""Cascading deletes that reject any request that would orphan another row.

``plinth.sources.links`` declares which foreign keys cascade and which restrict a delete. Every step
writes a report with one row per request, and writes the blocking rows to ``deletion_blockers``.
Deletes are idempotent and create a new snapshot without removing any files.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking, Project, Unit, start_of_day
from plinth.functions.money import TOTAL
from plinth.maintenance.cascade import Cascade
from plinth.operators.joins import union_all
from plinth.quality.links import row_identifier_columns
from plinth.sources.schemas import (
    AGREEMENTS,
    ALLOCATION_TABLE,
    BLOCKS,
    BOOKINGS,
    BUYERS,
    PAYMENTS,
    PROJECTS,
    SCHEDULES,
    UNITS,
    Table,
)
from plinth.sources.snapshots import Transaction
from plinth.warehouse import Warehouse

PROJECT_REPORT = "project_deletions"
BOOKING_REPORT = "booking_deletions"
BLOCK_REPORT = "block_deletions"
ROW_REPORT = "ledger_row_deletions"
UNIT_AND_BUYER_REPORT = "unit_and_buyer_deletions"
BLOCKERS = "deletion_blockers"

# Retention period for buyers with no purchases.
RETENTION_YEARS = 3

# Name of the report column that holds each table's row count.
_COUNT_COLUMNS = {
    UNITS: "unit_count",
    BOOKINGS: "booking_count",
    AGREEMENTS: "agreement_count",
    SCHEDULES: "instalment_count",
    PAYMENTS: "payment_count",
    ALLOCATION_TABLE: "allocation_count",
}


def _build_count_columns(
    condition: Column, *tables: Table
) -> dict[str, tuple[Table, Column]]:
    return {_COUNT_COLUMNS[table]: (table, condition.cast("int")) for table in tables}


def _execute_deletions(
    tx: Transaction, *requests: tuple[Table, DataFrame]
) -> list[Cascade]:
    """Execute each table's delete requests in order and write all blocking rows."""
    cascades = []
    for table, keys in requests:
        cascades.append(Cascade.walk(tx, table, keys))
        cascades[-1].carry_out(tx)
    tx.replace(BLOCKERS, union_all(cascade.blockers() for cascade in cascades))
    return cascades


def delete_projects(tx: Transaction, projects: DataFrame) -> None:
    """Step: delete ``projects`` and all rows with their id, unless other rows reference them."""
    (cascade,) = _execute_deletions(tx, (PROJECTS, projects))
    cascade_counts = _build_count_columns(
        F.col("goes"), UNITS, BOOKINGS, AGREEMENTS, SCHEDULES, PAYMENTS
    )
    tx.replace(PROJECT_REPORT, cascade.report(**cascade_counts))


def delete_bookings(tx: Transaction, bookings: DataFrame) -> None:
    """Step: delete the ``bookings`` whose receipts are all cascade-deleted with their instalments."""
    (cascade,) = _execute_deletions(tx, (BOOKINGS, bookings))
    cascade_counts = _build_count_columns(
        F.col("goes"), AGREEMENTS, SCHEDULES, PAYMENTS
    )
    tx.replace(BOOKING_REPORT, cascade.report(**cascade_counts))


def delete_blocks(tx: Transaction, blocks: DataFrame) -> None:
    """Step: delete ``blocks`` and their units, skipping blocks where any unit has a booking."""
    (cascade,) = _execute_deletions(tx, (BLOCKS, blocks))
    block_keys = cascade.reached[BLOCKS].select(BLOCKS.key, *BLOCKS.natural_key)
    report = cascade.report(**_build_count_columns(F.col("goes"), UNITS))
    tx.replace(BLOCK_REPORT, block_keys.join(report, BLOCKS.key))


def delete_ledger_rows(
    tx: Transaction, payments: DataFrame, instalments: DataFrame
) -> None:
    """Step: delete ``payments`` and their allocations, then ``instalments``, both given by id.

    Deleting an instalment cascades to the receipts that target it, and is rejected while an
    allocation references it. Nothing is reallocated, and statuses and cached totals are unchanged.
    """

    def build_report(cascade: Cascade) -> DataFrame:
        table = cascade.root
        is_deleted = (~F.col("refused")).cast("int")
        totals = cascade.report(
            **_build_count_columns(F.lit(True), PAYMENTS, ALLOCATION_TABLE),
            amount=(PAYMENTS, F.col("amount")),
            allocated=(ALLOCATION_TABLE, F.col("allocated_amount")),
        )
        return totals.join(
            cascade.reached[table].select(table.key, "booking_id"), table.key
        ).select(
            *row_identifier_columns(table),
            "booking_id",
            "refused",
            (F.col("payment_count") * is_deleted).alias("payment_count"),
            (F.col("amount") * is_deleted).cast(TOTAL).alias("payment_amount"),
            "allocation_count",
            F.col("allocated").cast(TOTAL),
        )

    cascades = _execute_deletions(tx, (PAYMENTS, payments), (SCHEDULES, instalments))
    tx.replace(ROW_REPORT, union_all(map(build_report, cascades)))


def delete_unused(tx: Transaction, units: DataFrame, buyers: DataFrame) -> None:
    """Step: delete ``units`` and ``buyers`` by id, skipping any that are still referenced."""
    reference_counts = _build_count_columns(F.lit(True), BOOKINGS, AGREEMENTS)
    reports = (
        cascade.report(**reference_counts).select(
            *row_identifier_columns(cascade.root), *reference_counts, "refused"
        )
        for cascade in _execute_deletions(tx, (UNITS, units), (BUYERS, buyers))
    )
    tx.replace(UNIT_AND_BUYER_REPORT, union_all(reports))


def cascade_delete_projects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    status: str = Project.ON_HOLD,
) -> DataFrame:
    """Cascade-delete projects with ``status``, rejecting deletes that would orphan other rows.

    Creates a new snapshot without the deleted rows; no stored files are removed. Returns the report.
    """

    def job(tx: Transaction) -> None:
        delete_projects(tx, tx["projects"].filter(F.col("status") == status))

    return Warehouse(spark, data_dir, warehouse_dir).run(job)[PROJECT_REPORT]


def cascade_delete_bookings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    status: str = Booking.CANCELLED,
) -> DataFrame:
    """Cascade-delete bookings with ``status``, rejecting deletes that would orphan receipts.

    Creates a new snapshot without the deleted rows; no stored files are removed. Returns the report.
    """

    def job(tx: Transaction) -> None:
        delete_bookings(tx, tx["bookings"].filter(F.col("booking_status") == status))

    return Warehouse(spark, data_dir, warehouse_dir).run(job)[BOOKING_REPORT]


def cascade_delete_blocks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    status: str = Project.ON_HOLD,
) -> DataFrame:
    """Delete blocks and their units in projects with ``status``, skipping blocks with bookings."""

    def job(tx: Transaction) -> None:
        target_projects = tx["projects"].filter(F.col("status") == status)
        delete_blocks(tx, tx["blocks"].join(target_projects, "project_id", "left_semi"))

    return Warehouse(spark, data_dir, warehouse_dir).run(job)[BLOCK_REPORT]


def delete_units_and_buyers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    retention_years: int = RETENTION_YEARS,
) -> DataFrame:
    """Delete unsold units of completed projects and expired buyer records, unless still referenced.

    A buyer record is expired if it was created more than ``retention_years`` before the start of
    the ``as_of`` month. Bookings and agreements of any status block a delete. Returns one row per
    request.
    """
    retention_cutoff = start_of_day(date(as_of.year - retention_years, as_of.month, 1))

    def job(tx: Transaction) -> None:
        completed_projects = tx["projects"].filter(F.col("status") == Project.COMPLETED)
        unsold_units = tx["units"].filter(F.col("status") == Unit.AVAILABLE)
        expired_buyers = tx["buyers"].filter(F.col("created_at") < retention_cutoff)
        delete_unused(
            tx,
            unsold_units.join(completed_projects, "project_id", "left_semi"),
            expired_buyers,
        )

    return Warehouse(spark, data_dir, warehouse_dir).run(job, as_of=as_of)[
        UNIT_AND_BUYER_REPORT
    ]
