"""Pipelines for a second export that arrives after the ledger has been modified.

Every job merges a newer export folder automatically. These pipelines handle the two files that the
sales system delivers alongside the first export, ``newer_bookings`` and ``newer_payments``, and
report the changes from each. Every step commits separately and is skipped once complete, so an
interrupted pipeline can be rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking
from plinth.exports.arrival import (
    MERGE_LOG,
    count_ingested_exports,
    is_export_ingested,
    ingest_exports,
)
from plinth.exports.conflicts import (
    SETTLED_CONFLICTS,
    get_open_conflicts,
    settle_conflicts,
)
from plinth.exports.three_way import KEPT
from plinth.functions.money import coalesce_zero, total
from plinth.ledger.posting import post_new_payments, get_posted_bookings
from plinth.ledger.retraction import ADDED, CORRECTED, RECEIPT_CHANGES, WITHDRAWN
from plinth.ledger.waiting import WAITING_RECEIPTS, track_waiting_receipts
from plinth.lifecycle.edits import summarize_booking_statuses, merge_edits
from plinth.maintenance.release import quarantine_outcomes, review
from plinth.sources.parquet import read_paths
from plinth.sources.schemas import (
    AGREEMENT_COLUMNS,
    AGREEMENTS,
    BOOKINGS,
    NEWER_PAYMENTS,
    NEWER_BOOKINGS,
    PAYMENTS,
    Table,
)
from plinth.sources.snapshots import Snapshot, Transaction
from plinth.warehouse import Warehouse

# Bookings whose receipts changed in the latest export, with their previous totals.
CORRECTED_BOOKINGS = "corrected_bookings"

_CHANGE_TYPES = (ADDED, WITHDRAWN, CORRECTED)


def extract_agreements(sales_export: DataFrame) -> DataFrame:
    """Extract the agreements from a denormalized export of bookings and agreements."""
    agreement_cols = (
        F.col(export_name).alias(name)
        for name, export_name in AGREEMENT_COLUMNS.items()
    )
    return sales_export.filter(F.col("agreement_id").isNotNull()).select(
        "booking_id", *agreement_cols
    )


def take_sales_export(tx: Transaction, path: str) -> None:
    """Step: merge an export of bookings and their agreements, unless already ingested."""
    if not is_export_ingested(tx, BOOKINGS, path):
        agreements_path = tx.new_path("exported_agreements")
        extract_agreements(
            read_paths(tx.spark, NEWER_BOOKINGS.schema, [path])
        ).write.parquet(agreements_path)
        ingest_exports(tx, {BOOKINGS.name: path, AGREEMENTS.name: agreements_path})


def take_both_exports(tx: Transaction) -> None:
    """Step: merge the newer bookings and receipts, unless already ingested."""
    take_sales_export(tx, *tx.paths(NEWER_BOOKINGS.name))
    ingest_exports(tx, {PAYMENTS.name: tx.paths(NEWER_PAYMENTS.name)[0]})


def repost_export(tx: Transaction, path: str) -> None:
    """Step: reconcile a posted ledger with a full export of receipts, unless already done."""
    if CORRECTED_BOOKINGS in tx and is_export_ingested(tx, PAYMENTS, path):
        return
    old_totals = get_posted_bookings(tx).select("booking_id", "total_paid", "allocated")
    ingest_exports(tx, {PAYMENTS.name: path})
    post_new_payments(tx)
    changes = (
        tx[RECEIPT_CHANGES]
        .filter(F.col("export_no") == count_ingested_exports(tx, PAYMENTS))
        .groupBy("booking_id")
        .agg(
            *(
                F.count_if(F.col("change") == change).alias(change)
                for change in _CHANGE_TYPES
            ),
            total("delta").alias("received_delta"),
        )
    )
    old_totals = old_totals.toDF("booking_id", "old_total_paid", "old_allocated")
    tx.replace(CORRECTED_BOOKINGS, changes.join(old_totals, "booking_id"))


def merged_bookings(snapshot: Snapshot) -> DataFrame:
    """Return each current booking with the latest merge outcomes for it and its agreement."""

    def with_merge_outcome(table: Table, outcome_col: str) -> DataFrame:
        is_latest = F.col("export_no") == count_ingested_exports(snapshot, table)
        merge_log = snapshot[MERGE_LOG].filter(
            is_latest & (F.col("table_name") == table.name)
        )
        merge_log = merge_log.select(
            F.col("row_key").try_cast("long").alias("booking_id"), "outcome"
        )
        df = snapshot[table.name].join(merge_log, "booking_id", "left")
        return df.withColumn(outcome_col, F.coalesce("outcome", F.lit(KEPT)))

    agreements = with_merge_outcome(AGREEMENTS, "agreement_outcome").select(
        "booking_id", "agreement_outcome"
    )
    output_cols = (
        "booking_outcome",
        "agreement_outcome",
        "unit_id",
        "client_id",
        "booking_price",
    )
    return (
        with_merge_outcome(BOOKINGS, "booking_outcome")
        .join(agreements, "booking_id", "left")
        .select("booking_id", *output_cols)
        .join(summarize_booking_statuses(snapshot), "booking_id")
    )


def _post_edit_and_merge(warehouse: Warehouse, as_of: date) -> Snapshot:
    inputs = warehouse.snapshot()
    (path,) = inputs.paths(NEWER_BOOKINGS.name)
    if not is_export_ingested(inputs, BOOKINGS, path):
        warehouse.run(post_new_payments, as_of=as_of)
        warehouse.run(merge_edits, inputs["ledger_events"], as_of=as_of)
    return warehouse.run(take_sales_export, path, as_of=as_of)


def merge_newer_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge newer bookings and agreements into a ledger posted and edited since the first export.

    A status changed only in the export is applied and cascades. If both sides changed it, the
    ledger's value is kept. ``export_merge_log`` records these conflicts and any rows missing from
    the export. Prices and all other values come from the export. Returns all bookings after the merge.
    """
    return merged_bookings(
        _post_edit_and_merge(Warehouse(spark, data_dir, warehouse_dir), as_of)
    )


def settle_export_conflicts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge the export, accept its conflicting cancellations, and return all conflicts.

    A buyer who has withdrawn must not be asked to pay, regardless of ledger changes. Those conflicts
    are marked ``taken``. For the rest it is null until staff resolve them with ``settle_conflicts``.
    """

    def accept_cancellations(tx: Transaction) -> None:
        cancellations = get_open_conflicts(tx).filter(
            F.col("newer_status") == Booking.CANCELLED
        )
        settle_conflicts(tx, cancellations.withColumn("taken", F.lit(True)))

    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    _post_edit_and_merge(warehouse, as_of)
    snapshot = warehouse.run(accept_cancellations, as_of=as_of)
    return snapshot[SETTLED_CONFLICTS].unionByName(
        get_open_conflicts(snapshot), allowMissingColumns=True
    )


def repost_corrected_receipts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reconcile a posted ledger with the newer receipts; return each booking's old and new totals.

    Withdrawn and corrected receipts are reversed and the new values posted. Totals and allocations
    match those from posting only the newer receipts, but status changes are not rolled back.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    (path,) = warehouse.run(post_new_payments, as_of=as_of).paths(NEWER_PAYMENTS.name)
    snapshot = warehouse.run(repost_export, path, as_of=as_of)
    return (
        get_posted_bookings(snapshot)
        .join(snapshot[CORRECTED_BOOKINGS], "booking_id", "left")
        .select(
            "booking_id",
            *(F.coalesce(change, F.lit(0)).alias(change) for change in _CHANGE_TYPES),
            coalesce_zero("received_delta").alias("received_delta"),
            F.coalesce("old_total_paid", "total_paid").alias("old_total_paid"),
            "total_paid",
            F.coalesce("old_allocated", "allocated").alias("old_allocated"),
            "allocated",
            "booking_status",
            "agreement_status",
        )
    )


def pending_receipts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Post both exports in order, and return the receipts that arrived before their booking.

    Each is still ``waiting``, or has since been ``posted`` or ``withdrawn``.
    """

    def post_and_track(tx: Transaction) -> None:
        post_new_payments(tx)
        track_waiting_receipts(tx)

    def ingest_and_post(tx: Transaction) -> None:
        take_both_exports(tx)
        post_and_track(tx)

    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.run(post_and_track, as_of=as_of)
    return warehouse.run(ingest_and_post, as_of=as_of)[WAITING_RECEIPTS]


def release_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Quarantine the first export's orphans, ingest the second, and release the rows it resolves.

    The second export's orphans are quarantined in the same run to preserve referential integrity.
    Returns each quarantined row as ``released``, ``withdrawn``, or ``held`` with a reason.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for step in review, take_both_exports, review:
        snapshot = warehouse.run(step, as_of=as_of)
    return quarantine_outcomes(snapshot)
