"""Apply staff edits to stored bookings and agreements, and cascade them to related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Agreement, Booking, Event, Instalment, Unit
from plinth.functions.columns import is_distinct_from, is_true
from plinth.ledger.accounts import with_related_statuses
from plinth.lifecycle.cascade import apply_edits
from plinth.operators.joins import (
    lookup,
    make_key_pruner,
    filter_by_batch_keys,
    union_all,
)
from plinth.sources.schemas import AGREEMENTS, BOOKINGS, SCHEDULES, UNITS
from plinth.sources.snapshots import Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

# Log of processed edits, which prevents any job from applying an edit twice.
EDIT_LOG = "status_edit_log"
CANCELLATION_LOG = "cancellation_log"
# Edits received from a stream and queued for the next merge.
QUEUED_EDITS = "queued_status_edits"

# Updates made by a cancellation: (table, join key to the booking, status column, new status).
_CANCELLATION_TARGETS = (
    (BOOKINGS, "booking_id", "booking_status", Booking.CANCELLED),
    (AGREEMENTS, "booking_id", "agreement_status", Agreement.CANCELLED),
    (SCHEDULES, "booking_id", "status", Instalment.CANCELLED),
    (UNITS, "unit_id", "status", Unit.AVAILABLE),
)

# Statuses that staff can edit: (entity, table, status column).
_EDITABLE_STATUS_FIELDS = (
    ("booking", "bookings", "booking_status"),
    ("agreement", "agreements", "agreement_status"),
)


def filter_status_edits(journal: DataFrame) -> DataFrame:
    """Return the journal entries that set a booking or agreement status."""
    edits = journal.filter(
        F.col("kind").isin(*Event.EDITS) & F.col("status").isNotNull()
    )
    return edits.select("booking_id", "seq", "kind", "status")


def get_new_edits(journal: DataFrame, edit_log: DataFrame | None) -> DataFrame:
    """Return the journal's deduplicated status edits that are not yet in ``edit_log``.

    An edit is flagged ``late`` if the log already has a higher ``seq`` for the same booking.
    """
    edits = filter_status_edits(journal).distinct()
    if edit_log is None:
        return edits.withColumn("late", F.lit(False))
    edit_log = make_key_pruner(edits, "booking_id")(edit_log)
    watermarks = edit_log.groupBy("booking_id").agg(F.max("seq").alias("reached"))
    new_edits = lookup(
        edits.join(edit_log, "seq", "left_anti"), watermarks, "booking_id"
    )
    return new_edits.withColumn("late", is_true(F.col("seq") < F.col("reached"))).drop(
        "reached"
    )


def merge_edits(tx: Transaction, journal: DataFrame) -> None:
    """Step: log new edits and apply those that are not late to the four affected tables.

    Queued edits are processed in sequence with the journal's, so that newer journal edits cannot
    cause them to be flagged as late.
    """
    if QUEUED_EDITS in tx and not (queued := tx[QUEUED_EDITS]).isEmpty():
        journal = queued.unionByName(filter_status_edits(journal))
        tx.replace(QUEUED_EDITS, queued.limit(0))
    edits = tx.append_now(EDIT_LOG, get_new_edits(journal, tx.get(EDIT_LOG)))
    apply_edits(tx, edits.filter(~F.col("late")))


def summarize_booking_statuses(tables: Tables) -> DataFrame:
    """Return the booking, agreement and unit status and cancelled instalment count per booking."""
    cancelled = tables["payment_schedules"].filter(
        F.col("status") == Instalment.CANCELLED
    )
    cancelled_counts = cancelled.groupBy("booking_id").count()
    bookings = tables["bookings"].join(cancelled_counts, "booking_id", "left")
    return with_related_statuses(bookings, tables).select(
        "booking_id",
        "booking_status",
        "agreement_status",
        "unit_status",
        F.coalesce("count", F.lit(0)).cast("int").alias("cancelled_instalments"),
    )


def get_cancellation_requests(tables: Tables, journal: DataFrame) -> DataFrame:
    """Return events that cancel a stored booking, directly or through its stored agreement."""
    requests = journal.filter(F.col("status") == Booking.CANCELLED)
    direct = requests.filter(F.col("kind") == Event.BOOKING_STATUS)
    via_agreement = requests.filter(F.col("kind") == Event.AGREEMENT_STATUS)
    via_agreement = via_agreement.join(tables["agreements"], "booking_id", "left_semi")
    return direct.unionByName(via_agreement).join(
        tables["bookings"], "booking_id", "left_semi"
    )


def compute_cancellation_changes(tables: Tables, bookings: DataFrame) -> DataFrame:
    """Return the old and new status of every stored row changed by cancelling ``bookings``."""
    return union_all(
        filter_by_batch_keys(
            tables[table.name].filter(is_distinct_from(status_col, new_status)),
            bookings,
            join_key,
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.col(status_col).alias("old_status"),
            F.lit(new_status).alias("new_status"),
        )
        for table, join_key, status_col, new_status in _CANCELLATION_TARGETS
    )


def cancel_bookings(tx: Transaction, journal: DataFrame) -> DataFrame:
    """Step: apply pending cancellations and return the changed rows.

    A cancellation applies regardless of its ``seq``, even if ``merge_edits`` flagged it as late.
    """
    applied_edits = tx[EDIT_LOG].filter(~F.col("late")) if EDIT_LOG in tx else None
    requests = get_new_edits(get_cancellation_requests(tx, journal), applied_edits)
    requests = tx.append_now(EDIT_LOG, requests.withColumn("late", F.lit(False)))
    active = tx["bookings"].filter(
        is_distinct_from("booking_status", Booking.CANCELLED)
    )
    to_cancel = tx.stage(
        filter_by_batch_keys(active, requests, "booking_id").select(
            "booking_id", "unit_id"
        )
    )
    changes = tx.append_now(
        CANCELLATION_LOG, compute_cancellation_changes(tx, to_cancel)
    )
    for table, _, status_col, _ in _CANCELLATION_TARGETS:
        updates = changes.filter(F.col("table_name") == table.name)
        tx.update(
            table.name,
            updates.select("row_key", "new_status").toDF(table.key, status_col),
        )
    return changes


def diff_statuses(old: Tables, new: Tables) -> DataFrame:
    """Return bookings and agreements that exist in both snapshots with different statuses."""

    def diff_table(entity: str, table: str, status_col: str) -> DataFrame:
        before = old[table].select("booking_id", F.col(status_col).alias("old_status"))
        after = new[table].select("booking_id", F.col(status_col).alias("new_status"))
        changed = before.join(after, "booking_id").filter(
            is_distinct_from("old_status", F.col("new_status"))
        )
        return changed.select(F.lit(entity).alias("entity"), "*")

    return union_all(diff_table(*field) for field in _EDITABLE_STATUS_FIELDS)


def apply_status_edits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge staff edits into bookings and agreements, and cascade them to units and instalments.

    Signing moves the booking and its unit to Payment Collection. Cancelling releases the unit and
    permanently cancels every instalment. Returns each booking's final statuses.
    """
    journal = open_tables(spark, data_dir)["ledger_events"]
    return summarize_booking_statuses(
        Warehouse(spark, data_dir, warehouse_dir).run(merge_edits, journal)
    )


def cancellation_cascade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the journal's new cancellations and return every row changed by this run."""
    journal = open_tables(spark, data_dir)["ledger_events"]
    changes = []
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.run(lambda tx: changes.append(cancel_bookings(tx, journal)))
    return changes[0]
