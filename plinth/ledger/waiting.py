"""Track orphan receipts, which cannot be posted until their booking arrives in an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.exports.arrival import count_ingested_exports
from plinth.ledger.progress import POSTED, POSTED_WATERMARK, WAITING
from plinth.ledger.retraction import WITHDRAWN
from plinth.operators.joins import make_key_pruner
from plinth.sources.schemas import PAYMENTS
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import SHORTCUT, Tables, Transaction

# Every receipt that was ever orphaned, with the export in which it began waiting and its outcome.
WAITING_RECEIPTS = "waiting_receipts"

_REPORT_COLUMNS = (
    "payment_id",
    "booking_id",
    "project_id",
    "receipt_no",
    "payment_date",
    "amount",
)
_WAITING_WATERMARK = f"{SHORTCUT}waiting_payment_id"


def find_orphan_receipts(tables: Tables) -> DataFrame:
    """Return stored receipts with no matching booking. Only distinct IDs are anti-joined."""
    payments = tables["payments"]
    bookings = tables["bookings"]
    unmatched_ids = (
        payments.select("booking_id")
        .distinct()
        .join(bookings, "booking_id", "left_anti")
    )
    return make_key_pruner(materialize(unmatched_ids, "unknown"), "booking_id")(
        payments
    )


def track_waiting_receipts(tx: Transaction) -> None:
    """Step: after posting, record current orphan receipts and the outcome of resolved ones."""
    watermark = tx.marks.get(POSTED_WATERMARK, 0)
    if tx.marks.get(_WAITING_WATERMARK) == watermark:
        return
    tx.marks[_WAITING_WATERMARK] = watermark

    orphans = tx.stage(find_orphan_receipts(tx).select(*_REPORT_COLUMNS))
    tracked = orphans.withColumns(
        {
            "since_export": F.lit(count_ingested_exports(tx, PAYMENTS)),
            "outcome": F.lit(WAITING),
        }
    )
    if WAITING_RECEIPTS in tx:
        existing = tx[WAITING_RECEIPTS]
        first_seen = existing.select(
            "payment_id", F.col("since_export").alias("first_export")
        )
        waiting = tracked.join(first_seen, "payment_id", "left")
        waiting = waiting.withColumn(
            "since_export", F.coalesce("first_export", "since_export")
        )
        payments = make_key_pruner(existing, "payment_id")(tx["payments"])
        settled = _build_settled_receipts(
            existing.join(orphans, "payment_id", "left_anti"), payments
        )
        tracked = waiting.drop("first_export").unionByName(settled)
    tx.replace(WAITING_RECEIPTS, tracked)


def _build_settled_receipts(resolved: DataFrame, payments: DataFrame) -> DataFrame:
    """Mark resolved receipts as posted or withdrawn, using their most recently exported values."""
    current = payments.select("payment_id", F.struct(*_REPORT_COLUMNS).alias("current"))
    outcome = (
        F.when(F.col("current").isNull(), WITHDRAWN).otherwise(POSTED).alias("outcome")
    )
    latest = F.coalesce("current", F.struct(*_REPORT_COLUMNS)).alias("latest")
    settled = resolved.join(current, "payment_id", "left").select(
        latest, "since_export", outcome
    )
    return settled.select("latest.*", "since_export", "outcome")
