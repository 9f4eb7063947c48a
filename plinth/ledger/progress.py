"""Receipt processing state, tracked in one table shared by all jobs and streams.

The table also records the booking, amount and target instalment each receipt was processed with,
so that later corrections can be detected and the receipt retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.joins import filter_from_batch_min
from plinth.sources.snapshots import SHORTCUT, Tables, Transaction

HANDLED_RECEIPTS = "handled_receipts"

# Processing stages. A receipt has one row per stage it has reached. Every stage except WAITING
# means allocation has run for the receipt, even if nothing was allocated. A STREAMED receipt may
# be absent from the payments table.
WAITING = "waiting"
STREAMED = "streamed"
ALLOCATED = "allocated"
POSTED = "posted"

# High watermarks: every receipt for a known booking has been posted (or allocated) up to this id.
POSTED_WATERMARK = f"{SHORTCUT}posted_payment_id"
ALLOCATED_WATERMARK = f"{SHORTCUT}allocated_payment_id"

RECEIPT_COLUMNS = ("booking_id", "payment_id", "schedule_id", "payment_date", "amount")


def consume_receipts_since(
    tx: Transaction, watermark_key: str, max_id: int | None = None
) -> DataFrame:
    """Return stored receipts above the watermark, up to ``max_id``, and advance the watermark.

    Jobs assign increasing receipt ids, and the watermark is invalidated whenever an export might
    contain lower ids.
    """
    payments = tx["payments"].select(*RECEIPT_COLUMNS)
    if watermark_key in tx.marks:
        payments = payments.filter(F.col("payment_id") > tx.marks[watermark_key])
    if max_id is not None:
        payments = payments.filter(F.col("payment_id") <= max_id)
    if (latest_id := payments.agg(F.max("payment_id")).first()[0]) is not None:
        tx.marks[watermark_key] = latest_id
    return payments


def filter_unposted(tx: Transaction, payments: DataFrame) -> DataFrame:
    """Return the unposted ``payments`` with their progress flags.

    ``allocated`` means allocation has already run for the receipt. ``listed`` means it is already
    tracked as a stored receipt.
    """
    excluded_stage_by_flag = {"allocated": WAITING, "listed": STREAMED}
    if HANDLED_RECEIPTS not in tx:
        return payments.withColumns(dict.fromkeys(excluded_stage_by_flag, F.lit(False)))
    stage = F.col("stage")
    handled = (
        filter_from_batch_min(tx[HANDLED_RECEIPTS], payments, "payment_id")
        .groupBy("payment_id")
        .agg(
            F.bool_or(stage == POSTED).alias("posted"),
            *(
                F.bool_or(stage != excluded).alias(flag)
                for flag, excluded in excluded_stage_by_flag.items()
            ),
        )
    )
    flagged = payments.join(handled, "payment_id", "left").fillna(False)
    return tx.stage(flagged.filter("NOT posted").drop("posted"))


def to_stage_rows(receipts: DataFrame, stage: Column) -> DataFrame:
    """Build progress rows recording each receipt's values and stage, skipping null stages."""
    columns = ("payment_id", "booking_id", "schedule_id", "amount")
    return receipts.select(*columns, stage.alias("stage")).dropna(subset="stage")


def get_posted_receipts(tables: Tables) -> DataFrame:
    """Return the receipts included in the totals, with their values as posted."""
    return tables[HANDLED_RECEIPTS].filter(F.col("stage") == POSTED)


def get_stream_only_receipts(tables: Tables) -> DataFrame:
    """Return the receipts allocated by a stream that are not in the payments table."""
    streamed = tables[HANDLED_RECEIPTS].filter(F.col("stage") == STREAMED)
    return streamed.join(tables["payments"], "payment_id", "left_anti")


def get_unposted_receipts(tables: Tables) -> DataFrame:
    """Return stored receipts that are not yet posted: new ones and those for unknown bookings."""
    if HANDLED_RECEIPTS not in tables:
        return tables["payments"]
    return tables["payments"].join(
        get_posted_receipts(tables), "payment_id", "left_anti"
    )
