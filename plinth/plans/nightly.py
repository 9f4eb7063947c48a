"""The end-of-day close pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF
from plinth.functions.money import MONEY, coalesce_zero
from plinth.ledger.allocation import ALLOCATIONS
from plinth.ledger.posting import post_new_payments
from plinth.ledger.schedules import sweep_overdue
from plinth.notify.outbox import REMINDER_OUTBOX, get_queued_messages, queue_reminders
from plinth.operators.joins import flag_present
from plinth.sources.snapshots import Transaction
from plinth.warehouse import Warehouse


def close_day(tx: Transaction) -> None:
    """Step: post receipts, mark overdue instalments, then queue reminders.

    Posting runs first so that instalments paid today get no overdue status or reminder.
    """
    post_new_payments(tx)
    sweep_overdue(tx)
    queue_reminders(tx)


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the daily close: post receipts, mark overdue instalments and queue reminders.

    The three steps commit atomically, so an interrupted close can be rerun. Returns each
    instalment with its allocated amount, its status, and whether a reminder was queued that day.
    """
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(close_day, as_of=as_of)
    received = F.sum("allocated_amount").alias("received")
    allocation_totals = snapshot[ALLOCATIONS].groupBy("schedule_id").agg(received)
    instalments = snapshot["payment_schedules"].join(
        allocation_totals, "schedule_id", "left"
    )
    outbox = get_queued_messages(snapshot, REMINDER_OUTBOX, as_of)
    return flag_present(instalments, outbox, "schedule_id", "reminded").select(
        "schedule_id",
        "booking_id",
        coalesce_zero("received").cast(MONEY).alias("allocated_amount"),
        "status",
        "reminded",
        "last_reminder_sent_at",
    )
