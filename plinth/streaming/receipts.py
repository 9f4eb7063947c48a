"""Streaming jobs for receipts. None uses a watermark, so late receipts are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.money import subtract_amount, coalesce_zero, total
from plinth.ledger.allocation import allocate_batch
from plinth.ledger.progress import RECEIPT_COLUMNS, STREAMED
from plinth.ledger.retraction import retract_changed_receipts
from plinth.operators.joins import lookup, make_key_pruner
from plinth.reports.trends import monthly_revenue
from plinth.sources.schemas import PAYMENTS
from plinth.sources.snapshots import Tables, Transaction
from plinth.streaming.runner import StreamJob, get_stream_id

MONTHLY_REVENUE = "monthly_revenue"
# Running totals per booking after each batch with payments. The highest receipt count is current.
BALANCE_UPDATES = "booking_balance_updates"
UNMATCHED_RECEIPTS = "receipts_of_unknown_bookings"


def publish_revenue(tx: Transaction, months: DataFrame) -> None:
    """Overwrite the monthly revenue table with the latest totals."""
    tx.replace(MONTHLY_REVENUE, months)


def allocate_arrivals(tx: Transaction, payments: DataFrame) -> None:
    """Deduplicate a batch of receipts and allocate them to open instalments."""
    retract_changed_receipts(tx)
    allocate_batch(tx, tx.stage(payments.select(*RECEIPT_COLUMNS).distinct()), STREAMED)


def totals_and_receipts(payments: DataFrame) -> DataFrame:
    """Return a stream whose rows hold either a booking's running ``totals`` or a raw ``receipt``.

    Spark keeps the totals in its state store and partially aggregates each task's receipts first.
    A batch therefore touches state only for its own bookings, and a hot key only once per task.
    """
    totals = F.struct(
        total("amount").alias("paid_amount"),
        F.count("*").alias("receipt_count"),
        F.max("payment_id").alias("last_payment_id"),
        F.max_by("payment_date", "payment_id").alias("last_payment_date"),
    )
    receipts = payments.select("booking_id", F.struct("*").alias("receipt"))
    booking_totals = payments.groupBy("booking_id").agg(totals.alias("totals"))
    return booking_totals.unionByName(receipts, allowMissingColumns=True)


def update_balances(tx: Transaction, batch: DataFrame) -> None:
    """Append updated booking totals and quarantine receipts with no matching booking."""
    totals = batch.dropna(subset="totals").select("booking_id", "totals.*")
    receipts = batch.dropna(subset="receipt").select("receipt.*")
    unmatched = totals.join(
        make_key_pruner(totals, "booking_id")(tx["bookings"]), "booking_id", "anti"
    )
    tx.append(
        BALANCE_UPDATES, totals.withColumn("stream", F.lit(get_stream_id(tx.spark)))
    )
    tx.append(
        UNMATCHED_RECEIPTS, lookup(receipts, unmatched, "booking_id", how="left_semi")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest row per booking and stream. A new checkpoint starts separate totals."""
    latest = F.max_by(F.struct("*"), "receipt_count").alias("latest")
    return updates.groupBy("booking_id", "stream").agg(latest).select("latest.*")


def booking_balances(tables: Tables) -> DataFrame:
    """Return every booking with its streamed payment totals, balance and latest receipt."""
    payment_totals = (
        get_latest_updates(tables[BALANCE_UPDATES])
        .groupBy("booking_id")
        .agg(
            F.sum("paid_amount").alias("paid_amount"),
            F.sum("receipt_count").alias("receipt_count"),
            F.max("last_payment_id").alias("last_payment_id"),
            F.max_by("last_payment_date", "last_payment_id").alias("last_payment_date"),
        )
    )
    return (
        tables["bookings"]
        .join(payment_totals, "booking_id", "left")
        .select(
            "booking_id",
            coalesce_zero("paid_amount").alias("paid_amount"),
            F.coalesce("receipt_count", F.lit(0)).alias("receipt_count"),
            subtract_amount("booking_price", coalesce_zero("paid_amount")).alias(
                "balance"
            ),
            "last_payment_id",
            "last_payment_date",
        )
    )


REVENUE = StreamJob(
    "revenue", PAYMENTS, publish_revenue, monthly_revenue, mode="complete"
)
BALANCES = StreamJob(
    "booking_balances",
    PAYMENTS,
    update_balances,
    totals_and_receipts,
    mode="update",
    staged=True,
)
ALLOCATIONS = StreamJob("allocations", PAYMENTS, allocate_arrivals)
