"""Booking payment totals: the live ``received`` and the cached ``total_paid``.

``received`` sums all receipts. ``total_paid`` is refreshed only when an undirected receipt (one
with no ``schedule_id``) is posted, so it excludes directed receipts after the last undirected one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.money import subtract_amount, coalesce_zero
from plinth.ledger.progress import POSTED_WATERMARK
from plinth.operators.joins import lookup
from plinth.sources.snapshots import Snapshot, Tables, Transaction
from plinth.warehouse import Warehouse

# Column holding an up-to-date ``total_paid``, for callers that precompute it for several reports.
CURRENT_TOTAL = "current_total_paid"
TOTAL_COLUMNS = ("total_paid", "posted_amount", CURRENT_TOTAL)


def with_received(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``received`` and ``receipt_count``, aggregating receipts before the join to bookings."""
    totals = payments.groupBy("booking_id").agg(
        F.sum("amount").alias("received"), F.count("*").alias("receipt_count")
    )
    return bookings.join(totals, "booking_id", "left").withColumns(
        {
            "received": coalesce_zero("received"),
            "receipt_count": F.coalesce("receipt_count", F.lit(0)),
        }
    )


def _with_refreshed_sum(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``_refreshed``: the sum of ``payments`` through the last undirected one, or null if none.

    Subtracting the trailing directed receipts from the full sum avoids a sort, and only the
    directed receipts are shuffled without pre-aggregation.
    """
    is_undirected = F.col("schedule_id").isNull()
    totals = (
        payments.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.sum("amount").alias("_all"),
            F.max(F.when(is_undirected, F.col("payment_id"))).alias("_refreshed_at"),
        )
        .filter(F.col("_refreshed_at").isNotNull())
    )
    corrected_totals = (
        lookup(payments.filter(~is_undirected), totals, "booking_id", how="inner")
        .filter(F.col("payment_id") > F.col("_refreshed_at"))
        .groupBy("booking_id")
        .agg((F.max("_all") - F.sum("amount")).alias("_corrected"))
    )
    return (
        bookings.join(totals, "booking_id", "left")
        .join(corrected_totals, "booking_id", "left")
        .withColumn("_refreshed", F.coalesce("_corrected", "_all"))
        .drop("_all", "_refreshed_at", "_corrected")
    )


def with_total_paid(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Set ``total_paid`` to the value it would have after posting all ``payments``."""
    refreshed = _with_refreshed_sum(bookings, payments)
    return refreshed.withColumn("total_paid", coalesce_zero("_refreshed")).drop(
        "_refreshed"
    )


def with_cached_total(bookings: DataFrame, tables: Tables) -> DataFrame:
    """Return ``bookings`` with ``total_paid`` computed over all stored receipts, posted or not.

    In a posted ledger, stored totals are updated incrementally from receipts after the watermark.
    """
    if CURRENT_TOTAL in bookings.columns:
        return bookings.withColumn("total_paid", F.col(CURRENT_TOTAL))
    if not isinstance(tables, Snapshot) or POSTED_WATERMARK not in tables.marks:
        return with_total_paid(bookings, tables["payments"])
    new_payments = tables["payments"].filter(
        F.col("payment_id") > tables.marks[POSTED_WATERMARK]
    )
    total_paid = F.coalesce(
        coalesce_zero("posted_amount") + F.col("_refreshed"), "total_paid"
    )
    refreshed = _with_refreshed_sum(bookings, new_payments)
    return refreshed.withColumn("total_paid", coalesce_zero(total_paid)).drop(
        "_refreshed"
    )


def recompute_total_paid(tx: Transaction) -> None:
    """Step: overwrite the bookings table with ``total_paid`` recomputed from all receipts."""
    tx.replace("bookings", with_total_paid(tx["bookings"], tx["payments"]))


def refresh_total_paid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute each booking's cached total and report its difference from the total received."""
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(recompute_total_paid)
    return with_received(snapshot["bookings"], snapshot["payments"]).select(
        "booking_id",
        "total_paid",
        F.col("received").alias("total_received"),
        subtract_amount("received", "total_paid").alias("stale_amount"),
    )
