"""Cascade status edits from bookings and agreements to units and instalments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import Instalment
from plinth.functions.columns import is_distinct_from, last_non_null
from plinth.ledger.accounts import build_stored_accounts
from plinth.lifecycle.transitions import get_latest_unit_writes, with_status_writes
from plinth.operators.joins import make_key_pruner, filter_by_batch_keys
from plinth.operators.timeline import Timeline
from plinth.sources.schemas import AGREEMENTS, BOOKINGS, SCHEDULES
from plinth.sources.snapshots import Transaction


def compute_edit_results(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``edits`` in order and return one row per edited account with its latest writes."""
    timeline = Timeline(edits, ["booking_id"], ["seq"])
    return (
        with_status_writes(timeline, timeline.join(timeline.slice(edits), accounts))
        .groupBy("booking_id", "unit_id")
        .agg(
            last_non_null("sets_booking", "seq").alias("booking_status"),
            last_non_null("sets_agreement", "seq").alias("agreement_status"),
            last_non_null("sets_unit", "seq").alias("sets_unit"),
            F.max(F.when(F.col("sets_unit").isNotNull(), F.col("seq"))).alias("seq"),
            F.bool_or("cancels").alias("cancelled"),
        )
    )


def apply_edits(tx: Transaction, edits: DataFrame) -> None:
    """Step: apply status edits to bookings, agreements, units and payment schedules.

    ``edits`` must have the columns ``booking_id``, ``seq``, ``kind`` and ``status``.
    """
    stored_tables = (tx[table.name] for table in (BOOKINGS, AGREEMENTS, SCHEDULES))
    bookings, agreements, instalments = map(
        make_key_pruner(edits, "booking_id"), stored_tables
    )
    results = tx.stage(
        compute_edit_results(build_stored_accounts(bookings, agreements), edits)
    )

    active = instalments.filter(is_distinct_from("status", Instalment.CANCELLED))
    cancelled = filter_by_batch_keys(
        active, results.filter("cancelled"), "booking_id"
    ).select("booking_id", "schedule_id", F.lit(Instalment.CANCELLED).alias("status"))
    tx.update("bookings", results.select("booking_id", "booking_status"))
    tx.update(
        "agreements", results.select("booking_id", "agreement_status"), ["booking_id"]
    )
    tx.update("units", get_latest_unit_writes(results).select("unit_id", "status"))
    tx.update("payment_schedules", cancelled, ["booking_id", "schedule_id"])
