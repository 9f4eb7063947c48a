"""Retraction of receipts that a newer export has corrected, reassigned or withdrawn.

A changed receipt affects all later allocations for its booking. The booking is therefore rolled
back to just before that receipt, and receipts from that point on are reprocessed as new. Earlier
receipts keep their allocations, and other bookings are unaffected. As with refunds, agreements and
completions are never reverted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import Instalment
from plinth.exports.arrival import count_ingested_exports
from plinth.functions.columns import is_distinct_from
from plinth.functions.money import subtract_amount, coalesce_zero
from plinth.ledger.progress import (
    ALLOCATED_WATERMARK,
    HANDLED_RECEIPTS,
    POSTED_WATERMARK,
    STREAMED,
    get_posted_receipts,
)
from plinth.ledger.totals import with_received, with_total_paid
from plinth.operators.joins import (
    flag_present,
    lookup,
    make_key_pruner,
    prefilter_for_join,
    union_all,
)
from plinth.sources.schemas import ALLOCATION_TABLE, PAYMENTS
from plinth.sources.snapshots import SHORTCUT, Tables, Transaction

# Change log of receipts that differed from their handled values in each export, with signed deltas.
RECEIPT_CHANGES = "receipt_changes"

ADDED = "added"
WITHDRAWN = "withdrawn"
CORRECTED = "corrected"

_RECEIPTS_COMPARED_MARKER = f"{SHORTCUT}receipts_compared"
_INSTALMENT_KEY = ["booking_id", "schedule_id"]


def diff_receipts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the differing receipts per booking, with their ``change`` type and signed ``delta``.

    Only ``amount`` and ``schedule_id`` are compared. A reassigned receipt is withdrawn from one
    booking and added to the other. The grouping key includes ``payment_id``, so a hot booking is
    spread across tasks and does not cause skew.
    """
    is_new = F.col("is_new")
    tagged_inputs = (
        df.select(
            "booking_id",
            "payment_id",
            "schedule_id",
            "amount",
            F.lit(flag).alias("is_new"),
        )
        for df, flag in ((before, False), (after, True))
    )
    value_aggregates = (
        F.max(F.when(condition, F.col(name))).alias(f"{prefix}_{name}")
        for prefix, condition in (("old", ~is_new), ("new", is_new))
        for name in ("amount", "schedule_id")
    )
    is_modified = is_distinct_from("old_amount", F.col("new_amount"))
    is_modified |= is_distinct_from("old_schedule_id", F.col("new_schedule_id"))
    change_type = F.when(F.min(is_new), ADDED).when(~F.max(is_new), WITHDRAWN)
    return (
        union_all(tagged_inputs)
        .groupBy("booking_id", "payment_id")
        .agg(change_type.alias("change"), *value_aggregates)
        .withColumn("change", F.coalesce("change", F.when(is_modified, CORRECTED)))
        .filter(F.col("change").isNotNull())
        .withColumn(
            "delta",
            subtract_amount(coalesce_zero("new_amount"), coalesce_zero("old_amount")),
        )
    )


def retract_changed_receipts(tx: Transaction) -> None:
    """Step: after a new export, retract each booking's receipts from its first change onwards."""
    already_compared, tx.marks[_RECEIPTS_COMPARED_MARKER] = (
        _RECEIPTS_COMPARED_MARKER in tx.marks,
        1,
    )
    if already_compared or HANDLED_RECEIPTS not in tx:
        return
    changes = diff_receipts(_get_handled_stored_receipts(tx), tx["payments"])
    export_no = F.lit(count_ingested_exports(tx, PAYMENTS))
    changes = tx.append_now(RECEIPT_CHANGES, changes.withColumn("export_no", export_no))
    to_retract = tx.stage(_get_handled_receipts_from(tx, changes).distinct())
    if not to_retract.isEmpty():
        retract_receipts(tx, to_retract)


def wind_back(tx: Transaction, receipts: DataFrame) -> None:
    """Step: retract ``receipts`` and all later receipts for the same bookings.

    ``receipts`` has the columns ``booking_id`` and ``payment_id``. The next posting run reprocesses
    any retracted receipts that are in the payments table.
    """
    to_retract = tx.stage(
        _get_handled_receipts_from(tx, receipts).unionByName(receipts).distinct()
    )
    if not to_retract.isEmpty():
        retract_receipts(tx, to_retract)
        for watermark_key in POSTED_WATERMARK, ALLOCATED_WATERMARK:
            tx.marks.pop(watermark_key, None)


def retract_receipts(tx: Transaction, receipts: DataFrame) -> None:
    """Step: reverse the allocation and posting of ``receipts``.

    The receipts must be the latest for their bookings. An instalment that loses an allocation is
    reopened, unless it has become Overdue or Cancelled.
    """
    prune_to_affected = make_key_pruner(receipts, "booking_id")
    allocations = prune_to_affected(tx[ALLOCATION_TABLE.name])
    allocations = flag_present(allocations, receipts, "payment_id", "undone")
    reopened = _compute_reopened_statuses(
        prune_to_affected(tx["payment_schedules"]), allocations
    )
    tx.update("payment_schedules", tx.stage(reopened), _INSTALMENT_KEY)
    for table_name in ALLOCATION_TABLE.name, HANDLED_RECEIPTS:
        tx.delete(table_name, receipts, "payment_id")

    if "posted_amount" in tx["bookings"].columns:
        bookings = receipts.select("booking_id").distinct()
        remaining_receipts = tx.stage(prune_to_affected(get_posted_receipts(tx)))
        totals = with_received(
            with_total_paid(bookings, remaining_receipts), remaining_receipts
        )
        totals = totals.select(
            "booking_id", "total_paid", F.col("received").alias("posted_amount")
        )
        tx.update("bookings", tx.stage(totals))


def _get_handled_receipts_from(tables: Tables, receipts: DataFrame) -> DataFrame:
    """Return each booking's handled receipts, starting at its lowest id in ``receipts``."""
    first_changes = receipts.groupBy("booking_id").agg(
        F.min("payment_id").alias("first_change")
    )
    handled = prefilter_for_join(
        _get_handled_stored_receipts(tables), receipts, "booking_id"
    )
    handled = lookup(handled, first_changes, "booking_id", how="inner")
    return handled.filter("payment_id >= first_change").select(
        "booking_id", "payment_id"
    )


def _get_handled_stored_receipts(tables: Tables) -> DataFrame:
    """Return handled receipts, excluding stream-only ones so they are not treated as withdrawn."""
    handled = tables[HANDLED_RECEIPTS]
    is_streamed = F.col("stage") == STREAMED
    exported_since = handled.filter(is_streamed).join(
        tables["payments"], "payment_id", "left_semi"
    )
    return handled.filter(~is_streamed).unionByName(exported_since)


def _compute_reopened_statuses(
    instalments: DataFrame, allocations: DataFrame
) -> DataFrame:
    original_status = F.min_by("status_before", "payment_id")
    status = F.when(F.bool_and("undone"), original_status).otherwise(
        Instalment.PARTIALLY_PAID
    )
    reopenable = instalments.filter(
        F.col("status").isin(*Instalment.OPEN, Instalment.PAID)
    )
    return (
        allocations.groupBy(_INSTALMENT_KEY)
        .agg(F.when(F.bool_or("undone"), status).alias("status"))
        .filter(F.col("status").isNotNull())
        .join(reopenable, _INSTALMENT_KEY, "left_semi")
    )
