"""Receipt posting: allocate receipts, refresh paid totals, create agreements, complete bookings.

Status updates are last-write-wins, with no precedence between statuses. A receipt can therefore
reactivate a cancelled booking, and when several bookings share a unit, the last one written
determines the unit's status.

A receipt for an unknown booking is deferred until the booking arrives in an export. A receipt that
an export corrects or withdraws is retracted first.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking, Instalment, Unit
from plinth.functions.columns import last_non_null
from plinth.functions.money import TOTAL, coalesce_zero
from plinth.ledger import progress
from plinth.ledger.accounts import (
    build_stored_accounts,
    with_payment_effects,
    with_payment_sums,
    with_related_statuses,
)
from plinth.ledger.allocation import (
    ALLOCATIONS,
    to_allocation_rows,
    is_allocatable,
    compute_open_balances,
    match_receipts_to_instalments,
    queued,
    compute_instalment_statuses,
)
from plinth.ledger.retraction import retract_changed_receipts
from plinth.operators.joins import make_key_pruner
from plinth.operators.merge import with_added_columns
from plinth.operators.timeline import Timeline
from plinth.session import run_concurrently
from plinth.sources.schemas import AGREEMENTS, BOOKINGS
from plinth.sources.sequences import with_new_ids
from plinth.sources.snapshots import Source, Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

_EFFECT_COLUMNS = (
    "booking_id",
    "payment_id",
    "amount",
    "unit_id",
    "client_id",
    "received",
    "booking_status",
    "has_agreement",
    "paid_now",
    "earns",
    "completes",
)
_PAIR_COLUMNS = (
    "schedule_id",
    "instalment_no",
    "open_before",
    "status_before",
    "allocated_amount",
    "schedule_status",
)
_INSTALMENT_KEY = ["booking_id", "schedule_id"]


@dataclass(frozen=True)
class PostingResult:
    """The output of a posting run, for downstream steps in the same transaction.

    ``effects`` has one row per receipt. ``unit_writes`` has one row per updated unit, with its new
    ``status`` and the ``payment_id`` that set it.
    """

    effects: DataFrame
    allocations: DataFrame
    unit_writes: DataFrame


def _build_payment_timeline(payments: DataFrame) -> Timeline:
    return Timeline(payments, ["booking_id"], ["payment_id"])


def _with_running_sums(
    timeline: Timeline,
    payments: DataFrame,
    allocating: Column,
    *extra_columns: Column | str
) -> DataFrame:
    receipts = payments.select(
        "booking_id",
        "payment_id",
        "payment_date",
        "amount",
        F.col("schedule_id").isNull().alias("undirected"),
        F.when(allocating, F.col("amount")).alias("to_allocate"),
        *extra_columns,
    )
    return with_payment_sums(timeline, timeline.slice(receipts))


def _compute_receipt_effects(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    timeline = _build_payment_timeline(payments)
    receipts = _with_running_sums(timeline, payments, allocating=F.lit(False))
    return with_payment_effects(timeline.join(receipts, accounts))


def _compute_effects_and_allocations(
    accounts: DataFrame, balances: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute receipt effects and instalment allocations with a single shuffle and sort.

    A receipt's effects are repeated for each instalment it is allocated to. Exactly one row per
    receipt is flagged ``first``.
    """
    timeline = _build_payment_timeline(payments)
    needs_allocation = is_allocatable() & ~F.col("allocated")
    directed_at = F.col("schedule_id").alias("directed_at")
    receipts = _with_running_sums(
        timeline, payments, needs_allocation, directed_at, "listed"
    )
    effects = with_payment_effects(timeline.join(receipts, accounts, "left"))
    is_first_row = F.col("starts_at").isNull() | (
        F.col("starts_at") <= F.col("funds_before")
    )
    pairs = match_receipts_to_instalments(
        timeline, effects, queued(timeline, balances), "left"
    )
    output_columns = (*_EFFECT_COLUMNS, *_PAIR_COLUMNS, "directed_at", "listed")
    return pairs.select(*output_columns, is_first_row.alias("first"))


def aggregate_posting_results(effects: DataFrame) -> DataFrame:
    """Return one row per account with payments: its new totals and status-changing receipts.

    ``earned_by`` is the receipt that triggers the agreement, and ``earned_at`` is the paid total at
    that point. ``completed_by`` is the last receipt that leaves the booking fully paid.
    """
    payment_id = F.col("payment_id")
    qualifying_payment_id = F.when(F.col("earns") & ~F.col("has_agreement"), payment_id)
    return effects.groupBy("booking_id", "unit_id", "client_id").agg(
        (F.max("received") + F.sum("amount")).cast(TOTAL).alias("posted_amount"),
        last_non_null("paid_now", payment_id).alias("total_paid"),
        F.min(qualifying_payment_id).alias("earned_by"),
        F.min_by("paid_now", qualifying_payment_id).alias("earned_at"),
        F.max(F.when(F.col("completes"), payment_id)).alias("completed_by"),
    )


def _last_posted_status(qualified_status: str, completed_status: str) -> Column:
    """Return the last status posted for a booking. Completion wins if one receipt triggers both."""
    completed_last = F.col("completed_by") == F.greatest("earned_by", "completed_by")
    return F.when(completed_last, completed_status).when(
        F.col("earned_by").isNotNull(), qualified_status
    )


def _compute_unit_writes(results: DataFrame) -> DataFrame:
    payment_id = F.greatest("earned_by", "completed_by")
    status = _last_posted_status(Unit.READY_FOR_AGREEMENT, Unit.SOLD)
    return (
        results.filter(payment_id.isNotNull())
        .groupBy("unit_id")
        .agg(
            F.max_by(status, payment_id).alias("status"),
            F.max(payment_id).alias("payment_id"),
        )
    )


def _build_new_agreements(
    tx: Transaction, results: DataFrame, units: DataFrame
) -> DataFrame:
    qualified = results.filter(F.col("earned_by").isNotNull())
    agreements = with_new_ids(tx, AGREEMENTS, qualified, "earned_by")
    return agreements.join(units.select("unit_id", "unit_number"), "unit_id", "left")


def _compute_open_instalment_statuses(
    instalments: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return status changes from ``allocations``, skipping instalments that have since closed."""
    open_instalments = instalments.filter(F.col("status").isin(*Instalment.OPEN))
    previous_statuses = open_instalments.select(
        *_INSTALMENT_KEY, F.col("status").alias("before")
    )
    joined = compute_instalment_statuses(allocations).join(
        previous_statuses, _INSTALMENT_KEY
    )
    return joined.filter("status != before").drop("before")


def post_new_payments(tx: Transaction) -> PostingResult:
    """Step: post stored receipts that are unposted or have changed since they were posted."""
    retract_changed_receipts(tx)
    if "posted_amount" not in tx["bookings"].columns:
        total_columns = ("total_paid", "posted_amount")
        tx.replace(
            "bookings", with_added_columns(tx["bookings"], BOOKINGS, *total_columns)
        )
    payments = progress.filter_unposted(
        tx, progress.consume_receipts_since(tx, progress.POSTED_WATERMARK)
    )

    is_incremental = ALLOCATIONS in tx
    stored_tables = [
        tx["bookings"],
        tx["agreements"],
        tx["payment_schedules"],
        tx.get(ALLOCATIONS),
    ]
    bookings, agreements, instalments, prior_allocations = (
        map(make_key_pruner(payments, "booking_id"), stored_tables)
        if is_incremental
        else stored_tables
    )
    accounts = build_stored_accounts(bookings, agreements)
    balances = compute_open_balances(instalments, prior_allocations)
    posting_rows = tx.stage(
        _compute_effects_and_allocations(accounts, balances, payments)
    )

    receipts = posting_rows.filter("first")
    is_posted = F.col("has_agreement").isNotNull()
    has_allocation = F.col("schedule_id").isNotNull()
    # A deferred receipt with no allocations stays eligible, since its instalments may arrive later.
    stage = F.when(is_posted, progress.POSTED).when(has_allocation, progress.ALLOCATED)
    stage = stage.when(~F.col("listed"), progress.WAITING)
    handled = receipts.withColumns(
        {"stage": stage, "schedule_id": F.col("directed_at")}
    )
    effects = receipts.filter(is_posted).select(*_EFFECT_COLUMNS)
    allocations = to_allocation_rows(tx, posting_rows.filter(has_allocation))
    if is_incremental:
        statuses = _compute_open_instalment_statuses(
            instalments, prior_allocations.unionByName(allocations)
        )
        staging_tasks = (
            partial(tx.stage, df)
            for df in (aggregate_posting_results(effects), statuses)
        )
        results, statuses = run_concurrently(tx.spark, staging_tasks)
        units = make_key_pruner(results, "unit_id")(tx["units"])
    else:
        results, statuses = tx.stage(
            aggregate_posting_results(effects)
        ), compute_instalment_statuses(allocations)
        units = tx["units"]

    tx.append(
        progress.HANDLED_RECEIPTS, progress.to_stage_rows(handled, F.col("stage"))
    )
    tx.append(ALLOCATIONS, allocations)
    tx.append("agreements", _build_new_agreements(tx, results, units))
    tx.update("payment_schedules", statuses, _INSTALMENT_KEY)
    status = _last_posted_status(Booking.AGREEMENT_PENDING, Booking.COMPLETED).alias(
        "booking_status"
    )
    tx.update(
        "bookings", results.select("booking_id", "posted_amount", "total_paid", status)
    )
    unit_writes = _compute_unit_writes(results)
    tx.update("units", unit_writes.drop("payment_id"))
    return PostingResult(effects, allocations, unit_writes)


def create_due_agreements(tx: Transaction) -> None:
    """Step: create agreements for bookings that reached their threshold. Nothing else is posted."""
    accounts = build_stored_accounts(
        tx["bookings"].drop("posted_amount"), tx["agreements"]
    )
    candidates = accounts.filter(
        ~F.col("has_agreement") & F.col("threshold").isNotNull()
    )
    qualified = aggregate_posting_results(
        _compute_receipt_effects(candidates, tx["payments"])
    ).dropna(subset="earned_by")
    qualified = tx.stage(
        qualified.select("booking_id", "unit_id", "client_id", "earned_by", "earned_at")
    )

    tx.append("agreements", _build_new_agreements(tx, qualified, tx["units"]))
    origins = qualified.select("booking_id", "earned_by", "earned_at")
    tx.append(
        "agreement_origins", origins.toDF("booking_id", "payment_id", "total_paid")
    )
    pending_status = F.lit(Booking.AGREEMENT_PENDING).alias("booking_status")
    tx.update("bookings", qualified.select("booking_id", pending_status))
    ready_status = F.lit(Unit.READY_FOR_AGREEMENT).alias("status")
    tx.update("units", qualified.select("unit_id", ready_status).distinct())


def get_posted_bookings(tables: Tables) -> DataFrame:
    """Return a posted ledger's bookings with their ``allocated`` totals and related statuses."""
    allocated_totals = (
        tables[ALLOCATIONS]
        .groupBy("booking_id")
        .agg(F.sum("allocated_amount").alias("allocated"))
    )
    bookings = tables["bookings"].join(allocated_totals, "booking_id", "left")
    return with_related_statuses(
        bookings.withColumn("allocated", coalesce_zero("allocated")), tables
    )


def post_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Post all new receipts to the ledger, and return each booking's totals and statuses."""
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        post_new_payments, as_of=as_of
    )
    return get_posted_bookings(snapshot).select(
        "booking_id",
        "total_paid",
        "allocated",
        "booking_status",
        "agreement_status",
        "unit_status",
    )


def create_agreements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Create a Pending agreement for each booking whose paid total has reached its threshold.

    Returns the agreements created by this job, each with the receipt that triggered it.
    """
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        create_due_agreements, as_of=as_of
    )
    return (
        snapshot["agreements"]
        .join(snapshot["agreement_origins"], "booking_id")
        .select(
            "booking_id",
            "agreement_id",
            "client_id",
            "unit_number",
            "agreement_status",
            "payment_id",
            "total_paid",
        )
    )


def complete_paid_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the first receipt that leaves each booking fully paid, completing its unit's sale."""
    tables = open_tables(spark, source)
    zero = F.lit(0).cast(TOTAL)
    accounts = tables["bookings"].select(
        "booking_id",
        "unit_id",
        "booking_price",
        F.col("booking_status").alias("previous_status"),
        F.col("agreement_threshold_amount").alias("threshold"),
        zero.alias("received"),
        zero.alias("total_paid"),
    )
    return (
        _compute_receipt_effects(accounts, tables["payments"])
        .filter("completes")
        .groupBy("booking_id", "unit_id", "previous_status")
        .agg(
            F.min("payment_id").alias("payment_id"),
            F.min_by("payment_date", "payment_id").alias("payment_date"),
            F.min_by("paid_now", "payment_id").alias("total_paid"),
        )
    )
