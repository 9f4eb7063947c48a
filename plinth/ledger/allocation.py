"""First-in-first-out (FIFO) allocation of receipts to instalments.

Within a booking, receipts are ordered by arrival and open instalments by number. Running sums give
each a cumulative amount range, and the amount allocated from a receipt to an instalment is the
overlap of their ranges. This needs only two running sums and a range join, with no iteration.

Only positive receipts that are not directed at a specific instalment are allocated. Any surplus
stays unallocated, and refunds do not reverse allocations.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Instalment
from plinth.functions.money import MONEY
from plinth.ledger import progress
from plinth.ledger.retraction import retract_changed_receipts
from plinth.operators.joins import make_key_pruner
from plinth.operators.merge import conform_to_schema
from plinth.operators.timeline import Timeline
from plinth.session import run_concurrently
from plinth.sources.schemas import ALLOCATION_TABLE
from plinth.sources.snapshots import Source, Transaction, open_tables
from plinth.warehouse import Warehouse

ALLOCATIONS = ALLOCATION_TABLE.name


def is_allocatable() -> Column:
    """Return whether a receipt is eligible for allocation to open instalments."""
    return F.col("schedule_id").isNull() & (F.col("amount") > 0)


def _instalment_status(is_fully_paid: Column) -> Column:
    return F.when(is_fully_paid, Instalment.PAID).otherwise(Instalment.PARTIALLY_PAID)


def match_receipts_to_instalments(
    timeline: Timeline, receipts: DataFrame, instalments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join receipts to instalments on overlapping cumulative amount ranges.

    A receipt's range has length ``to_allocate`` and ends at ``funds``, the booking's running total.
    An instalment's range has length ``open_amount`` and runs from ``starts_at`` to ``ends_at``.
    Ranges must be non-empty. Adds ``allocated_amount``, the instalment's balance before the
    allocation (``open_before``) and its status afterwards (``schedule_status``).
    """
    receipts = receipts.withColumn(
        "funds_before", F.col("funds") - F.col("to_allocate")
    )
    start = F.greatest("funds_before", "starts_at")
    end = F.least("funds", "ends_at")
    allocated = F.when(F.col("starts_at").isNotNull(), end - start)
    open_before = F.col("open_amount") - (start - F.col("starts_at"))
    is_fully_paid = F.col("allocated_amount") == F.col("open_before")
    ranges_overlap = F.expr("funds_before < ends_at AND starts_at < funds")
    return (
        timeline.join(receipts, instalments, how, on=ranges_overlap)
        .withColumns(
            {
                "allocated_amount": allocated.cast(MONEY),
                "open_before": open_before.cast(MONEY),
            }
        )
        .withColumn("schedule_status", _instalment_status(is_fully_paid))
    )


def queued(timeline: Timeline, instalments: DataFrame) -> DataFrame:
    """Add cumulative ranges to open instalment balances for ``match_receipts_to_instalments``."""
    columns = ("booking_id", "schedule_id", "instalment_no", "due_date", "open_amount")
    instalments = instalments.select(*columns, F.col("status").alias("status_before"))
    return _with_cumulative_ranges(timeline.copy(instalments), timeline.partition)


def _with_cumulative_ranges(
    instalments: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Add each instalment's range. Bookings have few instalments, so a plain window suffices."""
    running_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("instalment_no", "schedule_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return instalments.withColumn(
        "ends_at", F.sum("open_amount").over(running_window)
    ).withColumn("starts_at", F.col("ends_at") - F.col("open_amount"))


def compute_open_balances(
    schedules: DataFrame,
    allocations: DataFrame | None = None,
    statuses: Sequence[str] = Instalment.OPEN,
) -> DataFrame:
    """Return instalments in ``statuses`` with a positive ``open_amount`` (due minus allocated)."""
    instalments = schedules.filter(F.col("status").isin(*statuses))
    open_amount = F.col("due_amount")
    if allocations is not None:
        totals = allocations.groupBy("schedule_id").agg(
            F.sum("allocated_amount").alias("_taken")
        )
        instalments = instalments.join(totals, "schedule_id", "left")
        open_amount = (open_amount - F.coalesce("_taken", F.lit(0))).cast(MONEY)
    return (
        instalments.withColumn("open_amount", open_amount)
        .filter("open_amount > 0")
        .drop("_taken")
    )


def allocate(payments: DataFrame, instalments: DataFrame) -> DataFrame:
    """Allocate ``payments`` to ``instalments``, returning one row per receipt-instalment pair.

    ``instalments`` is the output of ``compute_open_balances``.
    """
    timeline = Timeline(payments, ["booking_id"], ["payment_id"])
    receipts = payments.filter(is_allocatable()).select(
        "booking_id", "payment_id", "payment_date", F.col("amount").alias("to_allocate")
    )
    receipts = timeline.running(
        timeline.slice(receipts), sums={"funds": F.col("to_allocate")}
    )
    return match_receipts_to_instalments(
        timeline, receipts, queued(timeline, instalments)
    )


def compute_instalment_statuses(allocations: DataFrame) -> DataFrame:
    """Return the new ``status`` of each instalment in ``allocations``."""
    status = _instalment_status(F.bool_or(F.col("schedule_status") == Instalment.PAID))
    return allocations.groupBy("booking_id", "schedule_id").agg(status.alias("status"))


def with_allocated_amount(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the total amount each instalment would receive if ``payments`` were allocated.

    The result depends only on each booking's total, so receipts are aggregated without sorting.
    """
    receipts = payments.filter(is_allocatable())
    funds = receipts.groupBy("booking_id").agg(F.sum("amount").alias("funds"))
    is_payable = F.col("status").isin(*Instalment.OPEN) & (F.col("due_amount") > 0)
    open_amount = F.when(is_payable, F.col("due_amount")).otherwise(0)
    available_funds = F.greatest(F.col("funds") - F.col("starts_at"), F.lit(0))
    return (
        _with_cumulative_ranges(
            schedules.withColumn("open_amount", open_amount), ["booking_id"]
        )
        .join(funds, "booking_id", "left")
        .withColumn(
            "allocated_amount", F.least(available_funds, "open_amount").cast(MONEY)
        )
        .drop("funds", "open_amount", "starts_at", "ends_at")
    )


def to_allocation_rows(tx: Transaction, pairs: DataFrame) -> DataFrame:
    """Conform the output of ``match_receipts_to_instalments`` to the allocation table schema."""
    return conform_to_schema(pairs, ALLOCATION_TABLE.schema, ALLOCATION_TABLE, tx.now)


def allocate_batch(tx: Transaction, payments: DataFrame, stage: str) -> DataFrame:
    """Step: allocate receipts to the remaining open balances and return the appended rows.

    Receipts already allocated by any job or stream are skipped. The rest are recorded at ``stage``.
    """
    payments = progress.filter_unposted(tx, payments).filter("NOT allocated")
    stored_tables = [tx["payment_schedules"]]
    if ALLOCATIONS in tx:
        stored_tables = map(
            make_key_pruner(payments, "booking_id"), [*stored_tables, tx[ALLOCATIONS]]
        )
    pairs = allocate(payments, compute_open_balances(*stored_tables))
    progress_rows = progress.to_stage_rows(payments, F.lit(stage))
    writes = (
        partial(tx.append_now, ALLOCATIONS, to_allocation_rows(tx, pairs)),
        partial(tx.append_now, progress.HANDLED_RECEIPTS, progress_rows),
    )
    return run_concurrently(tx.spark, writes)[0]


def allocate_new_payments(tx: Transaction, through: int | None = None) -> DataFrame:
    """Step: run ``allocate_batch`` on new and corrected stored receipts, up to id ``through``."""
    retract_changed_receipts(tx)
    payments = progress.consume_receipts_since(
        tx, progress.ALLOCATED_WATERMARK, through
    )
    return allocate_batch(tx, payments, progress.ALLOCATED)


def allocate_fifo(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Allocate each receipt to its booking's open instalments and return the allocation table."""
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        allocate_new_payments, as_of=as_of
    )
    return snapshot[ALLOCATIONS].select(
        "payment_id", "schedule_id", "booking_id", "instalment_no", "allocated_amount"
    )


def allocate_new_receipts(warehouse: Warehouse, as_of: date = AS_OF) -> DataFrame:
    """Incrementally allocate the receipts that arrived since the last run.

    Returns only the new rows, each with the instalment's open balance before the allocation.
    """
    appended = []
    warehouse.run(lambda tx: appended.append(allocate_new_payments(tx)), as_of=as_of)
    return appended[0].select(
        "payment_id", "schedule_id", "booking_id", "open_before", "allocated_amount"
    )


def schedule_open_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outstanding balance of each open instalment after allocating receipts."""
    tables = open_tables(spark, source)
    instalments = tables["payment_schedules"].filter(
        F.col("status").isin(*Instalment.OPEN)
    )
    has_allocation = F.col("allocated_amount") > 0
    return (
        with_allocated_amount(instalments, tables["payments"])
        .select(
            "schedule_id",
            "booking_id",
            "instalment_no",
            "due_amount",
            "allocated_amount",
            (F.col("due_amount") - F.col("allocated_amount"))
            .cast(MONEY)
            .alias("open_amount"),
            F.when(has_allocation, Instalment.PARTIALLY_PAID)
            .otherwise(F.col("status"))
            .alias("status"),
        )
        .filter("open_amount > 0")
    )
