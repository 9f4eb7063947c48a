"""Back-office pipelines: immediate posting of form entries, and the bulk import cycle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking, Instalment, Unit
from plinth.functions.money import MONEY, total
from plinth.intake.sheets import filter_accepted, take_forms
from plinth.intake.staging import compute_import_id, import_payments, import_schedules
from plinth.ledger.posting import PostingResult, post_new_payments, get_posted_bookings
from plinth.ledger.schedules import sweep_overdue
from plinth.lifecycle.edits import merge_edits
from plinth.lifecycle.transitions import with_new_agreements
from plinth.operators.timeline import Timeline
from plinth.sources.schemas import BOOKING_SHEET, PAYMENT_SHEET
from plinth.sources.snapshots import Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

ENTRY_POSTINGS = "entry_postings"


def take_and_post(
    tx: Transaction, submissions: DataFrame
) -> tuple[DataFrame, PostingResult]:
    """Step: ingest entries and post the receipts, as if each entry were applied on arrival.

    Stored receipts that were never posted are posted too, ahead of the entries. Returns the
    accepted payment entries and the posting result.
    """
    outcomes = take_forms(tx, submissions)
    posting = post_new_payments(tx)

    # Posting ran last, but a booking entered after a unit's last receipt must put it back on hold.
    latest_holds = (
        filter_accepted(outcomes[BOOKING_SHEET])
        .groupBy("unit_id")
        .agg(F.max("seq").alias("held_at"))
    )
    receipts = filter_accepted(outcomes[PAYMENT_SHEET])
    rebooked_units = (
        posting.unit_writes.join(latest_holds, "unit_id")
        .join(receipts.select("payment_id", "seq"), "payment_id", "left")
        .filter("seq IS NULL OR seq < held_at")
    )
    tx.update(
        "units", rebooked_units.select("unit_id", F.lit(Unit.HOLD).alias("status"))
    )
    return receipts, posting


def receipt_outcomes(posting: PostingResult) -> DataFrame:
    """Return each posted receipt's allocated amount and its booking's state just after it."""
    timeline = Timeline(posting.effects, ["booking_id"], ["payment_id"])
    new_status = F.when(F.col("completes"), Booking.COMPLETED).when(
        F.col("creates"), Booking.AGREEMENT_PENDING
    )
    receipts = with_new_agreements(timeline, timeline.slice(posting.effects))
    allocation_totals = posting.allocations.groupBy("payment_id").agg(
        total("allocated_amount").alias("placed"),
        F.count_if(F.col("schedule_status") == Instalment.PAID).alias("filled"),
    )
    return (
        timeline.running(receipts, previous={"written_before": new_status})
        .join(allocation_totals, "payment_id", "left")
        .select(
            "payment_id",
            F.coalesce("placed", F.lit(0)).cast(MONEY).alias("allocated"),
            F.coalesce("filled", F.lit(0)).cast("int").alias("instalments_paid"),
            F.col("paid_now").alias("total_paid"),
            F.col("creates").alias("agreement_created"),
            F.coalesce(new_status, "written_before", "booking_status").alias(
                "booking_status"
            ),
        )
    )


def take_post_and_trace(tx: Transaction, submissions: DataFrame) -> None:
    """Step: run ``take_and_post`` and record the outcome of each entered receipt."""
    receipts, posting = take_and_post(tx, submissions)
    entries = receipts.select(
        "seq", "booking_code", "receipt_no", "amount", "payment_id"
    )
    entry_outcomes = entries.join(receipt_outcomes(posting), "payment_id")
    tx.append(ENTRY_POSTINGS, entry_outcomes.drop("payment_id"))


def intake_and_post(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest entries marked ready and post all receipts in one commit; return the entry postings."""
    submissions = open_tables(spark, data_dir)["submissions"]
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.run(take_post_and_trace, submissions, as_of=as_of)[ENTRY_POSTINGS]


def booking_summaries(tables: Tables) -> DataFrame:
    """Return each booking of a posted ledger with its totals, statuses and instalment counts."""
    count_exprs = {
        "instalments": F.count("*"),
        "paid_instalments": F.count_if(F.col("status") == Instalment.PAID),
        "overdue_instalments": F.count_if(F.col("status") == Instalment.OVERDUE),
        "cancelled_instalments": F.count_if(F.col("status") == Instalment.CANCELLED),
    }
    instalments = tables["payment_schedules"].groupBy("booking_id")
    return (
        get_posted_bookings(tables)
        .join(
            instalments.agg(*(expr.alias(name) for name, expr in count_exprs.items())),
            "booking_id",
            "left",
        )
        .select(
            "booking_id",
            "total_paid",
            "allocated",
            "booking_status",
            "agreement_status",
            "unit_status",
            *(
                F.coalesce(name, F.lit(0)).cast("int").alias(name)
                for name in count_exprs
            ),
        )
    )


def ledger_cycle(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Post, apply staff edits, load both bulk imports, post again and mark overdue instalments.

    Each of the six jobs commits separately and is idempotent, so an interrupted cycle can be
    rerun, and a rerun on unchanged input is a no-op. Returns a summary of each booking.
    """
    inputs = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    instalments = inputs["staging_payment_schedules"]
    receipts = inputs["staging_payments"]
    jobs = (
        (post_new_payments,),
        (merge_edits, inputs["ledger_events"]),
        (import_schedules, instalments, compute_import_id(instalments)),
        (import_payments, receipts, compute_import_id(receipts)),
        (post_new_payments,),
        (sweep_overdue,),
    )
    for job in jobs:
        snapshot = warehouse.run(*job, as_of=as_of)
    return booking_summaries(snapshot)
