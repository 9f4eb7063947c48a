"""Receivables reports for the collections and finance teams: balances, ageing, reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking, Instalment
from plinth.functions.columns import is_distinct_from
from plinth.functions.money import RATE, TOTAL, subtract_amount, percent, total
from plinth.ledger.allocation import (
    allocate,
    is_allocatable,
    compute_open_balances,
    with_allocated_amount,
)
from plinth.ledger.totals import with_received
from plinth.operators.timeline import Timeline
from plinth.sources.snapshots import Source, open_tables

# Ageing buckets, mapped to their inclusive upper bound in days past due.
AGEING_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "over_90"

DEBTORS_PER_PROJECT = 10


def receivables_ageing(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Sum unpaid instalments by project and ageing bucket."""
    tables = open_tables(spark, source)
    unpaid_instalments = tables["payment_schedules"].filter(
        F.col("status").isin(*Instalment.UNPAID)
    )
    not_cancelled = tables["bookings"].filter(
        is_distinct_from("booking_status", Booking.CANCELLED)
    )
    bucket = F.when(F.col("due_date").isNull(), "undated")
    for name, max_days in AGEING_BUCKETS.items():
        bucket = bucket.when(F.datediff(F.lit(as_of), "due_date") <= max_days, name)
    return (
        with_allocated_amount(unpaid_instalments, tables["payments"])
        .withColumn("unpaid", F.col("due_amount") - F.col("allocated_amount"))
        .filter("unpaid > 0")
        .join(not_cancelled.select("booking_id", "project_id"), "booking_id")
        .groupBy(
            "booking_id", "project_id", bucket.otherwise(OLDEST_BUCKET).alias("bucket")
        )
        .agg(F.count("*").alias("instalments"), F.sum("unpaid").alias("unpaid"))
        .groupBy("project_id", "bucket")
        .agg(
            F.sum("instalments").alias("instalment_count"),
            F.count("*").alias("booking_count"),
            total("unpaid").alias("open_amount"),
        )
    )


def booking_statement(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """List each booking's demands and receipts in date order, with a running balance."""
    tables = open_tables(spark, source)
    columns = ("booking_id", "entry_date", "entry_type", "entry_id", "amount")
    demands = (
        tables["payment_schedules"]
        .filter(is_distinct_from("status", Instalment.CANCELLED))
        .select("booking_id", "due_date", F.lit("demand"), "schedule_id", "due_amount")
    )
    receipts = tables["payments"].select(
        "booking_id", "payment_date", F.lit("receipt"), "payment_id", -F.col("amount")
    )
    entries = (
        demands.union(receipts).toDF(*columns).filter(F.col("entry_date") <= as_of)
    )

    # On the same day, 'demand' sorts before 'receipt'.
    timeline = Timeline(
        entries, ["booking_id"], ["entry_date", "entry_type", "entry_id"]
    )
    sums = {"line_no": F.lit(1), "balance": F.col("amount")}
    lines = timeline.running(timeline.slice(entries), sums)
    lines = timeline.join(lines, tables["bookings"].select("booking_id"))
    return lines.select(
        columns[0], "line_no", *columns[1:], F.col("balance").cast(TOTAL)
    )


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each booking's receipts, and compare its scheduled total with its price.

    ``received`` always equals ``directed + refunded + allocated + surplus``.
    """
    tables = open_tables(spark, source)
    facts = (
        tables["payments"]
        .select("booking_id", "schedule_id", "amount")
        .unionByName(
            tables["payment_schedules"].select("booking_id", "status", "due_amount"),
            True,
        )
        .unionByName(tables["bookings"].select("booking_id", "booking_price"), True)
    )
    is_directed = F.col("schedule_id").isNotNull()
    allocatable = total("amount", is_allocatable())
    due = total(
        "due_amount", F.col("status").isin(*Instalment.OPEN) & (F.col("due_amount") > 0)
    )
    return facts.groupBy("booking_id").agg(
        total("amount").alias("received"),
        total("amount", is_directed).alias("directed"),
        total("amount", ~is_directed & (F.col("amount") < 0)).alias("refunded"),
        F.least(allocatable, due).alias("allocated"),
        subtract_amount(allocatable, F.least(allocatable, due)).alias("surplus"),
        total("due_amount").alias("scheduled"),
        subtract_amount(F.max("booking_price"), total("due_amount")).alias(
            "schedule_gap"
        ),
    )


def instalment_settlement_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the settling receipt and days late for each instalment fully paid by allocation."""
    tables = open_tables(spark, source)
    is_settled = F.col("schedule_status") == Instalment.PAID
    return (
        allocate(tables["payments"], compute_open_balances(tables["payment_schedules"]))
        .groupBy("schedule_id", "booking_id", "due_date")
        .agg(
            F.max(F.when(is_settled, F.col("payment_id"))).alias("payment_id"),
            F.max(F.when(is_settled, F.col("payment_date"))).alias("settled_on"),
            F.count("*").alias("receipt_count"),
        )
        .filter(F.col("payment_id").isNotNull())
        .withColumn("days_late", F.datediff("settled_on", "due_date"))
    )


def refunds_due(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """List cancelled bookings with unrefunded payments. Cancellation does not trigger a refund."""
    tables = open_tables(spark, source)
    is_incoming = F.col("amount") > 0
    positive_balances = (
        tables["payments"]
        .groupBy("booking_id")
        .agg(
            total("amount", is_incoming).alias("paid_in"),
            total(-F.col("amount"), ~is_incoming).alias("refunded"),
            total("amount").alias("still_held"),
            F.max("payment_date").alias("last_payment_date"),
        )
        .filter("still_held > 0")
    )
    return (
        tables["bookings"]
        .filter(F.col("booking_status") == Booking.CANCELLED)
        .select("booking_id", "booking_code", "client_id")
        .join(positive_balances, "booking_id")
        .withColumn("days_idle", F.datediff(F.lit(as_of), "last_payment_date"))
    )


def top_debtors(
    spark: SparkSession, source: Source, count: int = DEBTORS_PER_PROJECT
) -> DataFrame:
    """Rank each project's top ``count`` buyers by amount owed, with their share of its debt."""
    tables = open_tables(spark, source)
    not_cancelled = tables["bookings"].filter(
        is_distinct_from("booking_status", Booking.CANCELLED)
    )
    debts = (
        with_received(not_cancelled, tables["payments"])
        .withColumn("balance", subtract_amount("booking_price", "received"))
        .filter("balance > 0")
        .groupBy("project_id", "client_id")
        .agg(F.count("*").alias("booking_count"), total("balance").alias("outstanding"))
    )
    # Spark applies the rank limit map-side first, which avoids shuffling a project to one task.
    rank_window = Window.partitionBy("project_id").orderBy(
        F.desc("outstanding"), "client_id"
    )
    project_debt = debts.groupBy("project_id").agg(
        total("outstanding").alias("project_debt")
    )
    return (
        debts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .join(project_debt, "project_id")
        .join(tables["buyers"].select("client_id", "client_name"), "client_id", "left")
        .select(
            "project_id",
            "position",
            "client_id",
            "client_name",
            "booking_count",
            "outstanding",
            percent("outstanding", "project_debt").cast(RATE).alias("share_percent"),
        )
    )
