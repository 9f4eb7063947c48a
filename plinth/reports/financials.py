"""Dashboard datasets of demand, receipts and balance per booking.

Some datasets show the live sum of receipts and some the cached total; ``plinth.ledger.totals``
explains the difference. Cancelled bookings are included, balances can be negative and
percentages can exceed 100.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Agreement, Instalment
from plinth.functions.money import (
    format_indian_number,
    subtract_amount,
    percent_of_price,
    percent_paid,
    total,
)
from plinth.ledger.totals import with_cached_total, with_received
from plinth.sources.snapshots import Source, Tables, open_tables

NO_AGREEMENT = "Not Created"


def demand_columns(demand_col: str, received_col: str) -> list[Column]:
    """Return the demand, received, balance and percentage columns shared by most datasets."""
    return [
        F.col(demand_col).alias("total_demand"),
        F.col(received_col).alias("total_received"),
        subtract_amount(demand_col, received_col).alias("total_balance"),
        percent_paid(received_col, demand_col).alias("received_percent"),
    ]


def with_project_and_unit(
    bookings: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the name of each booking's own project, and its unit's number, parking and status."""
    projects = tables["projects"].select("project_id", "project_name")
    units = tables["units"].select(
        "unit_id", "unit_number", "parking_code", F.col("status").alias("unit_status")
    )
    return bookings.join(units, "unit_id", how).join(projects, "project_id", how)


def _with_agreement(bookings: DataFrame, tables: Tables) -> DataFrame:
    agreements = tables["agreements"].select(
        "booking_id", "agreement_id", "agreement_status"
    )
    return bookings.join(agreements, "booking_id", "left")


def unit_financial_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking's amount paid and balance, using the live sum of its receipts."""
    tables = open_tables(spark, source)
    bookings = with_received(tables["bookings"], tables["payments"])
    return with_project_and_unit(bookings, tables).select(
        "project_name",
        "unit_number",
        "booking_code",
        *demand_columns("booking_price", "received"),
    )


def outstanding_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live balance of every booking, including settled and cancelled ones."""
    tables = open_tables(spark, source)
    return with_received(tables["bookings"], tables["payments"]).select(
        "booking_id",
        "unit_id",
        F.col("booking_price").alias("total_price"),
        F.col("received").alias("paid_amount"),
        subtract_amount("booking_price", "received").alias("balance"),
    )


def unit_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking's demand, cached receipts and balance, with unit, buyer and agreement."""
    tables = open_tables(spark, source)
    bookings = _with_agreement(with_cached_total(tables["bookings"], tables), tables)
    return (
        with_project_and_unit(bookings, tables)
        .join(tables["buyers"].select("client_id", "client_name"), "client_id")
        .select(
            "booking_id",
            "booking_code",
            "project_name",
            "unit_number",
            "client_name",
            "parking_code",
            *demand_columns("booking_price", "total_paid"),
            "agreement_status",
            "unit_status",
        )
    )


def current_due_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return all open instalments regardless of due date. Those marked overdue are not open."""
    schedules = open_tables(spark, source)["payment_schedules"]
    return schedules.filter(F.col("status").isin(*Instalment.OPEN)).select(
        "booking_id",
        "instalment_no",
        "milestone_name",
        "due_date",
        "due_amount",
        "status",
        "last_reminder_sent_at",
    )


def join_open_instalments(
    financials: DataFrame, open_instalments: DataFrame
) -> DataFrame:
    """Left join ``unit_financials`` to ``current_due_schedule`` on ``booking_id``."""
    return financials.join(open_instalments, "booking_id", "left").select(
        "project_name",
        "unit_number",
        "client_name",
        "parking_code",
        "unit_status",
        "agreement_status",
        "total_demand",
        "total_received",
        "total_balance",
        "received_percent",
        "instalment_no",
        "milestone_name",
        "due_date",
        "due_amount",
        F.col("status").alias("schedule_status"),
        "last_reminder_sent_at",
    )


def unit_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Join each booking's financials to its open instalments. Booking totals repeat on each row."""
    tables = open_tables(spark, source)
    return join_open_instalments(
        unit_financials(spark, tables), current_due_schedule(spark, tables)
    )


def _all_booking_financials(tables: Tables) -> DataFrame:
    """Return financials for all bookings, including those with no matching unit or project.

    ``received_percent`` is null when the price is 0.
    """
    bookings = _with_agreement(with_cached_total(tables["bookings"], tables), tables)
    return with_project_and_unit(bookings, tables, "left").withColumns(
        {
            "balance_amount": subtract_amount("booking_price", "total_paid"),
            "received_percent": percent_of_price("total_paid", "booking_price"),
        }
    )


def dashboard_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return every booking's amounts, both raw and as whole rupees with Indian digit grouping."""
    return _all_booking_financials(open_tables(spark, source)).select(
        "booking_id",
        "booking_code",
        F.when(F.col("project_name").isNotNull(), F.col("project_id")).alias(
            "project_id"
        ),
        "project_name",
        F.when(F.col("unit_number").isNotNull(), F.col("unit_id")).alias("unit_id"),
        "unit_number",
        F.col("booking_price").alias("booking_price_raw"),
        F.col("total_paid").alias("total_paid_raw"),
        F.col("balance_amount").alias("balance_amount_raw"),
        format_indian_number("booking_price", 0).alias("booking_price_display"),
        format_indian_number("total_paid", 0).alias("total_received_display"),
        format_indian_number("balance_amount", 0).alias("balance_amount_display"),
        "received_percent",
        "booking_status",
        F.coalesce("agreement_status", F.lit(Agreement.PENDING)).alias(
            "agreement_status"
        ),
    )


def agreement_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment progress and agreement status of every booking."""
    has_agreement = F.col("agreement_id").isNotNull()
    status = F.when(has_agreement, F.col("agreement_status")).otherwise(NO_AGREEMENT)
    return _all_booking_financials(open_tables(spark, source)).select(
        "booking_id",
        "booking_code",
        "project_name",
        "unit_number",
        "booking_price",
        "total_paid",
        "balance_amount",
        "received_percent",
        "agreement_id",
        status.alias("agreement_status"),
    )


def _receipts_by_unit_number(tables: Tables, *extra_group_keys: str) -> DataFrame:
    return (
        with_received(tables["bookings"], tables["payments"])
        .join(tables["units"].select("unit_id", "unit_number"), "unit_id")
        .groupBy("unit_number", *extra_group_keys)
        .agg(total("received").alias("total_received"))
    )


def received_by_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Sum receipts by unit number across all projects, largest total first."""
    return _receipts_by_unit_number(open_tables(spark, source)).orderBy(
        F.desc("total_received"), "unit_number"
    )


def demand_vs_received(spark: SparkSession, source: Source) -> DataFrame:
    """Compare demand with receipts by unit number and price, counting the price once per group."""
    return (
        _receipts_by_unit_number(open_tables(spark, source), "booking_price")
        .select("unit_number", *demand_columns("booking_price", "total_received"))
        .drop("received_percent")
        .orderBy("unit_number", "total_demand")
    )
