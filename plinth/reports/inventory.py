"""Unit inventory reports: availability, sales and current buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Booking, Unit
from plinth.functions.money import RATE, coalesce_zero, percent, percent_paid, total
from plinth.ledger.totals import TOTAL_COLUMNS, with_cached_total
from plinth.sources.snapshots import Source, open_tables

# The columns of ``active_bookings`` that order a unit's bookings from oldest to newest.
BOOKING_RECENCY = ("undated", "created_at", "booking_id")

# The four management reporting categories, mapped to their unit statuses.
CATEGORIES = {
    "Available": (Unit.AVAILABLE,),
    "Reserved": (Unit.HOLD, Unit.RESERVED),
    "Booked": (Unit.READY_FOR_AGREEMENT, Unit.PAYMENT_COLLECTION),
    "Sold": (Unit.SOLD,),
}

_BOOKING_COLUMNS = (
    "booking_id",
    "client_id",
    "booking_status",
    "booking_price",
    "total_paid",
    "created_at",
)


def active_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings with a non-null status other than Cancelled.

    Adds an ``undated`` flag so that bookings with a null ``created_at`` sort as the newest.
    """
    active = bookings.filter(F.col("booking_status") != Booking.CANCELLED)
    return active.withColumn("undated", F.col("created_at").isNull())


def latest_active_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest active booking for each unit."""
    tables = open_tables(spark, source)
    required_columns = {*_BOOKING_COLUMNS, *TOTAL_COLUMNS}
    booking = F.struct(
        *(name for name in tables["bookings"].columns if name in required_columns)
    )
    latest = (
        active_bookings(tables["bookings"])
        .groupBy("unit_id")
        .agg(F.max_by(booking, F.struct(*BOOKING_RECENCY)).alias("booking"))
        .select("unit_id", "booking.*")
    )
    return with_cached_total(latest, tables).select("unit_id", *_BOOKING_COLUMNS)


def unit_live_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every unit with its current booking, buyer, payment progress and agreement."""
    tables = open_tables(spark, source)
    agreements = tables["agreements"].select(
        "booking_id", "agreement_status", "agreement_date"
    )
    # Enrich the bookings first, so unbooked units do not go through two joins with null keys.
    enriched_bookings = (
        latest_active_booking(spark, tables)
        .join(agreements, "booking_id", "left")
        .join(tables["buyers"].select("client_id", "client_name"), "client_id", "left")
    )
    return (
        tables["units"]
        .join(enriched_bookings, "unit_id", "left")
        .join(tables["projects"].select("project_id", "project_name"), "project_id")
        .select(
            "project_name",
            "block_code",
            "floor_number",
            "unit_id",
            "unit_number",
            F.col("status").alias("unit_status"),
            "parking_code",
            "booking_id",
            "booking_status",
            "booking_price",
            "total_paid",
            percent_paid("total_paid", "booking_price").alias("payment_percent"),
            "client_name",
            "agreement_status",
            "agreement_date",
        )
    )


def inventory_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units in each status."""
    units = open_tables(spark, source)["units"]
    return units.groupBy("status").agg(F.count("*").alias("unit_count"))


def inventory_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units and sum their list value in the four management categories."""
    category = F.coalesce(
        *(
            F.when(F.col("status").isin(*statuses), name)
            for name, statuses in CATEGORIES.items()
        )
    )
    return (
        open_tables(spark, source)["units"]
        .groupBy(category.alias("category"))
        .agg(F.count("*").alias("unit_count"), total("total_price").alias("list_value"))
    )


def inventory_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, available and sold units of each project and block."""
    tables = open_tables(spark, source)
    return (
        tables["units"]
        .groupBy("project_id", "block_code")
        .agg(
            F.count("*").alias("total_units"),
            F.count_if(F.col("status") == Unit.AVAILABLE).alias("available_units"),
            F.count_if(F.col("status") == Unit.SOLD).alias("sold_units"),
        )
        .join(tables["projects"], "project_id")
        .select(
            "project_id",
            "block_code",
            "project_name",
            "total_units",
            "available_units",
            "sold_units",
            percent("available_units", "total_units")
            .cast(RATE)
            .alias("available_percent"),
        )
    )


def block_floor_board(spark: SparkSession, source: Source) -> DataFrame:
    """Return unit counts, booked value and amount paid for each floor of each block."""
    tables = open_tables(spark, source)
    counts = {
        "total_units": F.count("*"),
        "available_units": F.count_if(F.col("status") == Unit.AVAILABLE),
        "sold_units": F.count_if(F.col("status") == Unit.SOLD),
        "booked_units": F.count("booking_id"),
    }
    sums = {"booked_value": total("booking_price"), "total_paid": total("total_paid")}
    floors = (
        tables["units"]
        .join(latest_active_booking(spark, tables), "unit_id", "left")
        .groupBy("project_id", "block_code", "floor_number")
        .agg(*(expr.alias(name) for name, expr in (counts | sums).items()))
    )
    return (
        tables["blocks"]
        .join(tables["projects"].select("project_id", "project_name"), "project_id")
        .join(floors, ["project_id", "block_code"], "left")
        .fillna(0, list(counts))
        .select(
            "block_id",
            "floor_number",
            "project_name",
            "block_code",
            "total_floors",
            *counts,
            *(coalesce_zero(name).alias(name) for name in sums),
        )
    )
