"""Duplicate detection for unit bookings, payments and buyer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import PADDING, trim_chars
from plinth.ledger.totals import with_received
from plinth.operators.components import connected_components
from plinth.operators.joins import lookup
from plinth.operators.timeline import Timeline
from plinth.reports.inventory import BOOKING_RECENCY, active_bookings
from plinth.sources.snapshots import Source, open_tables

REKEYING_DAYS = 3

# A phone number, email or ID number shared by more buyers than this is treated as a placeholder.
MAX_KEY_HOLDERS = 10
PHONE_DIGITS = 10
MIN_DOCUMENT_LENGTH = 6


def double_booked_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active bookings of units that have more than one, ranked newest first."""
    tables = open_tables(spark, source)
    active = active_bookings(tables["bookings"])
    double_booked = (
        active.groupBy("unit_id")
        .agg(
            F.count("*").alias("active_bookings"),
            F.count_distinct("client_id").alias("distinct_clients"),
        )
        .filter("active_bookings > 1")
    )
    timeline = Timeline(active, ["unit_id"], BOOKING_RECENCY)
    ranked = timeline.running(timeline.slice(active), sums={"from_oldest": F.lit(1)})
    conflicting_bookings = timeline.join(ranked, double_booked)
    return with_received(conflicting_bookings, tables["payments"]).select(
        "booking_id",
        "unit_id",
        "client_id",
        (F.col("active_bookings") - F.col("from_oldest") + 1).alias("position"),
        "active_bookings",
        "distinct_clients",
        F.col("received").alias("paid_amount"),
    )


def suspected_duplicate_payments(
    spark: SparkSession, source: Source, days: int = REKEYING_DAYS
) -> DataFrame:
    """Return receipts within ``days`` days of the previous one with the same booking and amount."""
    payments = open_tables(spark, source)["payments"]
    timeline = Timeline(
        payments, ["booking_id", "amount"], ["payment_date", "payment_id"]
    )
    with_previous = timeline.running(
        timeline.slice(payments.filter("amount > 0")),
        previous={
            f"previous_{name}": F.col(name) for name in ("payment_id", "payment_date")
        },
    )
    days_apart = F.datediff("payment_date", "previous_payment_date")
    return with_previous.filter(days_apart <= days).select(
        "payment_id",
        "previous_payment_id",
        "booking_id",
        "amount",
        days_apart.alias("days_apart"),
    )


def extract_identity_keys(buyers: DataFrame) -> DataFrame:
    """Return valid, normalised phones, emails and ID numbers as ``client_id, kind, value`` rows."""
    phone = F.right(F.regexp_replace("phone", r"\D", ""), F.lit(PHONE_DIGITS))
    email = F.lower(trim_chars("email", PADDING))
    id_number = F.upper(trim_chars("id_number", PADDING))
    keys = F.array(
        F.when(F.length(phone) == PHONE_DIGITS, phone),
        F.when(email.contains("@"), email),
        F.when(F.length(id_number) >= MIN_DOCUMENT_LENGTH, id_number),
    )
    exploded = buyers.select("client_id", F.posexplode(keys).alias("kind", "value"))
    return exploded.filter(F.col("value").isNotNull())


def build_identity_edges(keys: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from the lowest client ID with a shared key to each buyer with it.

    This star topology avoids generating all pairs.
    """
    shared_keys = (
        keys.groupBy("kind", "value")
        .agg(F.count("*").alias("holders"), F.min("client_id").alias("a"))
        .filter(F.col("holders").between(2, MAX_KEY_HOLDERS))
    )
    matches = lookup(keys, shared_keys, "kind", "value", how="inner")
    return matches.select("a", F.col("client_id").alias("b"))


def buyer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster buyer records that are transitively linked by a shared phone, email or ID number."""
    buyers = open_tables(spark, source)["buyers"]
    clusters = connected_components(build_identity_edges(extract_identity_keys(buyers)))
    return buyers.join(
        clusters.withColumnRenamed("node", "client_id"), "client_id", "left"
    ).select(
        "client_id",
        F.coalesce("component", "client_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
