"""Rules for applying payments to bookings, shared by posting and journal replay.

An *account* is the state of a booking before the current batch of events:

* terms: ``unit_id``, ``client_id``, ``booking_price`` and ``threshold``;
* totals: ``received`` and ``total_paid``;
* statuses: ``booking_status``, ``has_agreement`` and ``agreement_status``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_true
from plinth.functions.money import TOTAL, coalesce_zero
from plinth.operators.merge import with_added_columns
from plinth.operators.timeline import Timeline
from plinth.sources.schemas import BOOKINGS
from plinth.sources.snapshots import Tables

ACCOUNT_TERM_COLUMNS = ("unit_id", "client_id", "booking_price", "threshold")


def build_stored_accounts(bookings: DataFrame, agreements: DataFrame) -> DataFrame:
    """Build the account for each stored booking. Totals are 0 until a receipt has been posted."""
    bookings = with_added_columns(bookings, BOOKINGS, "total_paid", "posted_amount")
    is_posted = F.col("posted_amount").isNotNull()
    return bookings.join(
        agreements.select("booking_id", "agreement_id", "agreement_status"),
        "booking_id",
        "left",
    ).select(
        "booking_id",
        "unit_id",
        "client_id",
        "booking_price",
        F.col("agreement_threshold_amount").alias("threshold"),
        coalesce_zero("posted_amount").alias("received"),
        coalesce_zero(F.when(is_posted, F.col("total_paid"))).alias("total_paid"),
        "booking_status",
        F.col("agreement_id").isNotNull().alias("has_agreement"),
        "agreement_status",
    )


def with_payment_sums(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Add running sums to events that have an ``amount`` and an ``undirected`` flag.

    For non-payment events, ``amount`` is null and ``undirected`` is false. ``to_allocate`` is the
    amount available for instalments, and ``funds`` is its running sum including the current event.
    """
    return timeline.running(
        events,
        sums={
            "paid_in": F.col("amount"),
            "refreshes": F.col("undirected").cast("int"),
            "funds": F.col("to_allocate"),
        },
    )


def with_payment_effects(events: DataFrame) -> DataFrame:
    """Add each payment's effects, based on its ``with_payment_sums`` and account columns.

    * ``paid_now``: ``total_paid`` as recalculated by this payment, or the existing value if no
      payment has recalculated it yet;
    * ``earns``: the payment qualifies the booking for an agreement, if it has none yet;
    * ``completes``: the booking is fully paid after this payment.

    Every payment is evaluated, not just the last, because a refund does not revert a status.
    """
    is_undirected = F.col("undirected")
    not_yet_refreshed = F.col("amount").isNotNull() & (F.col("refreshes") == 0)
    paid_now = F.when(is_undirected, F.col("received") + F.col("paid_in")).when(
        not_yet_refreshed, F.col("total_paid")
    )
    return (
        events.withColumn("paid_now", paid_now.cast(TOTAL))
        .withColumns(
            {
                "earns": is_true(F.col("paid_now") >= F.col("threshold")),
                "completes": is_undirected
                & (F.col("paid_now") >= F.col("booking_price")),
            }
        )
        .drop("paid_in", "refreshes")
    )


def with_related_statuses(bookings: DataFrame, tables: Tables) -> DataFrame:
    """Add each booking's ``agreement_status`` and ``unit_status``, or null if there is no match."""
    agreements = tables["agreements"].select("booking_id", "agreement_status")
    units = tables["units"].select("unit_id", F.col("status").alias("unit_status"))
    return bookings.join(agreements, "booking_id", "left").join(
        units, "unit_id", "left"
    )
