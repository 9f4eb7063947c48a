"""Status transitions as column expressions over a booking's ordered events.

Transitions depend on at most two pieces of prior state: whether an agreement exists, and whether
the booking is already cancelled. Both are running values, so a history of any length can be
replayed with window functions instead of row-by-row iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import Agreement, Booking, Event, Unit
from plinth.functions.columns import is_distinct_from, is_true, last_non_null
from plinth.operators.timeline import Timeline


def with_new_agreements(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Set ``creates`` on the first qualifying payment (``earns``) if no agreement exists yet.

    ``has_agreement`` is true for all subsequent events.
    """
    events = timeline.running(events, previous={"earned": F.when(F.col("earns"), True)})
    has_agreement = F.col("has_agreement") | F.col("earned").isNotNull()
    return events.withColumns(
        {"has_agreement": has_agreement, "creates": F.col("earns") & ~has_agreement}
    ).drop("earned")


def with_status_writes(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Derive the statuses that each event writes. ``events`` must include the account columns.

    Adds ``sets_booking``, ``sets_agreement`` and ``sets_unit``, null where nothing is written;
    the booking's ``status_before``; and ``cancels``, true if the event cancels the instalments.
    The flag columns ``opens``, ``creates`` and ``completes`` default to false when missing.
    """
    opens_booking, creates_agreement, completes_booking = (
        F.col(flag) if flag in events.columns else F.lit(False)
        for flag in ("opens", "creates", "completes")
    )
    kind, status = F.col("kind"), F.col("status")
    is_booking_edit = kind == Event.BOOKING_STATUS
    is_agreement_edit = (kind == Event.AGREEMENT_STATUS) & F.col("has_agreement")
    signs_agreement = is_agreement_edit & (status == Agreement.DONE)
    cancels_agreement = is_agreement_edit & (status == Agreement.CANCELLED)

    sets_booking = (
        F.when(opens_booking, Booking.HOLDING)
        .when(completes_booking, Booking.COMPLETED)
        .when(creates_agreement, Booking.AGREEMENT_PENDING)
        .when(signs_agreement, Booking.PAYMENT_COLLECTION)
        .when(cancels_agreement, Booking.CANCELLED)
        .when(is_booking_edit, status)
    )
    events = timeline.running(
        events.withColumn("sets_booking", sets_booking),
        previous={"status_before": F.col("sets_booking")},
    ).withColumn("status_before", F.coalesce("status_before", "booking_status"))

    cancels_booking = (
        is_booking_edit
        & (status == Booking.CANCELLED)
        & is_distinct_from("status_before", Booking.CANCELLED)
    )
    is_cancellation = is_true(cancels_agreement | cancels_booking)
    sets_agreement = (
        F.when(creates_agreement, Agreement.PENDING)
        .when(is_cancellation & F.col("has_agreement"), Agreement.CANCELLED)
        .when(is_agreement_edit, status)
    )
    sets_unit = (
        F.when(opens_booking, Unit.HOLD)
        .when(completes_booking, Unit.SOLD)
        .when(creates_agreement, Unit.READY_FOR_AGREEMENT)
        .when(signs_agreement, Unit.PAYMENT_COLLECTION)
        .when(is_cancellation, Unit.AVAILABLE)
    )
    return events.withColumns(
        {
            "cancels": is_cancellation,
            "sets_agreement": sets_agreement,
            "sets_unit": sets_unit,
        }
    )


def get_latest_unit_writes(writes: DataFrame) -> DataFrame:
    """Return each unit's latest ``status`` across bookings, with its ``booking_id`` and ``seq``."""
    return (
        writes.filter(F.col("sets_unit").isNotNull() & F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(
            last_non_null("sets_unit", "seq").alias("status"),
            F.max_by("booking_id", "seq").alias("booking_id"),
            F.max("seq").alias("seq"),
        )
    )
