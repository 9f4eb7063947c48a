"""Domain constants for the ledger: statuses, event kinds and limits."""

from datetime import date, datetime, time, timezone

# Default business date for jobs. Batch jobs never read the system clock.
AS_OF = date(2025, 7, 1)
# First date in the ledger's history, used as the start date for month-end reports and models.
LEDGER_START = date(2019, 1, 1)

MAX_INSTALMENTS = 15
PAYMENT_TYPES = ("Self Transfer", "Loan")


class Project:
    """Statuses of a development project."""

    ACTIVE = "Active"
    COMPLETED = "Completed"
    ON_HOLD = "On Hold"
    ALL = (ACTIVE, COMPLETED, ON_HOLD)


class Unit:
    """Statuses of a unit (flat, shop or plot)."""

    AVAILABLE = "Available"
    HOLD = "Hold"
    RESERVED = "Reserved"
    READY_FOR_AGREEMENT = "Ready for Agreement"
    PAYMENT_COLLECTION = "Payment Collection"
    SOLD = "Sold"
    ALL = (AVAILABLE, HOLD, RESERVED, READY_FOR_AGREEMENT, PAYMENT_COLLECTION, SOLD)


class Booking:
    """Statuses of a booking. ``BOOKED`` means loaded but not yet opened."""

    BOOKED = "Booked"
    HOLDING = "Holding"
    AGREEMENT_PENDING = "Agreement Pending"
    PAYMENT_COLLECTION = "Payment Collection"
    COMPLETED = "Completed"
    CANCELLED = "Cancelled"
    ALL = (BOOKED, HOLDING, AGREEMENT_PENDING, PAYMENT_COLLECTION, COMPLETED, CANCELLED)


class Agreement:
    """Statuses of a sale agreement."""

    PENDING = "Pending"
    DONE = "Done"
    COMPLETED = "Completed"
    CANCELLED = "Cancelled"
    SIGNED = (DONE, COMPLETED)
    ALL = (PENDING, DONE, COMPLETED, CANCELLED)


class Instalment:
    """Statuses of an instalment. Only ``OPEN`` instalments receive payments or reminders."""

    PENDING = "Pending"
    PARTIALLY_PAID = "Partially Paid"
    PAID = "Paid"
    OVERDUE = "Overdue"
    CANCELLED = "Cancelled"
    OPEN = (PENDING, PARTIALLY_PAID)
    UNPAID = (*OPEN, OVERDUE)
    ALL = (PENDING, PARTIALLY_PAID, PAID, OVERDUE, CANCELLED)


class Event:
    """Event kinds in the change journal."""

    BOOKING = "booking"
    PAYMENT = "payment"
    DUE_DATE = "due_date"
    SWEEP = "sweep"
    BOOKING_STATUS = "booking_status"
    AGREEMENT_STATUS = "agreement_status"
    EDITS = (BOOKING_STATUS, AGREEMENT_STATUS)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on ``day``, which batch jobs use as their row timestamp."""
    return datetime.combine(day, time.min, timezone.utc)
