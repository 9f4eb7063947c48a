"""Payment reminders and birthday greetings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Agreement, Booking, Instalment
from plinth.functions.money import format_indian_number
from plinth.functions.text import is_blank, format_message
from plinth.sources.parquet import BY_DUE_MONTH, month_partition_value
from plinth.sources.snapshots import (
    Source,
    Tables,
    Transaction,
    open_tables,
    read_pruned,
)
from plinth.warehouse import Warehouse

REMINDER_OUTBOX = "reminder_outbox"
BIRTHDAY_OUTBOX = "birthday_outbox"

REMINDER_DAYS = 5
DEFAULT_SENDER = "Sales Team"

# E-mail templates.
REMINDER_SUBJECT = "Payment Reminder - Instalment %s"
REMINDER_BODY = (
    "Dear %s,\n\n"
    "This is a reminder that your instalment %s for booking %s of amount ₹%s is due on %s.\n\n"
    "Please ignore if already paid.\n\n"
    "Thank you."
)
BIRTHDAY_SUBJECT = "Happy Birthday from Our Team!"
BIRTHDAY_BODY = "Dear %s,\n\nWishing you a very Happy Birthday! 🎉\n\nWarm regards,\n%s"


def instalments_to_remind(
    tables: Tables, as_of: date, days: int = REMINDER_DAYS
) -> DataFrame:
    """Return open instalments due within ``days`` that have not had a reminder.

    Only non-cancelled bookings with a signed agreement are included.
    """
    end_date = as_of + timedelta(days)
    months = range(month_partition_value(as_of), month_partition_value(end_date) + 1)
    upcoming = read_pruned(tables, "payment_schedules", BY_DUE_MONTH, months).filter(
        F.col("status").isin(*Instalment.OPEN)
        & F.col("last_reminder_sent_at").isNull()
        & F.col("due_date").between(as_of, end_date)
    )
    signed_agreements = tables["agreements"].filter(
        F.col("agreement_status") == Agreement.DONE
    )
    active_bookings = tables["bookings"].filter(
        F.col("booking_status") != Booking.CANCELLED
    )
    return (
        upcoming.join(signed_agreements.select("booking_id"), "booking_id")
        .join(
            active_bookings.select("booking_id", "booking_code", "client_id"),
            "booking_id",
        )
        .join(tables["buyers"].select("client_id", "client_name", "email"), "client_id")
        .select(
            "schedule_id",
            "instalment_no",
            "due_date",
            F.col("due_amount").alias("demand_amount"),
            "booking_code",
            "client_name",
            "email",
        )
    )


def build_reminder_messages(due_instalments: DataFrame) -> DataFrame:
    """Build a message for each row of ``instalments_to_remind`` whose buyer has an e-mail address.

    The message quotes the full instalment amount, even if it has been partially paid.
    """
    amount = format_indian_number("demand_amount", 2)
    body_args = ("client_name", "instalment_no", "booking_code", amount, "due_date")
    return due_instalments.filter(~is_blank("email")).select(
        "schedule_id",
        "due_date",
        "email",
        format_message(REMINDER_SUBJECT, "instalment_no").alias("subject"),
        format_message(REMINDER_BODY, *body_args).alias("body"),
    )


def build_birthday_messages(buyers: DataFrame, as_of: date, sender: str) -> DataFrame:
    """Build a greeting for each buyer with an e-mail address whose birthday falls on ``as_of``."""
    is_birthday = (F.month("dob") == as_of.month) & (F.dayofmonth("dob") == as_of.day)
    return buyers.filter(is_birthday & ~is_blank("email")).select(
        "client_id",
        "email",
        F.lit(BIRTHDAY_SUBJECT).alias("subject"),
        format_message(BIRTHDAY_BODY, "client_name", F.lit(sender)).alias("body"),
    )


def queue_reminders(tx: Transaction) -> None:
    """Step: queue the day's reminders and timestamp their instalments to prevent duplicates.

    Only the one or two affected due-month partitions are read and written.
    """
    messages = build_reminder_messages(instalments_to_remind(tx, tx.now.date()))
    audit_cols = {
        "last_reminder_sent_at": F.lit(tx.now),
        "queued_on": F.lit(tx.now.date()),
    }
    queued = tx.append_now(REMINDER_OUTBOX, messages.withColumns(audit_cols))
    key_cols = ["schedule_id", "due_date"]
    tx.partition("payment_schedules", BY_DUE_MONTH)
    tx.update(
        "payment_schedules", queued.select(*key_cols, "last_reminder_sent_at"), key_cols
    )


def queue_greetings(tx: Transaction, sender: str) -> None:
    """Step: queue the day's greetings, skipping buyers who already have one queued today."""
    today = tx.now.date()
    messages = build_birthday_messages(tx["buyers"], today, sender)
    if BIRTHDAY_OUTBOX in tx:
        messages = messages.join(
            get_queued_messages(tx, BIRTHDAY_OUTBOX, today), "client_id", "left_anti"
        )
    tx.append(BIRTHDAY_OUTBOX, messages.withColumn("queued_on", F.lit(today)))


def get_queued_messages(tables: Tables, outbox: str, day: date) -> DataFrame:
    """Return the messages queued on ``day``."""
    return tables[outbox].filter(F.col("queued_on") == day).drop("queued_on")


def due_reminders(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """List instalments due within five days that need a reminder, even if the buyer has no e-mail."""
    return instalments_to_remind(open_tables(spark, source), as_of)


def daily_payment_reminders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Queue a reminder for each instalment due within five days; return the day's outbox."""
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        queue_reminders, as_of=as_of
    )
    return get_queued_messages(snapshot, REMINDER_OUTBOX, as_of).drop("due_date")


def daily_birthday_greetings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    sender: str = DEFAULT_SENDER,
) -> DataFrame:
    """Queue a greeting for each buyer whose birthday it is; return the day's outbox."""
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        queue_greetings, sender, as_of=as_of
    )
    return get_queued_messages(snapshot, BIRTHDAY_OUTBOX, as_of)
