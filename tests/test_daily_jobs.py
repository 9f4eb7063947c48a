"""Test the nightly close, notification outboxes and publishing across interruptions and reruns."""

from datetime import date, timedelta

import pytest

from plinth import open_tables
from plinth.domain import start_of_day
from plinth.notify import outbox
from plinth.plans import nightly, publishing
from tests.builders import (
    agreement,
    booking,
    buyer,
    instalment,
    collect_by_key,
    payment,
    project,
    unit,
    write_tables,
)

TODAY = date(2026, 3, 10)


@pytest.fixture
def ledger(tmp_path) -> str:
    """Seed a ledger: booking 1 is signed, its receipt covers instalment 1; buyer 2 has no email."""
    due_dates = {
        n: TODAY + timedelta(days) for n, days in enumerate([2, -1, 0, 5, 6], start=1)
    }
    return write_tables(
        tmp_path / "seed",
        projects=[project(1)],
        units=[unit(1), unit(2)],
        buyers=[
            buyer(1, dob=date(1984, 2, 29)),
            buyer(2, email="", dob=date(1984, 2, 29)),
        ],
        bookings=[booking(1, booking_price=10**7), booking(2, client_id=2)],
        agreements=[agreement(1, "Done"), agreement(2, "Done")],
        payment_schedules=[
            *(
                instalment(1, n, "123456.5", due_date=due_date)
                for n, due_date in due_dates.items()
            ),
            instalment(1, 6, 100),
            instalment(2, 1, 100, due_date=TODAY),
        ],
        payments=[payment(1, 1, "123456.5")],
    )


def test_nightly_close_rerun_after_interruption_queues_reminders_once(
    spark, ledger, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")

    def queue_reminders_then_fail(tx):
        outbox.queue_reminders(tx)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "queue_reminders", queue_reminders_then_fail)
        nightly.nightly_close(spark, ledger, warehouse_dir, TODAY)

    for _ in range(2):
        schedules_df = nightly.nightly_close(spark, ledger, warehouse_dir, TODAY)
        assert collect_by_key(
            schedules_df, "schedule_id", "status", "last_reminder_sent_at"
        ) == {
            101: ("Paid", None),
            102: ("Overdue", None),
            103: ("Pending", start_of_day(TODAY)),
            104: ("Pending", start_of_day(TODAY)),
            105: ("Pending", None),
            106: ("Pending", None),
            201: ("Pending", None),
        }
    tables = open_tables(spark, warehouse_dir)
    assert set(collect_by_key(tables[outbox.REMINDER_OUTBOX], "schedule_id")) == {
        103,
        104,
    }
    assert tables["payment_allocations"].count() == 1

    next_day_reminders_df = outbox.daily_payment_reminders(
        spark, ledger, warehouse_dir, TODAY + timedelta(1)
    )
    assert collect_by_key(next_day_reminders_df, "schedule_id", "body") == {
        105: "Dear Buyer 1,\n\nThis is a reminder that your instalment 5 for booking BK1 of amount "
        "₹1,23,456.50 is due on 2026-03-16.\n\nPlease ignore if already paid.\n\nThank you."
    }


def test_leap_day_birthday_greeting_is_queued_once_and_only_on_feb_29(
    spark, ledger, tmp_path
):
    def run_greetings(run_date):
        warehouse_dir = str(tmp_path / "warehouse")
        messages_df = outbox.daily_birthday_greetings(
            spark, ledger, warehouse_dir, run_date, "100% Us"
        )
        return collect_by_key(messages_df, "client_id", "body")

    assert run_greetings(date(2027, 2, 28)) == run_greetings(date(2027, 3, 1)) == {}
    body = "Dear Buyer 1,\n\nWishing you a very Happy Birthday! 🎉\n\nWarm regards,\n100% Us"
    assert (
        run_greetings(date(2028, 2, 29))
        == run_greetings(date(2028, 2, 29))
        == {1: body}
    )


def test_republishing_replaces_sql_views(spark, ledger, tmp_path):
    session = spark.newSession()
    publish_dir = str(tmp_path / "published")
    publishing.publish_dashboard_datasets(session, ledger, publish_dir)
    assert session.sql("SELECT count(*) FROM unit_dashboard").first()[0] == 7

    totals_df = publishing.publish_dashboard_datasets(
        session, write_tables(tmp_path / "empty"), publish_dir
    )
    assert session.sql("SELECT count(*) FROM unit_dashboard").first()[0] == 0
    assert collect_by_key(totals_df, "dataset", "row_count", "control_total") == {
        view.name: (0, 0) for view in session.catalog.listTables()
    }
