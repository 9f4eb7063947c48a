"""Edits, cancellations and journal replay."""

from datetime import date

from plinth import Warehouse
from plinth.lifecycle import edits, replay
from tests import paper_ledger
from tests.builders import (
    agreement,
    booking,
    event,
    instalment,
    collect_by_key,
    template,
    unit,
    write_tables,
)


def test_replay_matches_reference_ledger(spark, messy, messy_dir):
    accounts, _ = paper_ledger.replay_journal(
        messy["ledger_events"], messy["schedule_templates"]
    )
    instalments = replay.replay_instalments(spark, messy_dir)
    columns = ("due_date", "due_amount", "allocated_amount", "status")
    assert collect_by_key(instalments, ("booking_id", "instalment_no"), *columns) == {
        (key, instalment_no): (inst.due_date, inst.due, inst.allocated, inst.status)
        for key, account in accounts.items()
        for instalment_no, inst in account.steps.items()
    }


def test_last_write_wins_regardless_of_previous_status(spark, tmp_path):
    terms = {
        "booking_price": 1000,
        "threshold_amount": 200,
        "schedule_template": "Rising",
    }
    seed_dir = write_tables(
        tmp_path,
        schedule_templates=template("Rising", 10, 20, 30, 40),
        ledger_events=[
            event(1, 1, "booking", **terms),
            event(2, 1, "payment", amount=1000),
            event(3, 1, "agreement_status", status="Done"),
            event(4, 2, "booking", **terms),
            event(5, 2, "payment", amount=100),
            event(6, 2, "booking_status", status="Cancelled"),
            event(7, 2, "payment", amount=100),
            event(8, 3, "booking", **terms),
            event(9, 3, "due_date", instalment_no=1, on_date=date(2025, 1, 1)),
            event(10, 3, "payment", amount=30),
            event(11, 3, "sweep", on_date=date(2025, 1, 2)),
            event(12, 3, "payment", amount=150),
        ],
    )
    states = replay.replay_booking_states(spark, seed_dir)
    assert collect_by_key(
        states, "booking_id", "booking_status", "agreement_status"
    ) == {
        1: ("Payment Collection", "Done"),
        2: ("Agreement Pending", "Pending"),
        3: ("Holding", None),
    }
    allocations = replay.replay_allocations(spark, seed_dir).filter("booking_id > 1")
    assert collect_by_key(allocations, "seq", "instalment_no", "allocated_amount") == {
        5: (1, 100),
        10: (1, 30),
        12: (2, 150),
    }


def write_double_booked_unit(folder, journal) -> str:
    return write_tables(
        folder,
        units=[unit(1, status="Sold")],
        bookings=[
            booking(1, remarks="kept"),
            booking(2, unit_id=1, booking_status="Completed"),
        ],
        agreements=[agreement(1, "Done"), agreement(2, "Pending")],
        payment_schedules=[instalment(1, 1, 100, status="Paid"), instalment(2, 1, 100)],
        ledger_events=journal,
    )


def collect_all_statuses(tables) -> tuple:
    return (
        collect_by_key(tables["bookings"], "booking_id", "booking_status"),
        collect_by_key(tables["agreements"], "booking_id", "agreement_status"),
        collect_by_key(tables["payment_schedules"], "booking_id", "status"),
        collect_by_key(tables["units"], "unit_id", "status"),
    )


def test_edits_apply_once_and_never_overwrite_newer_edits(spark, tmp_path):
    journal = [
        event(1, 1, "booking_status", status="Cancelled"),
        event(2, 2, "agreement_status", status="Done"),
        event(3, 1, "booking_status", status="Completed"),
        event(4, 1, "booking_status", status="Holding"),
    ]
    warehouse = Warehouse(spark, write_double_booked_unit(tmp_path, journal))
    events = warehouse.snapshot()["ledger_events"]
    warehouse.run(edits.merge_edits, events.filter("seq IN (1, 4)"))
    after = warehouse.run(edits.merge_edits, events)
    assert collect_by_key(after[edits.EDIT_LOG], "seq", "late") == {
        1: False,
        2: False,
        3: True,
        4: False,
    }
    assert collect_all_statuses(after) == (
        {1: "Holding", 2: "Payment Collection"},
        {1: "Cancelled", 2: "Done"},
        {1: "Cancelled", 2: "Pending"},
        {1: "Payment Collection"},
    )


def test_cancellation_releases_unit_sold_under_another_booking(spark, tmp_path):
    journal = [event(1, 1, "agreement_status", status="Cancelled")] * 2
    warehouse = Warehouse(spark, write_double_booked_unit(tmp_path, journal))
    events = warehouse.snapshot()["ledger_events"]
    warehouse.run(edits.cancel_bookings, events)
    after = warehouse.run(edits.cancel_bookings, events)
    assert collect_all_statuses(after) == (
        {1: "Cancelled", 2: "Completed"},
        {1: "Cancelled", 2: "Pending"},
        {1: "Cancelled", 2: "Pending"},
        {1: "Available"},
    )
    assert after["cancellation_log"].count() == 4
    assert collect_by_key(after["bookings"], "booking_id", "remarks") == {
        1: "kept",
        2: None,
    }
