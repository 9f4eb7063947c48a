"""Test additional reports and jobs on small datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from plinth.catalog import JOBS, REPORTS
from plinth.sources.schemas import PAYMENT_SHEET
from tests.builders import (
    agreement,
    booking,
    entry,
    event,
    instalment,
    payment,
    project,
    template,
    unit,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path_factory):
    """Provide a function that runs a report or job on the given tables and returns a set of rows."""

    def run(name: str, **tables) -> set[tuple]:
        input_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        rows = (REPORTS | JOBS)[name](spark, input_dir).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run


def test_every_booking_gets_schedule_or_rejection_reason(result):
    template_names = ["Rebate", "Rebate", "rebate", "Short", "Early", ""]
    prices = [100, 9_000_000_000, 1, 1, 1, 1]
    tables = {
        "schedule_templates": [
            *template("Rebate", 150, -50),
            *template("Short", "99.99", first=0),
            *template("Early", 100, first=0),
        ],
        "bookings": [
            booking(n, schedule_template=name, booking_price=price)
            for n, (name, price) in enumerate(zip(template_names, prices))
        ],
    }
    errors = {
        (1, "Rebate", "Instalment too large for template Rebate"),
        (2, "rebate", "Schedule template rebate does not exist"),
        (3, "Short", "Total percentage for template Short is not 100"),
        (4, "Early", "Invalid step in template Early"),
    }
    assert result("validate_templates", **tables) == {(0, "Rebate", None), *errors}
    assert result("generate_schedules", **tables) == {
        (0, 1, "M1", None, 150, "Pending"),
        (0, 2, "M2", None, -50, "Pending"),
    }
    reasons = {(row[0], *row[3:]) for row in result("unplanned_bookings", **tables)}
    assert reasons == {(5, "", "No schedule template"), *errors}


def test_receipts_determine_open_balance_cached_total_and_completion(result):
    amounts = [150, 900, -100, 60, -500, 7]
    tables = {
        "bookings": [
            booking(1, booking_status="Cancelled"),
            booking(2, booking_price=0),
        ],
        "payments": [
            payment(n, 1, amount, schedule_id=103 if amount in (900, 7) else None)
            for n, amount in enumerate(amounts)
        ],
        "payment_schedules": [
            instalment(1, 1, 100),
            instalment(1, 2, 50, status="Overdue"),
            instalment(1, 3, 300),
            instalment(1, 4, 400),
            instalment(1, 5, 0),
        ],
    }
    assert result("schedule_open_balance", **tables) == {
        (103, 1, 3, 300, 110, 190, "Partially Paid"),
        (104, 1, 4, 400, 0, 400, "Pending"),
    }
    assert result("refresh_total_paid", **tables) == {(1, 510, 517, 7), (2, 0, 0, 0)}
    expected_completion = (1, 1, "Cancelled", 3, date(2025, 1, 1), 1010)
    assert result("complete_paid_bookings", **tables) == {expected_completion}


def test_reports_missing_due_dates_and_cell_parse_results(result):
    base_row = {"booking_code": " bk1", "instalment_no": 99}
    staged_rows = [
        base_row | {"line_no": n, "due_date": None if n else date(2025, 1, 1)}
        for n in range(3)
    ]
    assert result("staged_missing_due_date", staging_payment_schedules=staged_rows) == {
        (n, " bk1", 99, *[None] * 7) for n in (1, 2)
    }
    cells = {"amount": "12,34,567.505/-", "basic_amount": "Rs 5", "gst_amount": "1e10"}
    cells |= {"payment_date": "\t2/9/2024", "dob": "2025-02-30"}
    assert result(
        "type_sheet_cells", submissions=[entry(1, PAYMENT_SHEET, **cells)]
    ) == {
        (1, "amount", Decimal("1234567.51"), None, "ok"),
        (1, "basic_amount", 0, None, "unreadable"),
        (1, "gst_amount", None, None, "too_large"),
        (1, "payment_date", None, date(2024, 2, 9), "ok"),
        (1, "dob", None, None, "unreadable"),
    }


def test_latest_write_across_bookings_determines_unit_status(result):
    events = [
        *(event(n, n, "booking", unit_id=1, booking_price=10) for n in (1, 2)),
        event(3, 2, "payment", amount=10),
        event(4, 1, "booking_status", status="Cancelled"),
        event(5, 2, "booking_status", status="Holding"),
    ]
    tables = {"ledger_events": events, "units": [unit(1), unit(2, status="Reserved")]}
    assert result("replay_unit_statuses", **tables) == {
        (1, "Available", 1, 4),
        (2, "Reserved", None, None),
    }


def test_summary_metrics_for_small_portfolio(result):
    unit_statuses = [
        "Available",
        "Hold",
        "Reserved",
        "Payment Collection",
        "Sold",
        "sold",
        None,
    ]
    agreement_statuses = ["Done", "Completed", "Cancelled", None, None, "Done"]
    tables = {
        "projects": [project(1)],
        "units": [
            unit(n, status=unit_statuses[n], total_price=n or None) for n in range(7)
        ],
        "agreements": [
            agreement(n, status) for n, status in enumerate(agreement_statuses)
        ],
        "bookings": [
            booking(1, booking_price=20000, booking_date=date(2025, 1, 31)),
            booking(
                2, booking_price=-5, booking_date=date(2025, 1, 1), booking_status=None
            ),
            booking(3, booking_status="Cancelled", booking_date=date(2025, 2, 1)),
            booking(9),
        ],
        "payments": [
            payment(1, 1, 301),
            payment(2, 1, -100),
            payment(3, 2, 1),
            payment(4, 77, 8),
        ],
    }
    assert result("unit_financial_summary", **tables) == {
        ("P1", "U1", "BK1", 20000, 201, 19799, Decimal("1.01")),
        ("P1", "U2", "BK2", -5, 1, -6, 0),
        ("P1", "U3", "BK3", 1000, 0, 1000, 0),
    }
    expected_counts = {("Done", 2), ("Completed", 1), ("Cancelled", 1), (None, 2)}
    assert result("agreement_summary", **tables) == expected_counts
    assert result("dashboard_kpi_cards", **tables) == {
        (210, 7, 1, 5, Decimal("71.43"), 6, 3, 50)
    }
    assert result("dashboard_kpi_cards") == {(0, 0, 0, 0, None, 0, 0, None)}
    assert result("inventory_categories", **tables) == {
        ("Available", 1, 0),
        ("Reserved", 2, 3),
        ("Booked", 1, 3),
        ("Sold", 1, 4),
        (None, 2, 11),
    }
    assert result("inventory_availability", **tables) == {
        (1, "A", "P1", 7, 1, 1, Decimal("14.29"))
    }
    assert result("booking_trends", **tables) == {
        (date(2025, 1, 1), 2, 19995),
        (None, 1, 1000),
    }
