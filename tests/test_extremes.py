"""Test the core jobs with boundary values: maximum amounts and IDs spanning the 64-bit range."""

from decimal import Decimal

import pytest

from plinth.catalog import JOBS, REPORTS
from plinth.statements import load_statement
from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql

MAX_AMOUNT = Decimal("9999999999.99")


def scale_to_int64_range(rows: list[dict], column: str) -> list[dict]:
    """Return ``rows`` with ``column`` scaled over most of the 64-bit range, preserving order."""
    values = sorted({row[column] for row in rows})
    step = 2**64 // (len(values) + 1)
    scaled = {value: rank * step - 2**63 for rank, value in enumerate(values)}
    return [row | {column: scaled[row[column]]} for row in rows]


def with_extremes(rows: list[dict], column: str, *extremes: Decimal) -> list[dict]:
    """Return ``rows`` with ``column`` set to each of ``extremes`` in one row out of every ten."""
    return [
        row | {column: extremes[n % 10]} if n % 10 < len(extremes) else row
        for n, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def extreme_dir(messy, tmp_path_factory) -> str:
    payments = with_extremes(
        messy["payments"], "amount", MAX_AMOUNT, MAX_AMOUNT, -MAX_AMOUNT
    )
    ledger_events = scale_to_int64_range(messy["ledger_events"], "seq")
    overrides = {
        "bookings": with_extremes(
            messy["bookings"], "booking_price", MAX_AMOUNT, Decimal("0.01")
        ),
        "payment_schedules": with_extremes(
            messy["payment_schedules"], "due_amount", MAX_AMOUNT
        ),
        "payments": scale_to_int64_range(payments, "payment_id"),
        "submissions": scale_to_int64_range(messy["submissions"], "seq"),
        "ledger_events": ledger_events,
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), **messy | overrides)


@pytest.mark.parametrize(
    "name",
    ["dashboard_master", "post_payments", "payment_intake", "booking_status_history"],
)
def test_boundary_values_do_not_overflow(spark, extreme_dir, name):
    result_df = (JOBS | REPORTS)[name](spark, extreme_dir)
    assert_same_rows(result_df, run_sql(extreme_dir, load_statement(name)))
