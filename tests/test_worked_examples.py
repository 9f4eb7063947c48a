"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from plinth.catalog import REPORTS
from plinth.domain import AS_OF, start_of_day
from plinth.sources.schemas import CLIENT_SHEET
from tests.builders import (
    agreement,
    block,
    booking,
    buyer,
    entry,
    instalment,
    collect_by_key,
    payment,
    project,
    template,
    unit,
    write_tables,
)


@pytest.fixture
def given(spark, tmp_path):
    """Factory that writes tables, with a default project and buyer, and returns a report runner."""

    def make_report_runner(**tables):
        input_dir = write_tables(
            tmp_path, **{"projects": [project(1)], "buyers": [buyer(1)]} | tables
        )
        return lambda name: REPORTS[name](spark, input_dir)

    return make_report_runner


def test_dashboard_defaults_differ_for_zero_price_booking_without_agreement(given):
    zero_price_booking = booking(1, booking_price=0)
    run_report = given(
        units=[unit(1)], bookings=[zero_price_booking], payments=[payment(1, 1, 5)]
    )
    for name, expected in {
        "unit_financials": (0, None),
        "dashboard_master": (None, "Pending"),
        "agreement_dashboard": (None, "Not Created"),
    }.items():
        assert run_report(name).select(
            "received_percent", "agreement_status"
        ).collect() == [expected]


def test_unit_reports_use_latest_active_booking(given):
    def make_booking(booking_id, unit_id, day, status="Holding"):
        created_at = day and start_of_day(date(2025, 1, day))
        return booking(
            booking_id, unit_id=unit_id, created_at=created_at, booking_status=status
        )

    run_report = given(
        blocks=[block(1, "A"), block(2, "B")],
        units=[unit(1, status="Available"), unit(2), unit(3), unit(4)],
        bookings=[
            *(
                make_booking(1, 1, 2),
                make_booking(2, 1, 1),
                make_booking(3, 1, 3, "Cancelled"),
                make_booking(4, 1, 4, None),
            ),
            *(
                make_booking(5, 2, None),
                make_booking(6, 2, 9),
                make_booking(7, 3, 1),
                make_booking(8, 3, 1),
            ),
        ],
        payments=[
            payment(1, 1, 125),
            payment(2, 1, 70, schedule_id=9),
            payment(3, 2, 500),
        ],
    )
    assert collect_by_key(
        run_report("latest_active_booking"), "unit_id", "booking_id"
    ) == {1: 1, 2: 5, 3: 8}
    columns = ("unit_status", "booking_id", "total_paid", "payment_percent")
    assert collect_by_key(run_report("unit_live_status"), "unit_id", *columns) == {
        1: ("Available", 1, 125, Decimal("12.5")),
        2: ("Hold", 5, 0, 0),
        3: ("Hold", 8, 0, 0),
        4: ("Hold", None, None, 0),
    }
    board_df = run_report("block_floor_board")
    assert collect_by_key(board_df, "block_id", *board_df.columns[5:]) == {
        1: (4, 1, 0, 3, 3000, 125),
        2: (0,) * 6,
    }


def test_chart_reports_are_sorted(given):
    run_report = given(
        units=[
            unit(1, unit_number="B"),
            unit(2, unit_number="C"),
            unit(3, unit_number="A"),
        ],
        bookings=[booking(n) for n in (1, 2, 3)],
        payments=[
            payment(n, n, amount, payment_date=date(2025, month, 28))
            for n, amount, month in ((1, 10, 3), (2, 30, 1), (3, 20, 2))
        ],
    )
    assert run_report("received_by_unit").collect() == [("C", 30), ("A", 20), ("B", 10)]
    assert [
        row.total_balance for row in run_report("demand_vs_received").collect()
    ] == [980, 990, 970]
    assert [row.total_revenue for row in run_report("revenue_summary").collect()] == [
        30,
        20,
        10,
    ]


def test_ageing_bucket_upper_bounds_are_inclusive(given):
    days_overdue = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    dated_instalments = [
        instalment(1, n, 2**n, due_date=AS_OF - timedelta(days))
        for n, days in enumerate(days_overdue, start=1)
    ]
    run_report = given(
        bookings=[booking(1), booking(2, booking_status="Cancelled")],
        payment_schedules=[
            *dated_instalments,
            instalment(1, 10, 7, status="Overdue"),
            instalment(2, 1, 99),
        ],
        payments=[payment(1, 1, 1)],
    )
    assert collect_by_key(
        run_report("receivables_ageing"), "bucket", "instalment_count", "open_amount"
    ) == {
        "not_due": (2, 1 + 4),
        "1-30": (2, 8 + 16),
        "31-60": (2, 32 + 64),
        "61-90": (2, 128 + 256),
        "over_90": (1, 512),
        "undated": (1, 7),
    }


def test_statement_month_end_balances_and_revenue_trend(given):
    last_may = date(2024, 5, 31)
    this_may = date(2025, 5, 1)
    run_report = given(
        bookings=[booking(1, booking_date=date(2025, 4, 30))],
        payment_schedules=[
            instalment(1, 1, 600, due_date=this_may),
            instalment(1, 2, 400),
        ],
        payments=[
            payment(1, 1, 900, payment_date=this_may),
            payment(2, 1, 300, payment_date=last_may),
            payment(3, 1, -50, payment_date=AS_OF + timedelta(1)),
        ],
    )
    lines = collect_by_key(
        run_report("booking_statement"), "line_no", "entry_id", "amount", "balance"
    )
    assert lines == {1: (2, -300, -300), 2: (101, 600, 300), 3: (1, -900, -600)}
    assert collect_by_key(
        run_report("month_end_outstanding"), "month_end", "outstanding", "advances"
    ) == {
        date(2025, 4, 30): (700, 0),
        date(2025, 5, 31): (0, 200),
        date(2025, 6, 30): (0, 200),
    }
    trend_df = run_report("revenue_trend")
    trend_by_month = collect_by_key(trend_df, "month", *trend_df.columns[2:])
    assert len(trend_by_month) == 15
    assert trend_by_month[date(2024, 7, 1)] == (0, 300, 300, None)
    assert trend_by_month[this_may] == (900, 1200, 900, 200)
    assert trend_by_month[date(2025, 7, 1)] == (-50, 1150, 850, None)


def test_audits_flag_rule_amount_and_key_violations_in_staged_rows(given):
    base_row = {
        "booking_code": "BK1",
        "payment_date": AS_OF,
        "amount": 5,
        "basic_amount": 4,
    }
    run_report = given(
        payments=[payment(1, 1, 5, gst_amount="0.01")],
        staging_payments=[
            {
                **base_row,
                "line_no": 1,
                "receipt_no": "R1",
                "gst_amount": 1,
                "payment_type": "loan",
            },
            {**base_row, "line_no": 2, "receipt_no": "x" * 51, "gst_amount": 3},
            {**base_row, "line_no": 3, "receipt_no": "x" * 51},
        ],
        staging_payment_schedules=[
            {"line_no": 9, "booking_code": "", "instalment_no": 0}
        ],
        submissions=[
            entry(7, CLIENT_SHEET, client_code="C1"),
            entry(8, CLIENT_SHEET, client_code="c1"),
        ],
    )
    assert set(collect_by_key(run_report("check_row_rules"), ("row_key", "rule"))) == {
        (1, "payment_type:domain"),
        (2, "receipt_no:length"),
        (3, "receipt_no:length"),
        (3, "gst_amount:null"),
        (9, "instalment_no:range"),
        (9, "due_amount:null"),
    }
    differences = collect_by_key(
        run_report("check_amount_match"), ("table_name", "row_key"), "difference"
    )
    assert differences == {
        ("payments", 1): Decimal("-0.01"),
        ("staging_payments", 2): -2,
    }
    violations = collect_by_key(
        run_report("check_unique_keys"), "row_key", "rule", "first_row_key"
    )
    assert violations == {1: ("stored", None), 3: ("repeated", 2), 7: ("stored", None)}


def test_audits_flag_foreign_and_unique_key_violations_in_stored_rows(given):
    run_report = given(
        units=[unit(1), unit(2, project_id=9)],
        schedule_templates=template("Whole", 100) * 2,
        bookings=[
            booking(1, schedule_template=""),
            booking(2, booking_code=" bk1", schedule_template="whole"),
        ],
        agreements=[
            agreement(1, "Done"),
            agreement(1, "Done", agreement_id=5, client_id=9),
        ],
        payment_schedules=[instalment(1, 1, 5)],
        payments=[
            payment(1, 1, 5, schedule_id=101),
            payment(2, 2, 5, schedule_id=101),
            payment(3, 1, 5, schedule_id=999),
        ],
    )
    assert sorted(run_report("check_foreign_keys").collect()) == [
        ("agreements", 5, "client_id"),
        ("bookings", 2, "schedule_template"),
        ("payments", 3, "schedule_id"),
        ("units", 2, "project_id"),
    ]
    mismatches = collect_by_key(
        run_report("check_schedule_pair"), "payment_id", "rule", "owner_booking_id"
    )
    assert mismatches == {2: ("other_booking", 1), 3: ("no_instalment", None)}
    assert sorted(run_report("check_stored_keys").collect()) == [
        ("agreements", "booking_id", "1", 2, 1, 5),
        ("bookings", "loose_code", "BK1", 2, 1, 2),
        ("schedule_templates", "template_name,instalment_no", "Whole,1", 2, None, None),
    ]


def test_status_consistency_check_reports_each_violated_rule(given):
    statuses = ["Cancelled", None, "Payment Collection", "Completed", "Completed"]
    run_report = given(
        units=[unit(1, status="Available"), unit(3, status="Available")],
        bookings=[
            booking(n, booking_status=status)
            for n, status in enumerate(statuses, start=1)
        ],
        agreements=[agreement(1, None), agreement(2, "Cancelled")],
        payment_schedules=[instalment(1, 1, 5, status=None)],
        payments=[payment(1, 4, "999.99"), payment(2, 5, 1000)],
    )
    assert set(
        collect_by_key(run_report("check_status_consistency"), ("booking_id", "rule"))
    ) == {
        (1, "live_instalment"),
        (1, "live_agreement"),
        (2, "cancelled_agreement"),
        (3, "no_agreement"),
        (3, "unit_available"),
        (4, "underpaid"),
    }
