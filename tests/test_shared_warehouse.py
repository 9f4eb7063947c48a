"""Test that consecutive jobs on a shared warehouse neither drop nor double-count receipts."""

from datetime import date

import pytest

from plinth import Warehouse, open_tables
from plinth.intake import sheets
from plinth.ledger import allocation, posting, progress, schedules
from plinth.lifecycle import edits
from plinth.maintenance.deletion import ROW_REPORT, delete_ledger_rows
from plinth.plans import publishing
from plinth.quality.allocations import audit_allocations
from plinth.reports import financials, inventory
from plinth.sources.schemas import PAYMENT_SHEET
from plinth.streaming import receipts
from tests.builders import (
    booking,
    buyer,
    entry,
    event,
    instalment,
    collect_by_key,
    payment,
    project,
    standard_plan,
    unit,
    write_rows,
    write_tables,
)

MASTER_DATA = {
    "projects": [project(1)],
    "buyers": [buyer(1)],
    "units": [unit(n) for n in (1, 2, 3)],
}


def receipt_entry(seq: int, amount: int) -> dict:
    fields = {
        "payment_date": "2025-01-02",
        "amount": str(amount),
        "basic_amount": str(amount),
    }
    return entry(seq, PAYMENT_SHEET, booking_code="BK1", receipt_no=f"N{seq}", **fields)


def test_all_receipts_in_newer_export_are_posted_or_pending(spark, tmp_path):
    def post_export(name, bookings, payments):
        instalments = [
            item for row in bookings for item in standard_plan(row["booking_id"])
        ]
        tables = {
            "bookings": bookings,
            "payments": payments,
            "payment_schedules": instalments,
        }
        export = write_tables(tmp_path / name, **tables, **MASTER_DATA)
        root = str(tmp_path / "ledger")
        posted = posting.post_payments(spark, export, root)
        pending = collect_by_key(
            progress.get_unposted_receipts(open_tables(spark, root)), "payment_id"
        )
        return collect_by_key(posted, "booking_id", "total_paid", "allocated"), set(
            pending
        )

    initial_payments = [payment(10, 1, 150), payment(11, 3, 70)]
    assert post_export("first", [booking(1)], initial_payments) == (
        {1: (150, 150)},
        {11},
    )
    newer_payments = [
        *initial_payments,
        payment(5, 1, 1),
        payment(12, 2, 1000),
        payment(13, 4, 9),
    ]
    assert post_export(
        "second", [booking(1), booking(2), booking(3)], newer_payments
    ) == (
        {1: (151, 151), 2: (1000, 1000), 3: (70, 70)},
        {13},
    )


@pytest.mark.parametrize(
    "order",
    [
        "stream allocate cancel post edit sweep post",
        "allocate edit stream sweep post cancel",
        "post sweep stream cancel allocate edit",
    ],
)
def test_jobs_in_any_order_do_not_double_allocate_or_reopen_instalments(
    spark, tmp_path, order
):
    payments = [payment(1, 1, 150), payment(2, 2, 150)]
    export = write_tables(
        tmp_path / "export",
        bookings=[booking(1), booking(2)],
        payment_schedules=[
            *standard_plan(1),
            instalment(2, 1, 100),
            instalment(2, 2, 200, due_date=date(2020, 1, 1)),
        ],
        payments=payments,
        ledger_events=[event(1, 1, "booking_status", status="Cancelled")],
        **MASTER_DATA,
    )
    write_rows(tmp_path / "inbox" / "0.parquet", "payments", payments * 2)

    def run_stream(*job_args):
        receipts.ALLOCATIONS.start(
            Warehouse(*job_args), str(tmp_path / "inbox")
        ).awaitTermination()

    jobs = {
        "stream": run_stream,
        "allocate": allocation.allocate_fifo,
        "post": posting.post_payments,
        "edit": edits.apply_status_edits,
        "cancel": edits.cancellation_cascade,
        "sweep": schedules.overdue_sweep,
    }
    for name in order.split():
        jobs[name](spark, export, str(tmp_path / "ledger"))

    after = open_tables(spark, str(tmp_path / "ledger"))
    allocations = collect_by_key(
        after[allocation.ALLOCATIONS], ("payment_id", "schedule_id"), "allocated_amount"
    )
    assert allocations == {(1, 101): 100, (1, 102): 50, (2, 201): 100, (2, 202): 50}
    assert audit_allocations(after[allocation.ALLOCATIONS], after).isEmpty()
    assert collect_by_key(after["bookings"], "booking_id", "total_paid") == {
        1: 150,
        2: 150,
    }
    expected_statuses = dict.fromkeys(range(101, 105), "Cancelled") | {
        201: "Paid",
        202: "Overdue",
    }
    assert (
        collect_by_key(after["payment_schedules"], "schedule_id", "status")
        == expected_statuses
    )


def test_cancellation_is_applied_and_reported_once(spark, tmp_path):
    export = write_tables(
        tmp_path / "export",
        bookings=[booking(1)],
        payments=[payment(1, 1, 1000)],
        ledger_events=[event(1, 1, "booking_status", status="Cancelled")],
        **MASTER_DATA,
    )
    job_args = spark, export, str(tmp_path / "ledger")
    assert edits.cancellation_cascade(*job_args).count() == 2
    assert posting.post_payments(*job_args).first().booking_status == "Completed"
    assert edits.cancellation_cascade(*job_args).isEmpty()
    assert edits.apply_status_edits(*job_args).first().booking_status == "Completed"


@pytest.mark.parametrize("seen_as_late", [False, True])
def test_late_cancellation_cascades_after_newer_edit_was_applied(
    spark, tmp_path, seen_as_late
):
    tables = {
        "bookings": [booking(1)],
        "payment_schedules": standard_plan(1),
        **MASTER_DATA,
    }
    edit = event(5, 1, "booking_status", status="Completed")
    job_args = (
        spark,
        write_tables(tmp_path / "a", ledger_events=[edit], **tables),
        str(tmp_path / "b"),
    )
    edits.apply_status_edits(*job_args)
    journal = [edit, event(3, 1, "booking_status", status="Cancelled")]
    write_rows(tmp_path / "a" / "ledger_events.parquet", "ledger_events", journal)
    if seen_as_late:
        assert edits.apply_status_edits(*job_args).first().booking_status == "Completed"
    assert edits.cancellation_cascade(*job_args).count() == 6
    assert edits.cancellation_cascade(*job_args).isEmpty()


def test_dashboards_include_receipts_ingested_after_last_posting(spark, tmp_path):
    export = write_tables(
        tmp_path / "export",
        bookings=[booking(1)],
        payments=[payment(1, 1, 100), payment(2, 1, 7, schedule_id=101)],
        submissions=[receipt_entry(1, 500)],
        **MASTER_DATA,
    )
    root = str(tmp_path / "ledger")
    posting.post_payments(spark, export, root)
    sheets.payment_intake(spark, export, root)
    published = Warehouse(spark, root, root).run(
        lambda tx: publishing.refresh_datasets(tx, tx)
    )
    for report, column in {
        financials.unit_financials: "total_received",
        financials.unit_dashboard: "total_received",
        financials.dashboard_master: "total_paid_raw",
        financials.agreement_dashboard: "total_paid",
        inventory.latest_active_booking: "total_paid",
        inventory.unit_live_status: "total_paid",
    }.items():
        live = report(spark, root)
        assert (
            live.first()[column]
            == published.get(report.__name__, live).first()[column]
            == 607
        )


def test_next_posting_removes_deleted_receipt_from_total(spark, tmp_path):
    export = write_tables(
        tmp_path,
        bookings=[booking(1)],
        payment_schedules=standard_plan(1),
        payments=[
            payment(1, 1, 100),
            payment(2, 1, 7, schedule_id=102),
            payment(3, 1, 50),
        ],
        submissions=[receipt_entry(1, 1)],
        **MASTER_DATA,
    )
    warehouse = Warehouse(spark, export)
    posted = warehouse.run(posting.post_new_payments)
    delete_requests = posted["payments"].filter("payment_id = 3"), spark.range(
        101, 103
    ).toDF("schedule_id")
    after = warehouse.run(delete_ledger_rows, *delete_requests)
    assert collect_by_key(
        after[ROW_REPORT], "row_key", "refused", "payment_amount", "allocated"
    ) == {
        3: (False, 50, 50),
        101: (True, 0, 100),
        102: (False, 7, 0),
    }
    assert after["bookings"].first().total_paid == 157

    after_rerun = warehouse.run(delete_ledger_rows, *delete_requests)
    assert collect_by_key(after_rerun[ROW_REPORT], "row_key", "refused") == {101: True}
    assert set(collect_by_key(after_rerun["payment_schedules"], "schedule_id")) == {
        101,
        103,
        104,
    }
    warehouse.run(sheets.take_forms, posted["submissions"])
    after = warehouse.run(posting.post_new_payments)
    assert collect_by_key(after["payments"], "payment_id", "amount") == {1: 100, 4: 1}
    assert after["bookings"].first().total_paid == 101
