"""Schedules, allocation and posting, checked against examples and a sequential reference ledger."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plinth import Warehouse, open_tables
from plinth.domain import Instalment
from plinth.ledger import allocation, posting, schedules
from plinth.reports import financials, kpis
from tests import paper_ledger
from tests.builders import (
    booking,
    instalment,
    collect_by_key,
    payment,
    project,
    collect_rows,
    standard_plan,
    template,
    unit,
    write_tables,
)
from tests.comparison import assert_same_rows

# Each booking has price 1000, agreement threshold 200, and instalments of 100, 200, 300 and 400.
IN_TWO_PARTS = 1
OVERPAID = 2
FIRST_OVERDUE = 3
LAST_PAISA = 4
DIRECTED_FIRST, DIRECTED_ONLY, REFUNDED = 5, 6, 7
RECEIPTS = [
    payment(1, IN_TWO_PARTS, 150),
    payment(2, IN_TWO_PARTS, 500),
    payment(3, OVERPAID, 1200),
    payment(4, FIRST_OVERDUE, 150),
    payment(5, LAST_PAISA, "199.99"),
    payment(6, LAST_PAISA, "0.01"),
    payment(7, DIRECTED_FIRST, 300, schedule_id=503),
    payment(8, DIRECTED_FIRST, 10),
    payment(9, DIRECTED_ONLY, 1000, schedule_id=601),
    payment(10, REFUNDED, 1000),
    payment(11, REFUNDED, -900),
]


@pytest.fixture(scope="module")
def examples(tmp_path_factory) -> str:
    plans = {booking_id: standard_plan(booking_id) for booking_id in range(1, 8)}
    plans[FIRST_OVERDUE][0]["status"] = "Overdue"
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        projects=[project(1)],
        units=[unit(unit_id) for unit_id in plans],
        bookings=[booking(booking_id) for booking_id in plans],
        payment_schedules=[inst for plan in plans.values() for inst in plan],
        payments=RECEIPTS,
    )


@pytest.fixture(scope="module")
def posted(spark, examples):
    return Warehouse(spark, examples).run(posting.post_new_payments)


def test_allocates_receipts_to_oldest_open_instalment_first(posted):
    allocations = posted[allocation.ALLOCATIONS]
    amounts = collect_by_key(
        allocations, ("payment_id", "instalment_no"), "allocated_amount"
    )

    def get_allocations(receipt_id):
        return {
            n: amount
            for (payment_id, n), amount in amounts.items()
            if payment_id == receipt_id
        }

    assert get_allocations(1) == {1: 100, 2: 50}
    assert get_allocations(2) == {2: 150, 3: 300, 4: 50}
    assert get_allocations(3) == get_allocations(10) == {1: 100, 2: 200, 3: 300, 4: 400}
    assert get_allocations(4) == {2: 150}
    assert get_allocations(8) == {1: 10}
    assert get_allocations(7) == get_allocations(9) == get_allocations(11) == {}


def test_totals_and_statuses_after_posting(posted):
    columns = ("total_paid", "booking_status", "agreement_status", "unit_status")
    threshold_statuses = ("Agreement Pending", "Pending", "Ready for Agreement")
    assert collect_by_key(
        posting.get_posted_bookings(posted), "booking_id", *columns
    ) == {
        IN_TWO_PARTS: (650, *threshold_statuses),
        OVERPAID: (1200, "Completed", "Pending", "Sold"),
        FIRST_OVERDUE: (150, "Holding", None, "Hold"),
        LAST_PAISA: (200, *threshold_statuses),
        DIRECTED_FIRST: (310, *threshold_statuses),
        DIRECTED_ONLY: (0, "Holding", None, "Hold"),
        REFUNDED: (100, "Completed", "Pending", "Sold"),
    }


def test_new_agreements_include_unit_number(posted):
    created = collect_by_key(
        posted["agreements"], "agreement_id", "booking_id", "unit_number"
    )
    assert sorted(created.values()) == [(n, f"U{n}") for n in (1, 2, 4, 5, 7)]


def test_allocation_can_include_overdue_instalments(spark, examples):
    tables = open_tables(spark, examples)
    balances = allocation.compute_open_balances(
        tables["payment_schedules"], statuses=Instalment.UNPAID
    )
    allocations = allocation.allocate(tables["payments"], balances).filter(
        "payment_id = 4"
    )
    assert collect_by_key(allocations, "instalment_no", "allocated_amount") == {
        1: 100,
        2: 50,
    }


def test_dashboard_totals_match_before_and_after_posting(spark, examples, posted):
    before, after = (
        financials.agreement_dashboard(spark, source).select("booking_id", "total_paid")
        for source in (examples, posted)
    )
    assert_same_rows(after, before)
    plan_lines = after._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan_parents = [
        plan_lines[i - 1]
        for i, line in enumerate(plan_lines)
        if "Relation [payment_id" in line
    ]
    assert scan_parents and all(f"> {len(RECEIPTS)})" in line for line in scan_parents)


def test_only_exact_portfolio_kpis_avoid_double_counting_prices(spark, examples):
    assert kpis.portfolio_kpis(spark, examples).first().total_demand == 1000 * len(
        RECEIPTS
    )
    assert kpis.portfolio_kpis_exact(spark, examples).first().total_demand == 7000


def test_last_instalment_absorbs_rounding_remainder(spark, tmp_path):
    template_names = ["Thirds", "Halves", "Short", "Unknown", "Wordy", ""]
    seed_dir = write_tables(
        tmp_path / "seed",
        units=[unit(unit_id, status="Available") for unit_id in range(7)],
        bookings=[
            booking(
                booking_id,
                booking_price="100.01",
                schedule_template=name,
                booking_status="Booked",
            )
            for booking_id, name in enumerate([*template_names, "Thirds"])
        ],
        payment_schedules=[instalment(6, 1, 5)],
        schedule_templates=[
            *template("Thirds", "33.33", "33.33", "33.34"),
            *template("Halves", 50, 50, 0),
            *template("Short", 50, 49),
            {**template("Wordy", 100)[0], "milestone_name": "x" * 101},
        ],
    )
    warehouse = Warehouse(spark, seed_dir)
    warehouse.run(schedules.open_loaded_bookings)
    after = warehouse.run(schedules.open_loaded_bookings)

    stored = collect_by_key(
        after["payment_schedules"], "schedule_id", "booking_id", "due_amount"
    )
    expected = [(6, "5"), (0, "33.33"), (0, "33.33"), (0, "33.35")]
    expected += [(1, "50.01"), (1, "50.01"), (1, "-0.01")]
    assert [stored[key] for key in sorted(stored)] == [
        (n, Decimal(due)) for n, due in expected
    ]
    rejected_ids = (2, 3, 4)
    assert collect_by_key(after["units"], "unit_id", "status") == {
        n: "Available" if n in rejected_ids else "Hold" for n in range(7)
    }
    assert collect_by_key(after["bookings"], "booking_id", "booking_status") == {
        n: "Booked" if n in rejected_ids else "Holding" for n in range(7)
    }


def test_rejects_booking_when_instalment_amount_overflows(spark, tmp_path):
    booking_fields = {"schedule_template": "Rebate", "booking_status": "Booked"}
    seed_dir = write_tables(
        tmp_path / "seed",
        bookings=[
            booking(1, booking_price=9 * 10**9, **booking_fields),
            booking(2, **booking_fields),
        ],
        schedule_templates=template("Rebate", 150, -50),
    )
    result = schedules.open_new_bookings(spark, seed_dir, str(tmp_path / "warehouse"))
    assert collect_by_key(result, "booking_id", "error", "booking_status") == {
        1: ("Instalment too large for template Rebate", "Booked"),
        2: (None, "Holding"),
    }
    stored = open_tables(spark, str(tmp_path / "warehouse"))["payment_schedules"]
    for df in stored, schedules.generate_schedules(spark, seed_dir):
        due_amounts = collect_by_key(df, ("booking_id", "instalment_no"), "due_amount")
        assert due_amounts == {(2, 1): 1500, (2, 2): -500}


def test_incremental_posting_matches_reference_ledger(spark, messy, messy_dir):
    warehouse = Warehouse(spark, messy_dir)
    payments = warehouse.snapshot()["payments"]
    split_id = sorted(row["payment_id"] for row in messy["payments"])[250]

    def replace_and_post(tx, payments_df):
        tx.replace("payments", payments_df)
        posting.post_new_payments(tx)

    warehouse.run(replace_and_post, payments.filter(F.col("payment_id") < split_id))
    warehouse.run(replace_and_post, payments)
    after = warehouse.run(posting.post_new_payments)

    accounts, units = paper_ledger.post_receipts(messy)
    columns = ("total_paid", "allocated", "booking_status", "agreement_status")
    assert collect_by_key(
        posting.get_posted_bookings(after), "booking_id", *columns
    ) == {
        key: (a.total_paid, a.allocated, a.status, a.agreement)
        for key, a in accounts.items()
    }
    assert collect_by_key(after["units"], "unit_id", "status").items() <= units.items()
    assert len(collect_by_key(after["agreements"], "agreement_id")) > len(
        messy["agreements"]
    )

    has_booking = F.col("booking_id").isin(list(accounts))
    instalment_key = ("booking_id", "instalment_no")
    assert collect_by_key(
        after["payment_schedules"].filter(has_booking), instalment_key, "status"
    ) == {
        (key, n): inst.status
        for key, a in accounts.items()
        for n, inst in a.steps.items()
    }
    allocations = after[allocation.ALLOCATIONS].filter(has_booking)
    assert collect_by_key(
        allocations, ("payment_id", "instalment_no"), "allocated_amount"
    ) == {
        (payment_id, instalment_no): amount
        for account in accounts.values()
        for payment_id, instalment_no, amount in account.allocations
    }


def test_allocation_resumes_from_previous_run(spark, examples):
    warehouse = Warehouse(spark, examples)
    warehouse.run(allocation.allocate_new_payments, 1)
    added = allocation.allocate_new_receipts(warehouse).filter(
        F.col("booking_id") == IN_TWO_PARTS
    )
    assert collect_by_key(added, "schedule_id", "open_before", "allocated_amount") == {
        102: (150, 150),
        103: (300, 300),
        104: (400, 50),
    }
    assert allocation.allocate_new_receipts(warehouse).isEmpty()


def test_create_agreements_is_idempotent(spark, examples, tmp_path):
    first_run = collect_rows(
        posting.create_agreements(spark, examples, str(tmp_path)).orderBy("booking_id")
    )
    second_run = collect_rows(
        posting.create_agreements(spark, examples, str(tmp_path)).orderBy("booking_id")
    )
    assert second_run == first_run
    assert [row["payment_id"] for row in first_run] == [2, 3, 6, 8, 10]
    after = open_tables(spark, str(tmp_path))
    assert after["agreements"].count() == len(first_run)
    assert (
        collect_by_key(after["bookings"], "booking_id", "booking_status")[OVERPAID]
        == "Agreement Pending"
    )
    assert (
        collect_by_key(after["units"], "unit_id", "status")[OVERPAID]
        == "Ready for Agreement"
    )
