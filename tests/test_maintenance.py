"""Table state after backfill, schema migration and cascade delete jobs."""

import pytest

from plinth import Warehouse, open_tables
from plinth.ledger.allocation import ALLOCATIONS, allocate_new_payments
from plinth.maintenance import backfill, deletion, migration
from plinth.sources.schemas import SCHEDULES
from tests.builders import (
    agreement,
    booking,
    instalment,
    collect_by_key,
    payment,
    project,
    unit,
    write_tables,
)
from tests.comparison import assert_same_rows


def test_backfill_updates_only_unit_number_once_and_reports_unresolved_rows(
    spark, messy_dir, tmp_path
):
    report = backfill.backfill_agreement_units(spark, messy_dir, str(tmp_path))
    first_run = collect_by_key(report, "agreement_id")
    second_run = backfill.backfill_agreement_units(spark, messy_dir, str(tmp_path))
    assert (
        any(row["changed"] for row in first_run.values())
        and second_run.filter("changed").isEmpty()
    )

    before = open_tables(spark, messy_dir)
    after = open_tables(spark, str(tmp_path))
    assert_same_rows(
        *(tables["agreements"].drop("unit_number") for tables in (after, before))
    )
    assert set(
        collect_by_key(after[backfill.AGREEMENTS_WITHOUT_UNIT], "agreement_id")
    ) == {key for key, row in first_run.items() if row["unit_number"] is None}


def test_migration_is_idempotent(spark, messy_dir):
    warehouse = Warehouse(spark, messy_dir)
    before = warehouse.snapshot()
    warehouse.run(migration.migrate)
    after = warehouse.run(migration.migrate)
    assert_same_rows(
        after["payment_schedules"], before["payment_schedules"].drop("gst_amount")
    )
    assert_same_rows(after["bookings"].drop("advance_amount"), before["bookings"])
    assert set(
        collect_by_key(after["bookings"], "booking_id", "advance_amount").values()
    ) == {0}
    with pytest.raises(ValueError, match="gst_amount"):
        migration.check_schema(before["payment_schedules"], SCHEDULES)


def test_delete_cascades_unless_it_would_orphan_rows(spark, tmp_path):
    deletable = 1
    unit_in_use = 2
    cross_project_paid = 3
    active = 4
    project_ids = (deletable, unit_in_use, cross_project_paid, active)
    seed_dir = write_tables(
        tmp_path / "seed",
        projects=[
            project(n, status="Active" if n == active else "On Hold")
            for n in project_ids
        ],
        units=[unit(n, project_id=n) for n in project_ids],
        bookings=[
            *(booking(n, project_id=n) for n in project_ids),
            booking(5, project_id=active, unit_id=unit_in_use),
        ],
        agreements=[agreement(n, "Done") for n in project_ids],
        payment_schedules=[instalment(n, 1, 100) for n in project_ids],
        payments=[
            *(payment(n, n, 10, project_id=n) for n in project_ids),
            payment(5, deletable, 10, project_id=active, schedule_id=101),
            payment(6, cross_project_paid, -10, project_id=active),
        ],
    )
    root = str(tmp_path / "warehouse")
    Warehouse(spark, seed_dir, root).run(allocate_new_payments)
    report = deletion.cascade_delete_projects(spark, seed_dir, root)
    assert collect_by_key(report, "project_id", "payment_count", "refused") == {
        deletable: (2, False),
        unit_in_use: (1, True),
        cross_project_paid: (1, True),
    }

    after = open_tables(spark, root)
    expected_ids = {
        "projects": {2, 3, 4},
        "units": {2, 3, 4},
        "bookings": {2, 3, 4, 5},
        "agreements": {2, 3, 4},
        "payment_schedules": {201, 301, 401},
        "payments": {2, 3, 4, 6},
        ALLOCATIONS: {2, 3, 4},
    }
    assert {
        name: {row[0] for row in after[name].collect()} for name in expected_ids
    } == expected_ids
    assert collect_by_key(
        after[deletion.BLOCKERS], "requested_key", "table_name", "row_key"
    ) == {
        unit_in_use: ("bookings", 5),
        cross_project_paid: ("payments", 6),
    }


def test_deletes_cancelled_booking_only_if_cascade_covers_its_receipts(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed",
        bookings=[
            *(booking(n, booking_status="Cancelled") for n in (1, 2, 3)),
            booking(4),
        ],
        agreements=[agreement(n, "Cancelled") for n in (1, 2, 3, 4)],
        payment_schedules=[instalment(n, 1, 100) for n in (1, 2, 3, 4)],
        payments=[
            payment(2, 2, 10, schedule_id=201),
            payment(3, 3, 10),
            payment(4, 4, 10),
        ],
    )
    root = str(tmp_path / "warehouse")
    report = deletion.cascade_delete_bookings(spark, seed_dir, root)
    assert collect_by_key(report, "booking_id", "refused") == {
        1: False,
        2: False,
        3: True,
    }
    after = open_tables(spark, root)
    for name in ("bookings", "agreements", "payment_schedules", "payments"):
        assert set(collect_by_key(after[name], "booking_id")) == {3, 4}
