"""Foreign key handling in referential integrity audits, orphan quarantine and deletes."""

from plinth import Warehouse, open_tables
from plinth.ledger.posting import post_new_payments
from plinth.ledger.totals import with_received
from plinth.maintenance import deletion, orphans
from plinth.quality import links
from plinth.quality.allocations import audit_allocations
from plinth.sources.links import FOREIGN_KEYS
from plinth.sources.schemas import ALLOCATION_TABLE, PAYMENTS
from tests.builders import (
    agreement,
    block,
    booking,
    buyer,
    instalment,
    collect_by_key,
    payment,
    project,
    unit,
    write_tables,
)
from tests.comparison import assert_same_rows


def test_missing_block_quarantines_descendants_but_not_ancestors(spark, tmp_path):
    export_dir = write_tables(
        tmp_path / "export",
        projects=[project(1)],
        blocks=[block(1, "A"), block(2, "A", project_id=9)],
        units=[unit(1), unit(2, block_code="a")],
        buyers=[buyer(1)],
        bookings=[booking(1, schedule_template=""), booking(2)],
        agreements=[agreement(1, "Done", client_id=5), agreement(2, "Done")],
        payment_schedules=[instalment(1, 1, 10), instalment(2, 1, 10)],
        payments=[
            payment(1, 1, 5),
            *(payment(n + 1, n, 5, schedule_id=201) for n in (1, 2)),
        ],
    )
    assert sorted(links.check_block_links(spark, export_dir).collect()) == [
        ("blocks", 2, "project_id", 9, "A"),
        ("units", 2, "project_id,block_code", 1, "a"),
    ]
    assert sorted(
        orphans.quarantine_orphans(spark, export_dir, str(tmp_path / "clean")).collect()
    ) == [
        ("agreements", 1, "client_id", "missing"),
        ("agreements", 2, "booking_id", "quarantined"),
        ("blocks", 2, "project_id", "missing"),
        ("bookings", 2, "unit_id", "quarantined"),
        ("payment_schedules", 201, "booking_id", "quarantined"),
        ("payments", 2, "schedule_id,booking_id", "missing"),
        ("payments", 3, "booking_id", "quarantined"),
        ("payments", 3, "schedule_id,booking_id", "quarantined"),
        ("units", 2, "project_id,block_code", "missing"),
    ]
    quarantined = open_tables(spark, str(tmp_path / "clean"))[
        orphans.quarantine_table_name(PAYMENTS)
    ]
    assert {row.receipt_no: len(row.failed_links) for row in quarantined.collect()} == {
        "R2": 1,
        "R3": 2,
    }


def test_quarantine_after_posting_preserves_all_rows_and_leaves_no_orphans(
    spark, messy_dir, tmp_path
):
    before = Warehouse(spark, messy_dir, str(tmp_path)).run(post_new_payments)
    orphans.quarantine_orphans(spark, messy_dir, str(tmp_path))
    after = open_tables(spark, str(tmp_path))
    for table in {foreign_key.child for foreign_key in FOREIGN_KEYS}:
        quarantined = after[orphans.quarantine_table_name(table)].drop(
            orphans.FAILED_LINKS
        )
        actual_and_expected = (
            after[table.name].unionByName(quarantined),
            before[table.name],
        )
        assert_same_rows(*(df.drop("posted_amount") for df in actual_and_expected))
    totals = with_received(after["bookings"], after["payments"])
    assert totals.filter("posted_amount != received").isEmpty()
    assert audit_allocations(after[ALLOCATION_TABLE.name], after).isEmpty()
    assert orphans.quarantine_orphans(spark, messy_dir, str(tmp_path)).isEmpty()


def test_deletes_only_unreferenced_units_and_buyers(spark, tmp_path):
    export_dir = write_tables(
        tmp_path,
        units=[unit(1), unit(2), unit(3)],
        buyers=[buyer(n) for n in (1, 2, 3, 4)],
        bookings=[booking(1, booking_status="Cancelled")],
        agreements=[agreement(9, "Cancelled", client_id=2)],
    )
    warehouse = Warehouse(spark, export_dir)
    delete_requests = spark.range(3).toDF("unit_id"), spark.range(4).toDF("client_id")
    first_run = warehouse.run(deletion.delete_unused, *delete_requests)
    assert sorted(first_run[deletion.UNIT_AND_BUYER_REPORT].collect()) == [
        ("buyers", 1, 1, 0, True),
        ("buyers", 2, 0, 1, True),
        ("buyers", 3, 0, 0, False),
        ("units", 1, 1, 0, True),
        ("units", 2, 0, 0, False),
    ]
    second_run = warehouse.run(deletion.delete_unused, *delete_requests)
    assert set(collect_by_key(second_run["units"], "unit_id")) == {1, 3}
    assert set(collect_by_key(second_run["buyers"], "client_id")) == {1, 2, 4}
    assert sorted(second_run[deletion.BLOCKERS].collect()) == [
        ("buyers", 1, "bookings", 1),
        ("buyers", 2, "agreements", 9),
        ("units", 1, "bookings", 1),
    ]
