"""Newer exports are merged, logged as conflicts or rejected without overwriting job updates."""

from collections import Counter

import pytest

from plinth import Warehouse, open_tables
from plinth.exports.arrival import MERGE_LOG
from plinth.exports.conflicts import get_open_conflicts, settle_conflicts
from plinth.intake import sheets
from plinth.ledger import posting, schedules, totals
from plinth.ledger.allocation import ALLOCATIONS, allocate_fifo
from plinth.ledger.retraction import RECEIPT_CHANGES
from plinth.maintenance.clustering import cluster_tables
from plinth.plans import newer_exports
from plinth.reports import financials, inventory
from plinth.sources.snapshots import get_latest_version
from tests import paper_ledger
from tests.builders import (
    booking,
    instalment,
    collect_by_key,
    payment,
    collect_rows,
    standard_plan,
    unit,
    write_tables,
)
from tests.test_shared_warehouse import MASTER_DATA, receipt_entry

PAID_COLUMNS = {
    financials.unit_financials: "total_received",
    financials.unit_dashboard: "total_received",
    financials.dashboard_master: "total_paid_raw",
    financials.agreement_dashboard: "total_paid",
    financials.outstanding_balances: "paid_amount",
    inventory.latest_active_booking: "total_paid",
    inventory.unit_live_status: "total_paid",
}


def write_export(folder, payments, **tables) -> str:
    defaults = {
        "bookings": [booking(1)],
        "payment_schedules": standard_plan(1),
        **MASTER_DATA,
    }
    return write_tables(folder, payments=payments, **defaults | tables)


def with_default_schedule_id(payments):
    return [{"schedule_id": None} | row for row in payments]


def collect_allocations(tables) -> dict:
    return collect_by_key(
        tables[ALLOCATIONS], ("payment_id", "schedule_id"), "allocated_amount"
    )


@pytest.mark.parametrize("folders", ["abc", "aaa"])
def test_receipt_correction_propagates_to_totals_and_reports(spark, tmp_path, folders):
    first_dir, second_dir, third_dir = (tmp_path / name for name in folders)
    root = str(tmp_path / "ledger")
    repriced = [booking(1, booking_price=5000)]
    posting.post_payments(spark, write_export(first_dir, [payment(1, 1, 100)]), root)

    corrected = [payment(1, 1, 900), payment(2, 1, 50)]
    posted = posting.post_payments(
        spark, write_export(second_dir, corrected, bookings=repriced), root
    )
    assert collect_by_key(posted, "booking_id", "total_paid", "allocated") == {
        1: (950, 950)
    }
    for report, column in PAID_COLUMNS.items():
        assert max(row[column] or 0 for row in report(spark, root).collect()) == 950
    assert financials.unit_financials(spark, root).first().total_demand == 5000

    assert (
        totals.refresh_total_paid(spark, str(second_dir), root).first().total_paid
        == 950
    )
    latest_export = write_export(
        third_dir, [*corrected, payment(3, 1, 10)], bookings=repriced
    )
    assert posting.post_payments(spark, latest_export, root).first().total_paid == 960
    assert posting.post_payments(spark, str(first_dir), root).first().total_paid == 960


def test_retraction_preserves_intake_receipts_and_earlier_allocations(spark, tmp_path):
    root = str(tmp_path / "ledger")
    receipts = [payment(1, 1, 40), payment(2, 1, 200)]
    plan = [
        instalment(1, 1, 100, due_date=receipts[0]["payment_date"]),
        *standard_plan(1)[1:],
    ]
    seed_data = {"payment_schedules": plan, "submissions": [receipt_entry(1, 30)]}
    job_args = spark, write_export(tmp_path / "a", receipts[:1], **seed_data), root
    posting.post_payments(*job_args)
    schedules.overdue_sweep(*job_args)
    job_args = spark, write_export(tmp_path / "b", receipts, **seed_data), root
    sheets.payment_intake(*job_args)
    posting.post_payments(*job_args)
    assert collect_allocations(open_tables(spark, root)) == {
        (1, 101): 40,
        (2, 102): 200,
        (3, 103): 30,
    }

    posted = posting.post_payments(
        spark, write_export(tmp_path / "c", receipts[:1], **seed_data), root
    )
    assert posted.first()[1:] == (
        70,
        70,
        "Agreement Pending",
        "Pending",
        "Ready for Agreement",
    )
    after = open_tables(spark, root)
    assert collect_allocations(after) == {(1, 101): 40, (3, 102): 30}
    statuses = collect_by_key(after["payment_schedules"], "instalment_no", "status")
    assert statuses == {1: "Overdue", 2: "Partially Paid", 3: "Pending", 4: "Pending"}
    changes = collect_by_key(
        after[RECEIPT_CHANGES], ("export_no", "payment_id"), "change", "delta"
    )
    assert changes == {
        (2, 2): ("added", 200),
        (2, 3): ("added", 30),
        (3, 2): ("withdrawn", -200),
    }

    conflicting_export = write_export(
        tmp_path / "d", [receipts[0], payment(3, 1, 5)], **seed_data
    )
    with pytest.raises(
        ValueError, match="exported payments clash with stored ones at id 3"
    ):
        posting.post_payments(spark, conflicting_export, root)


def test_standalone_allocation_applies_correction_and_rejects_ambiguous_export(
    spark, tmp_path
):
    root = str(tmp_path / "ledger")
    allocate_fifo(spark, write_export(tmp_path / "a", [payment(1, 1, 150)]), root)
    newer_export = write_export(tmp_path / "b", [payment(1, 1, 60)])
    assert collect_by_key(
        allocate_fifo(spark, newer_export, root), "schedule_id", "allocated_amount"
    ) == {101: 60}

    Warehouse(spark, newer_export, root).run(cluster_tables, ["payments"])
    with pytest.raises(ValueError, match="restore the last export"):
        allocate_fifo(spark, write_export(tmp_path / "b", []), root)


def test_three_way_merge_keeps_one_sided_changes_and_logs_conflicts(spark, tmp_path):
    root = str(tmp_path / "ledger")
    payments = [payment(1, 2, 1000)]
    base_export = write_export(
        tmp_path / "a", payments, bookings=[booking(1), booking(2)]
    )
    posting.post_payments(spark, base_export, root)
    cancelled = [booking(n, booking_status="Cancelled") for n in (1, 2)]
    units = [unit(1), unit(2, floor_number=7, status="Reserved"), unit(3, status=None)]
    newer_export = write_export(
        tmp_path / "b", payments, bookings=cancelled, units=units
    )
    after = Warehouse(spark, newer_export, root).run(lambda tx: None)

    statuses = collect_by_key(after["bookings"], "booking_id", "booking_status")
    assert statuses == {1: "Cancelled", 2: "Completed"}
    assert collect_by_key(after["units"], "unit_id", "status", "floor_number") == {
        1: ("Available", None),
        2: ("Sold", 7),
        3: (None, None),
    }
    assert {row.status for row in after["payment_schedules"].collect()} == {"Cancelled"}
    assert sorted(after[MERGE_LOG].filter("outcome = 'conflict'").collect()) == [
        ("bookings", "2", 2, "conflict", "Completed", "Holding", "Cancelled"),
        ("units", "2", 2, "conflict", "Sold", "Hold", "Reserved"),
    ]

    resolutions = (
        "VALUES ('bookings', '2', true), ('units', '2', true), ('units', '2', false)"
    )
    resolutions = spark.sql(resolutions).toDF("table_name", "row_key", "taken")
    for _ in range(2):
        after = Warehouse(spark, newer_export, root).run(settle_conflicts, resolutions)
        assert collect_by_key(get_open_conflicts(after), "table_name", "row_key") == {
            "units": "2"
        }
    resolved = posting.get_posted_bookings(after).filter("booking_id = 2").first()
    assert (
        resolved[-2:] == ("Cancelled", "Available")
        and get_latest_version(spark, root) == 3
    )


def test_reposted_allocations_match_full_recompute(
    slicing_spark, messy, messy_dir, tmp_path
):
    job_args = slicing_spark, messy_dir, str(tmp_path)
    report = collect_by_key(
        newer_exports.repost_corrected_receipts(*job_args), "booking_id"
    )
    after = open_tables(slicing_spark, str(tmp_path))
    accounts, _ = paper_ledger.post_receipts(
        messy | {"payments": with_default_schedule_id(messy["newer_payments"])}
    )
    allocations = {
        key: amount
        for key, amount in collect_allocations(after).items()
        if key[1] // 100 in accounts
    }
    assert allocations == {
        (payment_id, 100 * key + n): amount
        for key, account in accounts.items()
        for payment_id, n, amount in account.allocations
    }
    assert collect_by_key(
        after["payment_schedules"], "schedule_id", "status"
    ).items() >= {
        (100 * key + n, inst.status)
        for key, a in accounts.items()
        for n, inst in a.steps.items()
    }
    assert (
        collect_by_key(newer_exports.repost_corrected_receipts(*job_args), "booking_id")
        == report
    )
    assert get_latest_version(slicing_spark, str(tmp_path)) == 2


def test_released_pending_receipts_are_posted_once_in_order(
    spark, messy, messy_dir, tmp_path
):
    first_run = collect_by_key(
        newer_exports.pending_receipts(spark, messy_dir, str(tmp_path)), "payment_id"
    )
    assert {row["outcome"] for row in first_run.values()} == {
        "waiting",
        "posted",
        "withdrawn",
    }
    second_run = newer_exports.pending_receipts(spark, messy_dir, str(tmp_path))
    assert (
        collect_by_key(second_run, "payment_id") == first_run
        and get_latest_version(spark, str(tmp_path)) == 2
    )

    bookings = open_tables(spark, str(tmp_path))["bookings"]
    final_tables = {
        "bookings": collect_rows(bookings),
        "payments": with_default_schedule_id(messy["newer_payments"]),
    }
    accounts, _ = paper_ledger.post_receipts(messy | final_tables)
    expected_totals = {key: account.total_paid for key, account in accounts.items()}
    assert collect_by_key(bookings, "booking_id", "total_paid") == expected_totals


def reference_merge_outcome(key, current, base, incoming):
    if key not in current:
        return "added" if key in incoming else None
    if key in base and key not in incoming:
        return "missing"
    if incoming.get(key) in (base.get(key), current[key]):
        return "kept"
    return "applied" if current[key] == base.get(key) else "conflict"


def reference_merge(tables) -> dict:
    accounts, units = paper_ledger.post_receipts(tables)
    paper_ledger.edit(accounts, tables["ledger_events"])
    incoming_bookings = {row["booking_id"]: row for row in tables["newer_bookings"]}
    base_bookings = {row["booking_id"]: row for row in tables["bookings"]}
    base_agreements = {
        row["booking_id"]: row["agreement_status"] for row in tables["agreements"]
    }
    booking_versions = (
        {key: account.status for key, account in accounts.items()},
        *(
            {key: row["booking_status"] for key, row in rows.items()}
            for rows in (base_bookings, incoming_bookings)
        ),
    )
    agreement_versions = current_agreements, _, incoming_agreements = (
        base_agreements
        | {key: a.agreement for key, a in accounts.items() if a.has_agreement},
        base_agreements,
        {
            key: r["agreement_status"]
            for key, r in incoming_bookings.items()
            if r["agreement_id"] is not None
        },
    )
    added = [row for key, row in incoming_bookings.items() if key not in base_bookings]
    accounts |= paper_ledger.post_receipts(
        tables | {"bookings": added, "payments": []}
    )[0]

    outcomes = {}
    merged_bookings = base_bookings | incoming_bookings
    for key, account in sorted(accounts.items()):
        outcomes[key] = reference_merge_outcome(
            key, *booking_versions
        ), reference_merge_outcome(key, *agreement_versions)
        account.units, account.unit_id = units, merged_bookings[key]["unit_id"]
        account.has_agreement = key in current_agreements or key in incoming_agreements
        account.agreement = (incoming_agreements | current_agreements).get(key)
        if outcomes[key][0] == "applied":
            account.edit_booking(incoming_bookings[key]["booking_status"])
        if outcomes[key][1] == "applied":
            account.edit_agreement(incoming_agreements[key])

    known_unit_ids = {row["unit_id"] for row in tables["units"]}
    return {
        key: (
            *outcomes[key],
            *(
                merged_bookings[key][name]
                for name in ("unit_id", "client_id", "booking_price")
            ),
            a.status,
            a.agreement,
            units[a.unit_id] if a.unit_id in known_unit_ids else None,
            Counter(inst.status for inst in a.steps.values())["Cancelled"],
        )
        for key, a in accounts.items()
    }


@pytest.mark.parametrize("source", ["messy", "sample"])
def test_merge_matches_reference_implementation(
    spark, messy_dir, data_root, tmp_path, source
):
    source_dir = messy_dir if source == "messy" else str(data_root / "sf0.01")
    expected = reference_merge(
        {name: collect_rows(df) for name, df in open_tables(spark, source_dir).items()}
    )
    for _ in range(2):
        merged = newer_exports.merge_newer_export(spark, source_dir, str(tmp_path))
        assert collect_by_key(merged, "booking_id", *merged.columns[1:]) == expected
        assert get_latest_version(spark, str(tmp_path)) == 3
    outcomes = {row[0] for row in expected.values()}
    assert outcomes == {"added", "missing", "kept", "applied", "conflict"}
    assert collect_by_key(
        open_tables(spark, str(tmp_path))["agreements"], "agreement_id"
    )

    conflict_report = newer_exports.settle_export_conflicts(
        spark, source_dir, str(tmp_path)
    )
    conflicts = collect_by_key(
        conflict_report, ("table_name", "row_key"), "newer_status", "taken"
    )
    assert len(conflicts) == sum(row[:2].count("conflict") for row in expected.values())
    assert all(
        accepted == (status == "Cancelled" or None)
        for status, accepted in conflicts.values()
    )
    cancelled = {
        int(key): "Cancelled"
        for (_, key), (_, accepted) in conflicts.items()
        if accepted
    }
    statuses = collect_by_key(
        open_tables(spark, str(tmp_path))["bookings"], "booking_id", "booking_status"
    )
    assert (
        cancelled
        and statuses == {key: row[5] for key, row in expected.items()} | cancelled
    )
