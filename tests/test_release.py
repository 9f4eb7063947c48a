"""Test that quarantined rows are released, with newer export values, once foreign keys resolve."""

import pytest

from plinth import Warehouse, open_tables
from plinth.exports.conflicts import get_open_conflicts
from plinth.exports.quarantined import DEFERRED_STATUSES
from plinth.exports.three_way import get_match_key
from plinth.intake.sheets import payment_intake
from plinth.ledger.allocation import ALLOCATIONS
from plinth.ledger.posting import post_new_payments, post_payments
from plinth.maintenance.orphans import quarantine_orphans
from plinth.maintenance.release import review_quarantine
from plinth.plans.newer_exports import release_quarantined_rows
from plinth.quality.allocations import audit_allocations
from plinth.sources.links import DEPENDENCY_ORDER, get_foreign_keys
from plinth.sources.schemas import AGREEMENT_COLUMNS, STORED_TABLES, TEMPLATES
from plinth.sources.snapshots import get_latest_version
from tests.builders import (
    agreement,
    block,
    booking,
    buyer,
    collect_by_key,
    payment,
    project,
    collect_rows,
    standard_plan,
    unit,
    write_tables,
)
from tests.test_newer_exports import collect_allocations
from tests.test_shared_warehouse import receipt_entry

ROW_KEY_COLUMNS = "table_name", "row_key"
BOTH_BLOCKS = [block(1, "A"), block(2, "B")]


def write_export(folder, **tables) -> str:
    """Write an export with units 2 and 3 in block B, which is missing unless set in ``blocks``."""
    defaults = {
        "projects": [project(1)],
        "buyers": [buyer(1)],
        "blocks": BOTH_BLOCKS[:1],
        "units": [unit(1), unit(2, block_code="B"), unit(3, block_code="B")],
        "bookings": [booking(n) for n in (1, 2, 3)],
        "payment_schedules": standard_plan(1) + standard_plan(2),
    }
    return write_tables(folder, **defaults | tables)


def test_restored_block_releases_descendants_without_double_posting(spark, tmp_path):
    root = str(tmp_path / "ledger")
    receipts = [payment(1, 1, 80, project_id=9), payment(2, 1, 50), payment(3, 2, 250)]
    orphan = payment(5, 2, 400, project_id=9)
    first_export = write_export(
        tmp_path / "a", payments=[*receipts, payment(4, 2, 7), orphan]
    )
    Warehouse(spark, first_export, root).run(post_new_payments)
    quarantine_orphans(spark, first_export, root)

    corrected = [payment(1, 1, 90), *receipts[1:], orphan]
    agreements = [agreement(1, "Done")]
    newer_export = write_export(
        tmp_path / "b", payments=corrected, blocks=BOTH_BLOCKS, agreements=agreements
    )
    reviewed = review_quarantine(spark, newer_export, root)
    outcomes = collect_by_key(
        reviewed, ROW_KEY_COLUMNS, "outcome", "amount", "failed_links"
    )
    assert {
        key: row for (name, key), row in outcomes.items() if name == "payments"
    } == {
        1: ("released", 90, None),
        3: ("released", 250, None),
        4: ("withdrawn", 7, None),
        5: ("held", 400, "project_id missing"),
    }
    after = open_tables(spark, root)
    totals = collect_by_key(
        after["bookings"].filter("booking_id < 3"), "booking_id", "total_paid"
    )
    assert totals == {1: 140, 2: 250}
    expected_allocations = {
        (1, 101): 90,
        (2, 101): 10,
        (2, 102): 40,
        (3, 201): 100,
        (3, 202): 150,
    }
    assert collect_allocations(after) == expected_allocations
    statuses = collect_by_key(
        after["payment_schedules"].filter("booking_id = 2"), "instalment_no", "status"
    )
    assert statuses == {1: "Paid", 2: "Partially Paid", 3: "Pending", 4: "Pending"}
    assert collect_by_key(after["agreements"], "agreement_id", "booking_id") == {
        1: 1,
        2: 2,
    }
    assert audit_allocations(after[ALLOCATIONS], after).isEmpty()

    review_quarantine(spark, newer_export, root)
    assert get_latest_version(spark, root) == 3


def test_deferred_status_changes_cascade_or_conflict_on_release(spark, tmp_path):
    root = str(tmp_path / "ledger")
    payments = [payment(1, 3, 1000)]
    first_export = write_export(tmp_path / "a", payments=payments)
    Warehouse(spark, first_export, root).run(post_new_payments)
    quarantine_orphans(spark, first_export, root)

    def make_bookings(status):
        return [
            booking(1),
            *(booking(n, booking_status=status, booked_by="Asha") for n in (2, 3)),
        ]

    second_export = write_export(
        tmp_path / "b", payments=payments, bookings=make_bookings("Agreement Pending")
    )
    Warehouse(spark, second_export, root).run(lambda tx: None)
    third_export = write_export(
        tmp_path / "c",
        payments=payments,
        bookings=make_bookings("Cancelled"),
        blocks=BOTH_BLOCKS,
    )
    assert {
        row.outcome for row in review_quarantine(spark, third_export, root).collect()
    } == {"released"}

    after = open_tables(spark, root)
    assert collect_by_key(
        after["bookings"], "booking_id", "booking_status", "booked_by", "total_paid"
    ) == {
        1: ("Holding", None, 0),
        2: ("Cancelled", "Asha", 0),
        3: ("Completed", "Asha", 1000),
    }
    assert collect_by_key(after["units"], "unit_id", "status") == {
        1: "Hold",
        2: "Available",
        3: "Sold",
    }
    assert after["payment_schedules"].filter("status = 'Cancelled'").count() == 4
    conflicts = collect_by_key(
        get_open_conflicts(after),
        ROW_KEY_COLUMNS,
        "ledger_status",
        "old_status",
        "newer_status",
    )
    assert conflicts == {("bookings", "3"): ("Completed", "Holding", "Cancelled")}
    assert after[DEFERRED_STATUSES].isEmpty()


def test_duplicate_receipt_stays_quarantined_and_new_orphan_is_retracted(
    spark, tmp_path
):
    root = str(tmp_path / "ledger")
    submissions = [receipt_entry(1, 30)]
    receipts = [payment(1, 1, 30, project_id=2, receipt_no="N1"), payment(2, 1, 100)]
    first_export = write_export(
        tmp_path / "a", payments=receipts, submissions=submissions
    )
    for job in quarantine_orphans, payment_intake, post_payments:
        job(spark, first_export, root)

    updated_receipts = [receipts[0], payment(2, 1, 100, project_id=9)]
    newer_export = write_export(
        tmp_path / "b", payments=updated_receipts, projects=[project(1), project(2)]
    )
    quarantined = review_quarantine(spark, newer_export, root).filter(
        "table_name = 'payments'"
    )
    reasons = collect_by_key(quarantined, "row_key", "failed_links")
    assert reasons == {1: "receipt_no taken", 2: "project_id missing"}
    after = open_tables(spark, root)
    assert collect_allocations(after) == {(3, 101): 30}
    assert collect_by_key(
        after["bookings"], "booking_id", "total_paid", "posted_amount"
    ) == {1: (30, 30)}


def test_quarantined_directed_receipt_is_excluded_from_total_paid(spark, tmp_path):
    receipts = [payment(1, 1, 70, schedule_id=999), payment(2, 1, 5)]
    job_args = (
        spark,
        write_export(tmp_path / "a", payments=receipts),
        str(tmp_path / "ledger"),
    )
    assert collect_by_key(post_payments(*job_args), "booking_id", "total_paid")[1] == 75
    quarantine_orphans(*job_args)
    review_quarantine(*job_args)
    assert collect_by_key(
        open_tables(spark, job_args[2])["bookings"], "booking_id", "total_paid"
    ) == {1: 5}


def reference_orphans(tables, quarantined_keys=()) -> dict:
    """Return the amount and failure reasons for each row that belongs in quarantine.

    ``quarantined_keys`` identifies the rows that are already quarantined.
    """
    valid_tables, orphans = {}, {}
    for table in (table for table in DEPENDENCY_ORDER if table in STORED_TABLES):
        rows = {
            (table.name, *map(row.get, get_match_key(table))): row
            for row in tables[table.name]
        }
        violations = {key: [] for key in rows}
        for fk in get_foreign_keys(table):
            parent_columns = fk.parent_columns or fk.columns
            parent_keys, valid_parent_keys = (
                {tuple(map(row.get, parent_columns)) for row in source[fk.parent.name]}
                for source in (tables, valid_tables)
            )
            for key, row in rows.items():
                fk_value = tuple(map(row.get, fk.columns))
                is_unset = None in fk_value or (
                    fk.parent is TEMPLATES and fk_value == ("",)
                )
                if not is_unset and fk_value not in valid_parent_keys:
                    violations[key].append(
                        (
                            fk.rule,
                            "quarantined" if fk_value in parent_keys else "missing",
                        )
                    )
        seen_natural_keys = set()
        for key in sorted(
            rows, key=lambda key: (key in quarantined_keys, rows[key][table.key])
        ):
            if not violations[key]:
                natural_key = tuple(map(rows[key].get, table.natural_key))
                if key in quarantined_keys and natural_key in seen_natural_keys:
                    violations[key].append((",".join(table.natural_key), "taken"))
                seen_natural_keys.add(natural_key)
        valid_tables[table.name] = [
            row for key, row in rows.items() if not violations[key]
        ]
        orphans |= {
            key: (rows[key].get("amount"), "; ".join(map(" ".join, sorted(reasons))))
            for key, reasons in violations.items()
            if reasons
        }
    return orphans


def reference_outcomes(tables) -> dict:
    newer_bookings = {row["booking_id"]: row for row in tables["newer_bookings"]}
    newer_agreements = {
        key: {"booking_id": key}
        | {
            name: row.get(source_column)
            for name, source_column in AGREEMENT_COLUMNS.items()
        }
        for key, row in newer_bookings.items()
        if row.get("agreement_id") is not None
    }
    merged = tables | {"payments": tables["newer_payments"]}
    for name, updates in ("bookings", newer_bookings), ("agreements", newer_agreements):
        merged[name] = list(
            ({row["booking_id"]: row for row in tables[name]} | updates).values()
        )

    quarantined = reference_orphans(tables)
    amounts = {
        ("payments", row["payment_id"]): row["amount"] for row in merged["payments"]
    }
    default_outcomes = {
        key: (
            ("withdrawn", amount, None)
            if key[0] == "payments" and key not in amounts
            else ("released", amounts.get(key), None)
        )
        for key, (amount, _) in quarantined.items()
    }
    return default_outcomes | {
        key: ("held", *row)
        for key, row in reference_orphans(merged, quarantined).items()
    }


@pytest.mark.parametrize("source", ["messy", "sample"])
def test_release_matches_row_by_row_reference(
    spark, messy_dir, data_root, tmp_path, source
):
    folder = messy_dir if source == "messy" else str(data_root / "sf0.01")
    tables = {name: collect_rows(df) for name, df in open_tables(spark, folder).items()}
    outcomes = release_quarantined_rows(spark, folder, str(tmp_path))
    outcomes = collect_by_key(
        outcomes, ROW_KEY_COLUMNS, "outcome", "amount", "failed_links"
    )
    assert outcomes == reference_outcomes(tables)
    assert {"held", "released"} <= {outcome for outcome, _, _ in outcomes.values()}
    assert quarantine_orphans(spark, folder, str(tmp_path)).isEmpty()
