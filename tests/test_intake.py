"""Test the records that intake jobs store, log and quarantine. Invalid entries are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from plinth import Warehouse, open_tables
from plinth.domain import AS_OF, start_of_day
from plinth.intake import entries, retry, sheets, staging
from plinth.sources.schemas import (
    BOOKING_SHEET,
    CLIENT_SHEET,
    PAYLOAD_SHEET,
    PAYMENT_SHEET,
    TEMPLATE_SHEET,
)
from tests.builders import (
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

CLIENT = {
    "client_code": "C2",
    "client_name": " Asha ",
    "dob": "7/4/1990",
    "address": "1,\nHill Rd",
}
SALE = {
    "booking_code": "BK2",
    "project_name": "P1",
    "unit_number": "U2",
    "client_code": "C2",
    "booking_date": "soon",
    "booking_price": "1,000/-",
    "schedule_template": "Halves",
}
RECEIPT = {
    "booking_code": "BK2",
    "instalment_no": "2",
    "receipt_no": "R2",
    "payment_date": "2025-06-30",
    "amount": "118",
    "basic_amount": "100",
    "gst_amount": "18",
    "bank_name": " \t",
    "remarks": " thanks\n",
}
STORED_ROWS = {
    "projects": [project(1)],
    "units": [unit(n, status="Available") for n in (1, 2, 3)],
    "buyers": [buyer(1)],
    "bookings": [booking(1)],
    "payment_schedules": [instalment(1, 1, 100)],
    # Orphaned payment: its booking is missing from the export.
    "payments": [payment(1, 4, 50)],
    "schedule_templates": [*template("Halves", 50, 50), *template("Short", 99)],
}


@pytest.fixture(scope="module")
def taken_in(spark, tmp_path_factory):
    """Return the tables after three intake runs: the first rows, all rows, and a full replay."""
    submissions = [
        entry(10, BOOKING_SHEET, **SALE),
        entry(11, CLIENT_SHEET, **CLIENT),
        entry(
            12,
            BOOKING_SHEET,
            **SALE | {"unit_number": "U3", "schedule_template": "Short"},
        ),
        entry(13, PAYMENT_SHEET, **RECEIPT),
        entry(14, BOOKING_SHEET, **SALE),
        entry(15, BOOKING_SHEET, **SALE | {"schedule_template": "Short"}),
        entry(16, PAYMENT_SHEET, **RECEIPT | {"gst_amount": ""}),
        entry(17, PAYMENT_SHEET, **RECEIPT | {"booking_code": " bk2 "}),
        entry(18, PAYMENT_SHEET, **RECEIPT),
        entry(19, PAYMENT_SHEET, **RECEIPT),
        entry(20, CLIENT_SHEET, client_code="C3", sheet_name="Visits"),
        entry(
            21, CLIENT_SHEET, client_code="C4", client_name="Unticked", submit="true"
        ),
    ]
    seed_dir = write_tables(
        tmp_path_factory.mktemp("forms"), submissions=submissions, **STORED_ROWS
    )
    warehouse = Warehouse(spark, seed_dir)
    submissions_df = warehouse.snapshot()["submissions"]
    for batch_df in (
        submissions_df.filter("seq <= 11"),
        submissions_df,
        submissions_df,
    ):
        warehouse.run(sheets.take_forms, batch_df)
    return warehouse.snapshot()


def test_logs_each_submitted_entry_once_and_clears_submit_flag_on_success(taken_in):
    success = ("FALSE", "Row inserted successfully")
    assert collect_by_key(
        taken_in[sheets.SUBMISSION_LOG], "seq", "submit", "message"
    ) == {
        10: ("TRUE", "Client C2 not found"),
        11: success,
        12: ("TRUE", "Total percentage for template Short is not 100"),
        13: ("TRUE", "Booking not found for code BK2"),
        14: success,
        15: ("TRUE", "Duplicate booking code"),
        16: ("TRUE", "Amount mismatch"),
        17: ("TRUE", "Booking not found for code  bk2 "),
        18: success,
        19: ("TRUE", "Duplicate receipt"),
        20: ("TRUE", "Unknown sheet: Visits"),
    }


def test_rejected_entries_are_quarantined_with_raw_values(taken_in):
    cells = collect_by_key(taken_in[sheets.QUARANTINE], "seq", "cells")
    assert set(cells) == {10, 12, 13, 15, 16, 17, 19, 20}
    assert SALE.items() <= set(cells[10]) and RECEIPT.items() <= set(cells[19])
    assert cells[20] == [("client_code", "C3")]


def test_accepted_entries_are_stored_with_all_fields_and_foreign_keys(taken_in):
    client_row = collect_by_key(taken_in["buyers"], "client_code")["C2"]
    booking_row = collect_by_key(taken_in["bookings"], "booking_code")["BK2"]
    payment_row = collect_by_key(taken_in["payments"], "receipt_no")["R2"]

    assert (CLIENT | {"dob": date(1990, 7, 4)}).items() <= client_row.items()
    assert {
        "client_id": client_row["client_id"],
        "unit_id": 2,
        "booking_status": "Holding",
        "booking_date": None,
        "agreement_threshold_amount": 0,
        "agreement_threshold_percent": 20,
        "remarks": "",
    }.items() <= booking_row.items()
    assert {
        "booking_id": booking_row["booking_id"],
        "schedule_id": None,
        "gst_amount": 18,
        "bank_name": None,
        "remarks": "thanks",
    }.items() <= payment_row.items()
    assert {row["created_at"] for row in (client_row, booking_row, payment_row)} == {
        start_of_day(AS_OF)
    }


def test_new_booking_does_not_reuse_id_referenced_by_orphaned_payment(taken_in):
    assert collect_by_key(taken_in["bookings"], "booking_code", "booking_id")["BK2"] > 4


def test_only_accepted_booking_holds_unit_and_gets_payment_schedule(taken_in):
    statuses = collect_by_key(taken_in["units"], "unit_id", "status")
    assert statuses == {1: "Available", 2: "Hold", 3: "Available"}
    due_amounts = collect_by_key(
        taken_in["payment_schedules"], "schedule_id", "due_amount"
    )
    assert [due_amounts[schedule_id] for schedule_id in sorted(due_amounts)] == [
        100,
        500,
        500,
    ]


def test_payloads_must_be_exactly_one_json_object(spark, tmp_path):
    fields = {
        "project_id": 1,
        "booking_id": "1",
        "receipt_no": "J1",
        "payment_date": "2025-01-31",
    }
    fields |= {
        "amount": 1234567890.125,
        "basic_amount": "1234567890.13",
        "gst_amount": 0,
    }
    valid_json = json.dumps(fields)
    malformed = [
        f"{valid_json} x",
        f"{valid_json}]",
        f"{valid_json},{{}}",
        valid_json.replace('"', "'"),
        '{"a":NaN}',
        "7",
    ]
    expected = dict.fromkeys(malformed, "bad_json") | {
        "{}": "missing_field",
        json.dumps(fields | {"booking_id": 1.0}): "bad_value",
        json.dumps(fields | {"booking_id": 9}): "unknown_booking",
        f"\n{valid_json} ": None,
        json.dumps(fields | {"project_id": 9}): "duplicate_receipt",
    }
    rows = [
        entry(seq, PAYLOAD_SHEET, payload=payload)
        for seq, payload in enumerate(expected)
    ]
    tables = open_tables(spark, write_tables(tmp_path, submissions=rows, **STORED_ROWS))
    outcomes_df = entries.vet_payloads(
        sheets.get_ready_entries(tables["submissions"], PAYLOAD_SHEET), tables
    )
    assert collect_by_key(outcomes_df, "seq", "error", "amount") == {
        seq: (error, None if error else Decimal("1234567890.13"))
        for seq, error in enumerate(expected.values())
    }


def test_quoted_and_unquoted_json_numbers_are_parsed_losslessly(spark, tmp_path):
    payload_template = """{"project_id": 1, "booking_id": 1, "payment_date": "2025-01-31", "gst_amount": 0e0,
        "receipt_no": <2025.%d0>, "amount":<100.00499999999999999>, "basic_amount": <1E+2>,
        "remarks": "see \\": 1, \\\\", "extra": [-1.5, {"deep": 2}]}"""
    unquoted = payload_template.replace("<", "").replace(">", "")
    payloads = [payload_template.replace("<", '"').replace(">", '"') % 0, unquoted % 1]
    payloads += [
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": +1}',
        '{"a": 1 2}',
        '{"a": "x\\1}',
    ]
    rows = [
        entry(seq, PAYLOAD_SHEET, payload=payload)
        for seq, payload in enumerate(payloads)
    ]
    outcomes_df = sheets.payment_json_intake(
        spark, write_tables(tmp_path, submissions=rows, **STORED_ROWS)
    )
    assert collect_by_key(
        outcomes_df, "seq", "error", "receipt_no", "amount", "remarks"
    ) == {
        0: (None, "2025.00", 100, 'see ": 1, \\'),
        1: (None, "2025.10", 100, 'see ": 1, \\'),
    } | dict.fromkeys(
        range(2, 8), ("bad_json", None, None, None)
    )


def test_corrected_entries_are_revalidated_with_original_seq(spark, tmp_path):
    submissions = [
        entry(
            1, PAYMENT_SHEET, **RECEIPT | {"booking_code": "BK3", "receipt_no": "R3"}
        ),
        entry(2, BOOKING_SHEET, **SALE | {"unit_number": "u2"}),
        entry(3, CLIENT_SHEET, **CLIENT),
        entry(4, BOOKING_SHEET, **SALE | {"booking_code": "BK3", "unit_number": "U3"}),
        entry(5, PAYMENT_SHEET, **RECEIPT),
        entry(
            6, PAYMENT_SHEET, **RECEIPT | {"booking_code": "bk1", "receipt_no": "R1"}
        ),
        entry(7, PAYLOAD_SHEET, payload="{}", submit="TRUE"),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, submissions=submissions, **STORED_ROWS)
    )
    warehouse.run(sheets.take_sheet, warehouse.snapshot()["submissions"], PAYLOAD_SHEET)
    warehouse.run(sheets.take_forms, warehouse.snapshot()["submissions"])
    corrections_sql = "VALUES (2, 'U2', 'BK2'), (6, NULL, 'BK1') AS edits(seq, unit_number, booking_code)"
    tables = warehouse.run(retry.retry_entries, spark.sql(corrections_sql))

    success_msg = sheets.SUCCESS_MESSAGE
    unknown_sheet_msg = "Unknown sheet: Payments_Json"
    assert collect_by_key(
        tables[retry.RETRIES], "seq", "corrected", "first_message", "message"
    ) == {
        1: (False, "Booking not found for code BK3", success_msg),
        2: (True, "Unit u2 not found for project P1", success_msg),
        5: (False, "Booking not found for code BK2", success_msg),
        6: (True, "Booking not found for code bk1", "Duplicate receipt"),
        7: (False, unknown_sheet_msg, unknown_sheet_msg),
    }
    tables = warehouse.run(retry.retry_entries)
    submit_flags = collect_by_key(
        tables[sheets.SUBMISSION_LOG].filter("submit IS NOT NULL"), "seq", "submit"
    )
    assert submit_flags == dict.fromkeys(range(1, 6), "FALSE") | {6: "TRUE", 7: "TRUE"}
    quarantined = collect_by_key(tables[sheets.QUARANTINE], ("seq", "message"), "cells")
    assert set(quarantined) == {
        (6, "Duplicate receipt"),
        (7, unknown_sheet_msg),
        (7, "missing_field"),
    }
    assert ("booking_code", "BK1") in quarantined[6, "Duplicate receipt"]
    receipts = collect_by_key(tables["payments"], "payment_id", "receipt_no")
    assert sorted(receipts.values()) == ["R1", "R2", "R3"]
    assert collect_by_key(tables["units"], "unit_id", "status")[2] == "Hold"
    assert len(collect_by_key(tables["payment_schedules"], "schedule_id")) == 5


def test_template_steps_are_appended_once(spark, tmp_path):
    step = {"template_name": " Half ", "instalment_no": "3rd", "milestone_name": "Slab"}
    rows = [
        entry(seq, TEMPLATE_SHEET, **step, percentage=f"{seq}.5%") for seq in (1, 2)
    ]
    seed_dir = write_tables(tmp_path / "seed", submissions=rows)
    warehouse_dir = str(tmp_path / "warehouse")
    for _ in range(2):
        outcomes_df = sheets.template_bulk_upload(spark, seed_dir, warehouse_dir)
    assert collect_by_key(outcomes_df, "seq", "error") == {1: None, 2: "duplicate_step"}
    stored = open_tables(spark, warehouse_dir)["schedule_templates"].collect()
    assert stored == [("Half", 3, "Slab", Decimal("1.5"))]


def test_payment_import_is_idempotent_and_assigns_consecutive_ids(spark, tmp_path):
    defaults = {"payment_date": AS_OF, "amount": 5, "basic_amount": 5, "gst_amount": 0}
    lines = [
        {**defaults, "line_no": 10, "booking_code": " bk1 ", "receipt_no": "S1"},
        {**defaults, "line_no": 20, "booking_code": "BK1\t", "receipt_no": "S2"},
        {**defaults, "line_no": 30, "booking_code": "BK1", "receipt_no": "S2"},
    ]
    seed_dir = write_tables(tmp_path / "seed", staging_payments=lines, **STORED_ROWS)
    warehouse_dir = str(tmp_path / "warehouse")
    for _ in range(2):
        outcomes_df = staging.load_staged_payments(spark, seed_dir, warehouse_dir)
    assert collect_by_key(outcomes_df, "line_no", "outcome") == {
        10: "loaded",
        20: "unmatched",
        30: "loaded",
    }
    quarantine_df = open_tables(spark, warehouse_dir)["payment_import_quarantine"]
    assert collect_by_key(quarantine_df, "line_no", "booking_code") == {20: "BK1\t"}

    reimport_df = staging.load_staged_payments(
        spark, seed_dir, warehouse_dir, import_id="second try"
    )
    expected = {10: "duplicate", 20: "unmatched", 30: "duplicate"}
    assert collect_by_key(reimport_df, "line_no", "outcome") == expected
    stored = collect_by_key(
        open_tables(spark, warehouse_dir)["payments"], "payment_id", "receipt_no"
    )
    assert stored == {1: "R1", 2: "S1", 3: "S2"}


def test_overwritten_staging_data_is_loaded_and_preserves_nulls(spark, tmp_path):
    def stage_and_load(*numbers):
        defaults = {"booking_code": "BK1", "payment_date": AS_OF, "gst_amount": 0}
        defaults |= {"amount": 5, "basic_amount": 5, "due_amount": 5}
        lines = [
            {
                **defaults,
                "line_no": line_no,
                "receipt_no": f"S{number}",
                "instalment_no": number,
            }
            for line_no, number in enumerate(numbers)
        ]
        staged = {"staging_payments": lines, "staging_payment_schedules": lines}
        paths = write_tables(tmp_path / "seed", **staged, **STORED_ROWS), str(
            tmp_path / "warehouse"
        )
        return (
            collect_by_key(
                staging.load_staged_payments(spark, *paths), "receipt_no", "outcome"
            ),
            collect_by_key(
                staging.load_staged_schedules(spark, *paths), "instalment_no", "outcome"
            ),
        )

    assert stage_and_load(2) == ({"S2": "loaded"}, {2: "loaded"})
    assert stage_and_load(3, 2) == (
        {"S3": "loaded", "S2": "duplicate"},
        {3: "loaded", 2: "duplicate"},
    )
    payments_df = open_tables(spark, str(tmp_path / "warehouse"))["payments"]
    assert collect_by_key(payments_df, "payment_id", "receipt_no", "created_at") == {
        1: ("R1", None),
        2: ("S2", None),
        3: ("S3", None),
    }


def test_load_inserts_staged_instalments_and_merge_updates_due_dates(spark, tmp_path):
    defaults = {"booking_code": "bk1", "due_date": AS_OF, "due_amount": 7}
    lines = [
        {**defaults, "line_no": number, "instalment_no": number}
        for number in (1, 2, 3, 16)
    ]
    seed_dir = write_tables(
        tmp_path / "seed", staging_payment_schedules=lines, **STORED_ROWS
    )
    warehouse_dir = str(tmp_path / "warehouse")

    def collect_schedules():
        schedules_df = open_tables(spark, warehouse_dir)["payment_schedules"]
        columns = ("instalment_no", "due_amount", "due_date")
        return sorted(collect_by_key(schedules_df, "schedule_id", *columns).values())

    for _ in range(2):
        staging.load_staged_schedules(spark, seed_dir, warehouse_dir)
    assert collect_schedules() == [(1, 100, None), (2, 7, AS_OF), (3, 7, AS_OF)]
    quarantine_df = open_tables(spark, warehouse_dir)["schedule_import_quarantine"]
    assert collect_by_key(quarantine_df, "line_no", "outcome") == {
        1: "duplicate",
        16: "invalid",
    }

    staging.merge_staged_due_dates(spark, seed_dir, warehouse_dir)
    assert collect_schedules() == [(1, 100, AS_OF), (2, 7, AS_OF), (3, 7, AS_OF)]
    assert (
        staging.merge_staged_due_dates(spark, seed_dir, warehouse_dir)
        .filter("changed")
        .isEmpty()
    )
