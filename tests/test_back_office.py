"""Test back-office workflows and late-event repair against the reference ledger implementation."""

from collections import Counter

import pytest

from plinth import Warehouse, open_tables
from plinth.domain import AS_OF
from plinth.intake.sheets import filter_accepted, outcome_table
from plinth.maintenance import buyers, deletion
from plinth.plans import back_office
from plinth.sources import files
from plinth.sources.schemas import BOOKING_SHEET, PAYMENT_SHEET
from plinth.statements import load_statement
from plinth.streaming import deliveries, history
from tests import paper_ledger
from tests.builders import (
    agreement,
    block,
    booking,
    buyer,
    collect_by_key,
    project,
    unit,
    write_tables,
)
from tests.comparison import run_sql


def list_commits(spark, root: str) -> list[str]:
    return files.list_folder(spark, f"{root}/_snapshots")


def test_intake_and_post_reports_each_receipts_effect_on_its_booking(
    slicing_spark, messy, messy_dir, tmp_path
):
    result_df = back_office.intake_and_post(slicing_spark, messy_dir, str(tmp_path))
    tables = open_tables(slicing_spark, str(tmp_path))
    bookings, payments = (
        collect_by_key(filter_accepted(tables[outcome_table(sheet)]), "seq")
        for sheet in (BOOKING_SHEET, PAYMENT_SHEET)
    )

    (accounts, units), expected = paper_ledger.post_receipts(messy), {}
    for seq, row in sorted((bookings | payments).items()):
        if seq in bookings:
            price = row["booking_price"]
            template_name = row["schedule_template"]
            steps = paper_ledger.build_payment_plan(
                price, template_name, messy["schedule_templates"]
            )
            terms = row["unit_id"], price, row["agreement_threshold_amount"], steps
            accounts[row["booking_id"]] = paper_ledger.Account(units, *terms)
            continue
        account = accounts[row["booking_id"]]
        prev_allocated = account.allocated
        prev_open_steps = account.open_steps
        had_agreement = account.has_agreement
        account.pay(seq, row["amount"])
        expected[seq] = (
            account.allocated - prev_allocated,
            prev_open_steps - account.open_steps,
            account.total_paid,
            account.has_agreement and not had_agreement,
            account.status,
        )
    assert collect_by_key(result_df, "seq", *result_df.columns[4:]) == expected

    back_office.intake_and_post(slicing_spark, messy_dir, str(tmp_path))
    assert len(list_commits(slicing_spark, str(tmp_path))) == 1


def test_ledger_cycle_recovers_from_interruption_and_is_idempotent(
    spark, messy, messy_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(back_office, "import_payments", interrupt)
        back_office.ledger_cycle(spark, messy_dir, str(tmp_path))
    summary_df = back_office.ledger_cycle(spark, messy_dir, str(tmp_path))

    def get_loaded_lines(statement_name):
        lines = (
            run_sql(messy_dir, load_statement(statement_name))
            .sort_by("line_no")
            .to_pylist()
        )
        return [line for line in lines if line["outcome"] == "loaded"]

    accounts, units = paper_ledger.post_receipts(messy)
    paper_ledger.edit(accounts, messy["ledger_events"])
    for line in get_loaded_lines("load_staged_schedules"):
        step = paper_ledger.Step(line["due_amount"], line["status"], line["due_date"])
        accounts[line["booking_id"]].steps[line["instalment_no"]] = step
    for line in get_loaded_lines("load_staged_payments"):
        accounts[line["booking_id"]].pay(line["payment_id"], line["amount"])

    stored_unit_ids = {row["unit_id"] for row in messy["units"]}
    expected = {}
    for booking_id, account in accounts.items():
        account.sweep(AS_OF)
        counts = Counter(step.status for step in account.steps.values())
        statuses = (
            account.status,
            account.agreement,
            units[account.unit_id] if account.unit_id in stored_unit_ids else None,
        )
        step_counts = (
            len(account.steps),
            counts["Paid"],
            counts["Overdue"],
            counts["Cancelled"],
        )
        expected[booking_id] = (
            account.total_paid,
            account.allocated,
            *statuses,
            *step_counts,
        )
    assert collect_by_key(summary_df, "booking_id", *summary_df.columns[1:]) == expected

    back_office.ledger_cycle(spark, messy_dir, str(tmp_path))
    assert len(list_commits(spark, str(tmp_path))) == 6


def test_late_event_repair_matches_replay_of_all_delivered_events(
    spark, messy, messy_dir, tmp_path
):
    events_by_seq = {event["seq"]: event for event in messy["ledger_events"]}
    on_time, late, high_watermarks = {}, {}, {}
    for batch_no in (1, 2, 3):
        delivered_seqs = {
            row["seq"]
            for row in messy["ledger_deliveries"]
            if row["batch_no"] == batch_no
        }
        new_seqs = sorted(
            delivered_seqs & events_by_seq.keys() - on_time.keys() - late.keys()
        )
        for seq in new_seqs:
            is_late = seq < high_watermarks.get(events_by_seq[seq]["booking_id"], seq)
            (late if is_late else on_time)[seq] = events_by_seq[seq]
        high_watermarks |= {
            events_by_seq[seq]["booking_id"]: seq for seq in new_seqs if seq in on_time
        }

    def replay_ledger(events):
        accounts, _ = paper_ledger.replay_journal(
            list(events.values()), messy["schedule_templates"]
        )
        return {
            booking_id: (
                a.status,
                a.agreement,
                a.received,
                a.total_paid,
                a.allocated,
                a.open_steps,
            )
            for booking_id, a in accounts.items()
        }

    warehouse = Warehouse(spark, messy_dir, str(tmp_path))
    first_batch_df = warehouse.snapshot()["ledger_deliveries"].filter("batch_no = 1")
    warehouse.run(deliveries.take_deliveries, first_batch_df)
    repairs_df = deliveries.repair_late_bookings(spark, messy_dir, str(tmp_path))

    unrepaired = replay_ledger(on_time)
    repaired = replay_ledger(on_time | late)
    empty_state = (None,) * 6
    assert collect_by_key(repairs_df, "booking_id", *repairs_df.columns[1:]) == {
        booking_id: (
            count,
            *unrepaired.get(booking_id, empty_state)[::2],
            *repaired.get(booking_id, empty_state),
        )
        for booking_id, count in Counter(
            event["booking_id"] for event in late.values()
        ).items()
    }
    state_df = history.ledger_state(warehouse.snapshot())
    assert collect_by_key(state_df, "booking_id", *state_df.columns[1:]) == repaired

    deliveries.repair_late_bookings(spark, messy_dir, str(tmp_path))
    assert len(list_commits(spark, str(tmp_path))) == 3


def test_merge_rerun_does_not_match_unrelated_buyers_on_placeholder_phone(
    spark, tmp_path
):
    # Eleven synthetic buyers share a placeholder phone number. Merging two of them leaves only ten.
    buyer_rows = [buyer(n, phone="0" * 10) for n in range(1, 12)]
    buyer_rows[1] |= {"email": buyer_rows[0]["email"], "address": " 1 Hill Rd"}
    related_rows = {
        "bookings": [booking(1, client_id=2)],
        "agreements": [agreement(1, None, client_id=2)],
    }
    paths = write_tables(tmp_path / "export", buyers=buyer_rows, **related_rows), str(
        tmp_path / "ledger"
    )
    for _ in range(2):
        merged_df = buyers.merge_duplicate_buyers(spark, *paths)
        actual = collect_by_key(
            merged_df, "client_id", "address", *merged_df.columns[-4:]
        )
        unmerged_buyers = dict.fromkeys(range(3, 12), (None, 1, 0, 0, 0))
        assert actual == {1: (" 1 Hill Rd", 2, 1, 1, 1)} | unmerged_buyers
    assert collect_by_key(
        open_tables(spark, paths[1])[buyers.RETIRED_BUYERS], "client_id", "survivor_id"
    ) == {2: 1}


def test_cascade_deletes_block_and_units_unless_a_unit_was_ever_booked(spark, tmp_path):
    export_dir = write_tables(
        tmp_path / "export",
        projects=[project(1, status="On Hold"), project(2)],
        blocks=[
            block(1, "A"),
            block(2, "a"),
            block(3, "B"),
            block(4, "A", project_id=2),
        ],
        units=[unit(1), unit(2), unit(3, block_code="a"), unit(4, block_code="Z")],
        bookings=[booking(3, booking_status="Cancelled")],
    )
    report_df = deletion.cascade_delete_blocks(
        spark, export_dir, str(tmp_path / "ledger")
    )
    assert collect_by_key(
        report_df, "block_id", "unit_count", "blockers", "refused"
    ) == {
        1: (2, 0, False),
        2: (1, 1, True),
        3: (0, 0, False),
    }
    tables = open_tables(spark, str(tmp_path / "ledger"))
    assert set(collect_by_key(tables["blocks"], "block_id")) == {2, 4}
    assert set(collect_by_key(tables["units"], "unit_id")) == {3, 4}
    assert tables[deletion.BLOCKERS].collect() == [("blocks", 2, "bookings", 3)]
