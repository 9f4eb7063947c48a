"""Streaming results match the reference ledger across batch boundaries, restarts and replays."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from plinth.intake.sheets import filter_accepted, get_form_log, outcome_table
from plinth.ledger.allocation import ALLOCATIONS
from plinth.ledger.posting import post_new_payments
from plinth.lifecycle.edits import summarize_booking_statuses
from plinth.maintenance.clustering import cluster_tables
from plinth.sources.schemas import BOOKING_SHEET, PAYMENT_SHEET
from plinth.statements import load_statement
from plinth.streaming import deliveries, entries, history, journal, receipts
from tests import paper_ledger
from tests.builders import (
    booking,
    buyer,
    entry,
    event,
    collect_by_key,
    payment,
    project,
    collect_rows,
    standard_plan,
    unit,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import StreamFeed, split_into_ranges


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, messy, messy_dir, tmp_path, monkeypatch
):
    feed = StreamFeed(spark, messy_dir, tmp_path, receipts.ALLOCATIONS)
    first, second = split_into_ranges(messy["payments"], "payment_id", 2)

    def fail_after(func):
        def wrapper(*args, **kwargs):
            func(*args, **kwargs)
            raise InterruptedError

        return wrapper

    feed.drop(first)
    with pytest.raises(StreamingQueryException):
        feed.resume(replace(feed.job, step=fail_after(feed.job.step)))
    assert ALLOCATIONS not in feed.warehouse.snapshot()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feed.warehouse, "commit", fail_after(feed.warehouse.commit))
        feed.resume()
    assert ALLOCATIONS in feed.warehouse.snapshot()

    expected = run_sql(messy_dir, load_statement("allocation_steps"))
    assert_same_rows(
        feed.deliver(second)[ALLOCATIONS].select(expected.column_names), expected
    )


def test_stream_on_branched_warehouse_does_not_skip_batches(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", bookings=[booking(1)])
    trunk = StreamFeed(spark, seed, tmp_path / "trunk", receipts.BALANCES)
    trunk.deliver([payment(1, 1, 10)])
    branch = StreamFeed(
        spark, trunk.warehouse.root, tmp_path / "branch", receipts.BALANCES
    )
    balances_df = receipts.booking_balances(branch.deliver([payment(2, 1, 5)]))
    assert collect_by_key(balances_df, "booking_id", "paid_amount") == {1: 15}


def test_monthly_revenue_is_updated_after_each_batch(spark, messy, messy_dir, tmp_path):
    feed = StreamFeed(spark, messy_dir, tmp_path, receipts.REVENUE)
    expected = Counter()
    for batch in (messy["payments"][:300], messy["payments"][300:]):
        for row in batch:
            expected[row["payment_date"].replace(day=1)] += row["amount"]
        revenue_df = feed.deliver(batch)[receipts.MONTHLY_REVENUE]
        assert collect_by_key(revenue_df, "month", "total_revenue") == dict(expected)


def test_balances_are_independent_of_arrival_order(spark, messy, messy_dir, tmp_path):
    payments = messy["payments"]
    feed = StreamFeed(spark, messy_dir, tmp_path, receipts.BALANCES)
    snapshot = feed.deliver(payments[:20], [], payments[20:400], payments[400:])

    expected = {}
    for booking_row in messy["bookings"]:
        matched = [
            row for row in payments if row["booking_id"] == booking_row["booking_id"]
        ]
        latest = max(
            ((row["payment_id"], row["payment_date"]) for row in matched),
            default=(None, None),
        )
        paid = sum(row["amount"] for row in matched)
        expected[booking_row["booking_id"]] = (
            paid,
            len(matched),
            booking_row["booking_price"] - paid,
            *latest,
        )
    balances_df = receipts.booking_balances(snapshot)
    assert (
        collect_by_key(balances_df, "booking_id", *balances_df.columns[1:]) == expected
    )
    assert set(collect_by_key(snapshot[receipts.UNMATCHED_RECEIPTS], "payment_id")) == {
        row["payment_id"] for row in payments if row["booking_id"] not in expected
    }


def test_journal_stream_deduplicates_and_quarantines_late_events(
    slicing_spark, messy, messy_dir, tmp_path
):
    first, second, third = split_into_ranges(messy["ledger_events"], "seq", 3)
    late_event = event(min(row["seq"] for row in second) + 1, 1, "payment", amount=5)
    feed = StreamFeed(slicing_spark, messy_dir, tmp_path, journal.LEDGER)
    snapshot = feed.deliver(
        first, second + first[:200], [*third, *second[:200], late_event, late_event]
    )

    accounts, unit_statuses = paper_ledger.replay_journal(
        messy["ledger_events"], messy["schedule_templates"]
    )
    state_df = history.ledger_state(snapshot)
    assert collect_by_key(state_df, "booking_id", *state_df.columns[1:]) == {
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
    assert collect_by_key(
        snapshot[history.ALLOCATIONS], ("seq", "instalment_no"), "allocated_amount"
    ) == {
        (seq, instalment_no): amount
        for a in accounts.values()
        for seq, instalment_no, amount in a.allocations
    }
    unit_writes = collect_rows(
        snapshot[history.STATUS_WRITES].filter("entity = 'unit'").orderBy("seq")
    )
    assert {row["unit_id"]: row["status"] for row in unit_writes} == unit_statuses
    assert collect_by_key(snapshot[journal.LATE_EVENTS], "seq", "amount") == {
        late_event["seq"]: 5
    }

    root = feed.warehouse.root
    repaired_df = deliveries.repair_late_bookings(
        slicing_spark, str(tmp_path / "no input"), root
    )
    assert collect_by_key(repaired_df, "booking_id", "received") == {
        1: accounts[1].received + 5
    }


def test_streamed_status_edits_match_batch_result(
    spark, messy, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("plinth.maintenance.clustering.ROWS_PER_BUCKET", 30)
    first, second = split_into_ranges(messy["ledger_events"], "seq", 2)
    snapshot = StreamFeed(spark, messy_dir, tmp_path, journal.STATUS_EDITS).deliver(
        first, second + first
    )
    assert_same_rows(
        summarize_booking_statuses(snapshot),
        run_sql(messy_dir, load_statement("apply_status_edits")),
    )
    assert len(snapshot.paths("bookings")) == 3


def test_live_ledger_matches_row_by_row_processing(spark, messy, messy_dir, tmp_path):
    feed = StreamFeed(spark, messy_dir, tmp_path, entries.LIVE_LEDGER)
    snapshot = feed.deliver(*split_into_ranges(messy["submissions"], "seq", 2))
    assert_same_rows(
        get_form_log(snapshot),
        run_sql(messy_dir, load_statement("form_submit_dispatch")),
    )

    accounts, unit_statuses = paper_ledger.post_receipts(messy)
    booking_codes = {
        row["booking_id"]: row["booking_code"] for row in messy["bookings"]
    }
    accepted_bookings, accepted_payments = (
        collect_by_key(filter_accepted(snapshot[outcome_table(sheet)]), "seq")
        for sheet in (BOOKING_SHEET, PAYMENT_SHEET)
    )
    for seq, row in sorted((accepted_bookings | accepted_payments).items()):
        booking_id = row["booking_id"]
        if seq in accepted_payments:
            accounts[booking_id].pay(seq, row["amount"])
            continue
        price = row["booking_price"]
        threshold = row["agreement_threshold_amount"]
        plan = paper_ledger.build_payment_plan(
            price, row["schedule_template"], messy["schedule_templates"]
        )
        accounts[booking_id] = paper_ledger.Account(
            unit_statuses, row["unit_id"], price, threshold, plan
        )
        booking_codes[booking_id], unit_statuses[row["unit_id"]] = (
            row["booking_code"],
            "Hold",
        )

    columns = (
        "total_paid",
        "allocated",
        "open_instalments",
        "booking_status",
        "agreement_status",
    )
    assert collect_by_key(
        entries.live_bookings(snapshot), "booking_code", *columns
    ) == {
        booking_codes[booking_id]: (
            a.total_paid,
            a.allocated,
            a.open_steps,
            a.status,
            a.agreement,
        )
        for booking_id, a in accounts.items()
    }
    assert (
        collect_by_key(snapshot["units"], "unit_id", "status").items()
        <= unit_statuses.items()
    )


def test_latest_entry_in_batch_determines_unit_status(spark, tmp_path):
    def make_booking_entry(seq, unit_no):
        cells = {"project_name": "P1", "client_code": "C1", "booking_price": "5"}
        return entry(
            seq,
            BOOKING_SHEET,
            booking_code=f"N{seq}",
            unit_number=f"U{unit_no}",
            **cells,
        )

    def make_full_payment_entry(seq, booking_id):
        cells = {"payment_date": "1/2/2025", "amount": "1000", "basic_amount": "1000"}
        return entry(
            seq,
            PAYMENT_SHEET,
            booking_code=f"BK{booking_id}",
            receipt_no=f"R{seq}",
            **cells,
        )

    seed = write_tables(
        tmp_path / "seed",
        projects=[project(1)],
        buyers=[buyer(1)],
        units=[unit(1), unit(2)],
        bookings=[booking(1), booking(2)],
    )
    batch = [
        make_full_payment_entry(1, 1),
        make_booking_entry(2, 1),
        make_booking_entry(3, 2),
        make_full_payment_entry(4, 2),
    ]
    snapshot = StreamFeed(spark, seed, tmp_path, entries.LIVE_LEDGER).deliver(batch)
    assert collect_by_key(snapshot["units"], "unit_id", "status") == {
        1: "Hold",
        2: "Sold",
    }


def test_receipt_batch_writes_one_balance_per_affected_booking(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", bookings=[booking(n) for n in range(2000)])
    feed = StreamFeed(spark, seed, tmp_path, receipts.BALANCES)
    initial_paths = feed.deliver([payment(n, n, 1) for n in range(2000)]).paths(
        receipts.BALANCE_UPDATES
    )
    feed.drop([payment(2000 + n, 97 * n if n < 20 else 0, 10) for n in range(1000)])

    def update_then_fail(tx, batch_df):
        receipts.update_balances(tx, batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        feed.resume(replace(feed.job, step=update_then_fail))
    snapshot = feed.resume()
    *retained_paths, new_path = snapshot.paths(receipts.BALANCE_UPDATES)
    expected_paid = {97 * n: 11 for n in range(20)} | {0: 9811}
    assert retained_paths == initial_paths
    assert (
        collect_by_key(spark.read.parquet(new_path), "booking_id", "paid_amount")
        == expected_paid
    )
    assert collect_by_key(
        receipts.booking_balances(snapshot), "booking_id", "balance"
    ) == {n: 1000 - expected_paid.get(n, 1) for n in range(2000)}


def test_small_batch_rewrites_at_most_one_partition_per_table(spark, tmp_path):
    ids = range(1, 101)
    seed_tables = {
        "units": [unit(n) for n in ids],
        "bookings": [booking(n) for n in ids],
        "payment_schedules": [
            instalment | {"due_date": date(2026, n % 12 + 1, 1)}
            for n in ids
            for instalment in standard_plan(n)
        ],
        "payments": [payment(n, n, 150) for n in ids],
    }
    feed = StreamFeed(
        spark,
        write_tables(tmp_path / "seed", **seed_tables),
        tmp_path,
        entries.LIVE_LEDGER,
    )
    feed.warehouse.run(post_new_payments)
    before = feed.warehouse.run(cluster_tables, seed_tables, 20)

    cells = {"payment_date": "1/2/2025", "amount": "850", "basic_amount": "850"}
    after = feed.deliver(
        [entry(1, PAYMENT_SHEET, booking_code="BK50", receipt_no="N1", **cells)]
    )
    replaced_paths = [
        set(before.paths(name)) - set(after.paths(name)) for name in seed_tables
    ]
    assert [len(before.paths(name)) for name in seed_tables] == [5, 5, 12, 1]
    assert list(map(len, replaced_paths)) == [1, 1, 1, 0]
    actual = collect_by_key(
        entries.live_bookings(after), "booking_code", "open_instalments", "unit_status"
    )
    assert actual == {f"BK{n}": (3, "Hold") for n in ids} | {"BK50": (0, "Sold")}
