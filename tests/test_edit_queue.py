"""Test that queued edits are merged on read, modify no stored rows and match in-order updates."""

from plinth.cli import main
from plinth.ledger.posting import post_new_payments
from plinth.lifecycle.edits import (
    EDIT_LOG,
    QUEUED_EDITS,
    apply_status_edits,
    summarize_booking_statuses,
)
from plinth.reports.inventory import inventory_status
from plinth.sources.snapshots import get_latest_version
from plinth.statements import load_statement
from plinth.streaming.edit_queue import (
    EDIT_QUEUE,
    merge_queued_edits,
    with_queued_edits,
)
from tests.builders import (
    booking,
    event,
    collect_by_key,
    payment,
    standard_plan,
    unit,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import StreamFeed, split_into_ranges


def collect_booking_statuses(bookings_df):
    return collect_by_key(bookings_df, "booking_id", *bookings_df.columns[1:])


def test_out_of_order_edits_match_batch_result_before_and_after_merge(
    spark, messy, messy_dir, tmp_path
):
    first, second, third = split_into_ranges(messy["ledger_events"], "seq", 3)
    feed = StreamFeed(spark, messy_dir, tmp_path, EDIT_QUEUE)
    tables = feed.deliver(third, first + third, second + first)
    assert [name for name in tables if not tables.locations[name].exported] == [
        QUEUED_EDITS
    ]
    queued_seqs = set(collect_by_key(tables[QUEUED_EDITS], "seq"))

    expected = run_sql(messy_dir, load_statement("apply_status_edits"))
    assert_same_rows(summarize_booking_statuses(with_queued_edits(tables)), expected)
    merged_tables = feed.warehouse.run(merge_queued_edits)
    assert_same_rows(summarize_booking_statuses(merged_tables), expected)
    assert collect_by_key(merged_tables[EDIT_LOG], "seq", "late") == dict.fromkeys(
        queued_seqs, False
    )

    assert feed.warehouse.run(merge_queued_edits)[QUEUED_EDITS].isEmpty()
    assert get_latest_version(spark, feed.warehouse.root) == 4


def test_queued_edits_apply_to_latest_state_in_seq_order_across_jobs(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed",
        units=[unit(1), unit(2)],
        bookings=[booking(1), booking(2)],
        payment_schedules=standard_plan(2),
        payments=[payment(1, 1, 200)],
        ledger_events=[event(9, 2, "booking_status", status="Holding")],
    )
    feed = StreamFeed(spark, seed_dir, tmp_path, EDIT_QUEUE)
    signing_event = event(1, 1, "agreement_status", status="Done")
    feed.deliver([signing_event, event(2, 2, "booking_status", status="Cancelled")])

    live_tables = with_queued_edits(feed.warehouse.run(post_new_payments))
    signed_state = "Payment Collection", "Done", "Payment Collection", 0
    assert collect_booking_statuses(summarize_booking_statuses(live_tables)) == {
        1: signed_state,
        2: ("Cancelled", None, "Available", 4),
    }
    assert dict(inventory_status(spark, live_tables).collect()) == {
        "Available": 1,
        signed_state[2]: 1,
    }

    expected = {1: signed_state, 2: ("Holding", None, "Available", 4)}
    assert (
        collect_booking_statuses(
            apply_status_edits(spark, seed_dir, feed.warehouse.root)
        )
        == expected
    )
    tables_with_late_edit = feed.deliver(
        [event(5, 2, "booking_status", status="Completed")]
    )
    assert (
        collect_booking_statuses(
            summarize_booking_statuses(with_queued_edits(tables_with_late_edit))
        )
        == expected
    )
    assert collect_by_key(
        feed.warehouse.run(merge_queued_edits)[EDIT_LOG], "seq", "late"
    )[5]


def test_cli_shows_and_merges_queued_edits(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", units=[unit(1)], bookings=[booking(1)])
    feed = StreamFeed(spark, seed_dir, tmp_path, EDIT_QUEUE)
    feed.deliver([event(1, 1, "booking_status", status="Cancelled")])

    def run_inventory_report(output_name, *options):
        path_args = (
            "--data",
            feed.warehouse.root,
            "--output",
            str(tmp_path / output_name),
        )
        main(["run", "inventory_status", *path_args, *options], spark)
        return dict(spark.read.parquet(path_args[-1]).collect())

    assert run_inventory_report("stored") == {"Hold": 1}
    assert run_inventory_report("live", "--queued") == {"Available": 1}
    main(["merge-edits", "--warehouse", feed.warehouse.root], spark)
    assert run_inventory_report("merged") == {"Available": 1}
