"""Test streaming totals for corrected, moved and withdrawn receipts.

Totals must be correct in any arrival order and across restarts.
"""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from plinth import open_tables
from plinth.cli import main
from plinth.streaming.revisions import (
    REVISED_RECEIPTS,
    REVISED_TOTALS,
    append_totals,
    revised_balances,
    revised_revenue,
    compute_revisions,
)
from plinth.streaming.upkeep import trim_histories
from tests.builders import booking, collect_by_key, payment, write_rows, write_tables
from tests.feeds import StreamFeed

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


class RevisionFeed(StreamFeed):
    def __init__(self, spark, seed, folder):
        super().__init__(spark, seed, folder, REVISED_RECEIPTS)

    def drop(self, df):
        df.write.mode("append").parquet(str(self.inbox))


def build_export_revisions(spark, folder, *exports):
    """Yield the revisions in each of ``exports`` relative to the previous export."""
    previous = None
    for revision, rows in enumerate(exports):
        write_rows(path := folder / f"export{revision}.parquet", "payments", rows)
        current = spark.read.parquet(str(path))
        yield compute_revisions(previous, current, revision)
        previous = current


def test_totals_reflect_corrections_moves_and_withdrawals(spark, tmp_path):
    seed = write_tables(
        tmp_path / "seed", bookings=[booking(1), booking(2), booking(3)]
    )
    first, corrected, moved = build_export_revisions(
        spark,
        tmp_path,
        [
            payment(1, 1, 100),
            payment(2, 2, 30, payment_date=FEBRUARY),
            payment(3, 9, 5),
        ],
        [payment(1, 1, 900), payment(3, 9, 5, bank_name="retyped"), payment(4, 1, 50)],
        [
            payment(1, 1, 900, payment_date=FEBRUARY),
            payment(3, 2, 5),
            payment(4, 1, 50),
        ],
    )
    feed = RevisionFeed(spark, seed, tmp_path)

    def collect_totals_after(*batches):
        after = feed.deliver(*batches)
        balances = revised_balances(after)
        monthly_revenue = collect_by_key(
            revised_revenue(after), "month", "total_revenue", "receipt_count"
        )
        return (
            collect_by_key(balances, "booking_id", *balances.columns[1:]),
            monthly_revenue,
        )

    assert collect_totals_after(first, corrected) == (
        {1: (950, 50, 2, 1), 2: (0, 1000, 0, 1), 3: (0, 1000, 0, 0)},
        {JANUARY: (955, 3), FEBRUARY: (0, 0)},
    )
    expected_totals = (
        {1: (950, 50, 2, 2), 2: (5, 995, 1, 1), 3: (0, 1000, 0, 0)},
        {JANUARY: (55, 2), FEBRUARY: (900, 1)},
    )
    assert collect_totals_after(moved.union(corrected).union(moved)) == expected_totals
    assert feed.warehouse.run(trim_histories)[REVISED_TOTALS].count() == 5
    assert collect_totals_after() == expected_totals


def test_out_of_order_revisions_converge_to_newer_export(
    spark, messy, messy_dir, tmp_path
):
    tables = open_tables(spark, messy_dir)
    first = compute_revisions(None, tables["payments"], 1)
    second = compute_revisions(tables["payments"], tables["newer_payments"], 2)
    after = RevisionFeed(spark, messy_dir, tmp_path).deliver(
        second, first.union(second)
    )

    paid_by_booking = Counter()
    monthly_revenue = Counter()
    for row in messy["newer_payments"]:
        paid_by_booking[row["booking_id"]] += row["amount"]
        monthly_revenue[row["payment_date"].replace(day=1)] += row["amount"]
    assert collect_by_key(revised_balances(after), "booking_id", "paid_amount") == {
        row["booking_id"]: paid_by_booking[row["booking_id"]]
        for row in messy["bookings"]
    }
    actual_revenue = revised_revenue(after).filter("receipt_count > 0")
    assert collect_by_key(actual_revenue, "month", "total_revenue") == dict(
        monthly_revenue
    )


def test_interrupted_batch_is_applied_once_and_writes_one_row_per_booking_and_month(
    spark, tmp_path
):
    receipts = [payment(n, n if n < 2000 else 0, 1) for n in range(3000)]
    corrected = [
        payment(n, row["booking_id"], 3) if n % 100 == 0 or n >= 2000 else row
        for n, row in enumerate(receipts)
    ]
    first, second = build_export_revisions(spark, tmp_path, receipts, corrected)
    feed = RevisionFeed(spark, write_tables(tmp_path / "seed"), tmp_path)
    initial_paths = feed.deliver(first).paths(REVISED_TOTALS)
    feed.drop(second)

    def fail_after_write(tx, batch):
        append_totals(tx, batch)
        tx.write()
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        feed.resume(replace(feed.job, step=fail_after_write))
    *existing_paths, new_path = feed.resume().paths(REVISED_TOTALS)
    assert existing_paths == initial_paths
    assert collect_by_key(
        spark.read.parquet(new_path), ("booking_id", "month"), "amount"
    ) == {
        **{(n, None): 3 for n in range(100, 2000, 100)},
        (0, None): 3003,
        (None, JANUARY): 5040,
    }


def test_cli_export_submitted_twice_is_counted_once(spark, tmp_path):
    old_export = write_tables(
        tmp_path / "old", bookings=[booking(1)], payments=[payment(1, 1, 100)]
    )
    new_export = write_tables(
        tmp_path / "new", payments=[payment(1, 1, 900), payment(2, 1, 50)]
    )
    feed = RevisionFeed(spark, old_export, tmp_path)
    correction_args = ["--old", old_export, "--new", new_export, "--revision", "2"]
    for args in (
        ["--new", old_export, "--revision", "1"],
        correction_args,
        correction_args,
    ):
        main(["revise", *args, "--inbox", str(feed.inbox)], spark)
    assert collect_by_key(
        revised_balances(feed.resume()), "booking_id", "paid_amount"
    ) == {1: 950}
