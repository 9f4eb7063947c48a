"""Test that a large intake batch resolves its lookups once and does not trigger table bucketing."""

from plinth import Warehouse
from plinth.intake.sheets import SUCCESS_MESSAGE, get_form_log, take_sheet
from plinth.maintenance import clustering
from plinth.sources.schemas import BOOKINGS, PAYMENT_SHEET, SUBMISSIONS, UNITS
from plinth.streaming.runner import StreamJob
from tests.builders import collect_by_key, unit, write_tables
from tests.costs import costs, exported, numbered, receipts, without_broadcasts
from tests.feeds import StreamFeed


def test_entries_are_joined_to_bookings_once(spark, tmp_path):
    spark = without_broadcasts(spark)
    bookings_df = numbered(
        spark, BOOKINGS, 2000, booking_code="concat('BK', id)", project_id="1"
    )
    export_dir = exported(tmp_path, bookings=bookings_df, payments=receipts(spark, 500))
    column_exprs = {
        "sheet_name": f"'{PAYMENT_SHEET.name}'",
        "submit": "'TRUE'",
        "booking_code": "concat('BK', id)",
        "receipt_no": "concat('R', id)",
        "payment_date": "'2025-01-01'",
        "amount": "10",
        "basic_amount": "10",
    }
    entries_df = numbered(spark, SUBMISSIONS, 2000, **column_exprs)
    with costs(spark) as metrics:
        tables = Warehouse(spark, export_dir).run(take_sheet, entries_df, PAYMENT_SHEET)
    message_counts_df = get_form_log(tables).groupBy("message").count()
    assert dict(message_counts_df.collect()) == {
        "Duplicate receipt": 500,
        SUCCESS_MESSAGE: 1500,
    }
    assert metrics["shuffled"] < 11 * 2000


def test_only_small_batch_triggers_table_bucketing(spark, tmp_path, monkeypatch):
    def update_units(tx, batch_df):
        tx.update("units", batch_df.select("unit_id", "status"))

    monkeypatch.setattr(clustering, "ROWS_PER_BUCKET", 5)
    seed_dir = write_tables(
        tmp_path / "seed", units=[unit(unit_id) for unit_id in range(10)]
    )
    feed = StreamFeed(
        spark,
        seed_dir,
        tmp_path,
        StreamJob("units", UNITS, update_units, staged=True, updates=True),
    )
    large_batch = [
        unit(unit_id, status="Sold") for unit_id in range(clustering.MAX_BUCKETS + 1)
    ]
    assert not feed.deliver(large_batch).locations["units"].partitioning
    tables = feed.deliver([unit(0)])
    assert tables.locations["units"].partitioning
    expected = dict.fromkeys(range(10), "Sold") | {0: "Hold"}
    assert collect_by_key(tables["units"], "unit_id", "status") == expected
