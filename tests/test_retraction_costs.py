"""Test that rolling back some bookings avoids shuffling the receipts of other bookings."""

from pyspark.sql import functions as F

from plinth import Warehouse
from plinth.ledger import progress
from plinth.ledger.retraction import wind_back
from plinth.sources.schemas import ALLOCATION_TABLE, BOOKINGS
from tests.builders import write_tables
from tests.costs import costs, numbered, receipts, without_broadcasts


def test_retraction_shuffles_few_processed_receipts(spark, tmp_path):
    spark = without_broadcasts(spark)
    payments = receipts(spark, 400_000)

    def seed_posted_state(tx):
        totals = dict.fromkeys(
            ("total_paid", "posted_amount"), F.lit(100).cast("decimal(22,2)")
        )
        tx.replace("bookings", numbered(spark, BOOKINGS, 40_000).withColumns(totals))
        tx.append(
            progress.HANDLED_RECEIPTS,
            progress.to_stage_rows(payments, F.lit(progress.POSTED)),
        )
        tx.append(ALLOCATION_TABLE.name, numbered(spark, ALLOCATION_TABLE, 0))

    warehouse = Warehouse(spark, write_tables(tmp_path))
    warehouse.run(seed_posted_state)
    changed_keys = payments.filter("payment_id % 200 = 8").select(
        "booking_id", "payment_id"
    )
    with costs(spark) as metrics:
        after = warehouse.run(wind_back, changed_keys)
    counts_by_total = after["bookings"].groupBy("total_paid").count()
    assert dict(counts_by_total.collect()) == {80: 2000, 100: 38_000}
    assert after[progress.HANDLED_RECEIPTS].count() == 396_000
    assert metrics["shuffled"] < 400_000
