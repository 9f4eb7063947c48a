"""Test that updating a small quarantine table does not shuffle entire exports."""

from plinth import Warehouse
from plinth.exports.quarantined import follow_export
from plinth.sources.links import quarantine_table_name
from plinth.sources.schemas import PAYMENTS
from tests.costs import costs, exported, receipts, without_broadcasts


def test_export_diff_is_limited_to_quarantined_rows(spark, tmp_path):
    spark = without_broadcasts(spark)
    table_name = quarantine_table_name(PAYMENTS)
    old = receipts(spark, 100_000)
    newer = receipts(spark, 90_000, amount="20")
    warehouse = Warehouse(spark, exported(tmp_path, payments=old.limit(0)))
    warehouse.run(lambda tx: tx.append(table_name, old.filter("payment_id % 100 = 0")))
    with costs(spark) as metrics:
        after = warehouse.run(follow_export, PAYMENTS, old, newer, 2)
    assert dict(after[table_name].groupBy("amount").count().collect()) == {20: 900}
    assert metrics["shuffled"] < 40_000
