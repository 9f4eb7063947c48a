"""Test that delivery classification collects neither the batch nor the history to the driver."""

from plinth.sources.scratch import materialize
from plinth.streaming.deliveries import LATE, DUPLICATE, classify_deliveries
from tests.costs import costs


def test_large_batch_is_classified_on_executors(spark):
    events_df = spark.range(200_000).selectExpr("id AS seq", "id div 4 AS booking_id")
    history_df = materialize(events_df.filter("seq % 4 = 1"), "past")
    batch_df = materialize(
        events_df.selectExpr("*", "seq AS delivery_no", "2 AS batch_no"), "batch"
    )
    with costs(spark) as metrics:
        verdict_counts = (
            classify_deliveries(batch_df, history_df)
            .groupBy("verdict")
            .count()
            .collect()
        )
    assert dict(verdict_counts) == {LATE: 50_000, DUPLICATE: 50_000, None: 100_000}
    assert metrics["to_driver"] < 1_000_000
