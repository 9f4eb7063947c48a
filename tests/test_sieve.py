"""Test that updating a few rows of a large table avoids shuffling the unchanged rows."""

import pytest
from pyspark.sql import functions as F

from plinth import Warehouse
from plinth.exports.three_way import find_changed_keys
from plinth.operators import sieve as sieves
from plinth.operators.joins import make_key_pruner
from plinth.sources.schemas import PAYMENTS
from tests.costs import costs, exported, receipts, without_broadcasts


@pytest.mark.parametrize("most_words", [sieves.MAX_WORDS, 16])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(sieves, "MAX_WORDS", most_words)
    df = spark.range(-9000, 9000).selectExpr(
        "id", "if(id % 7 = 0, NULL, string(id)) AS code"
    )
    keys = df.filter("id % 9 = 0")
    might_contain = sieves.sieve(keys.union(keys))
    assert keys.filter(might_contain).count() == 2000
    assert (
        df.filter(might_contain).count() + df.filter(~might_contain).count() == 18_000
    )


def test_key_pruning_with_large_batch_shuffles_few_rows(spark):
    spark = without_broadcasts(spark)
    with costs(spark) as metrics:
        matched_rows = make_key_pruner(spark.range(0, 200_000, 100), "id")(
            spark.range(200_000)
        ).collect()
    assert sorted(row.id for row in matched_rows) == list(range(0, 200_000, 100))
    assert metrics["shuffled"] < 40_000


def test_table_rewrite_shuffles_few_unchanged_rows(spark, tmp_path):
    spark = without_broadcasts(spark)
    ids = spark.range(120_000).toDF("payment_id")

    def apply_changes(tx):
        tx.delete("payments", ids.filter("payment_id % 100 = 0"), "payment_id")
        tx.append("payments", receipts(spark, 2, payment_id="-id", amount="1"))
        tx.update(
            "payments", ids.filter("payment_id % 50 = 0").withColumn("amount", F.lit(7))
        )

    warehouse = Warehouse(spark, exported(tmp_path, payments=receipts(spark, 120_000)))
    with costs(spark) as metrics:
        after = warehouse.run(apply_changes)["payments"]
    assert dict(after.groupBy("amount").count().collect()) == {
        10: 117_600,
        7: 1201,
        1: 1,
    }
    assert metrics["shuffled"] < 40_000


def test_changed_keys_exclude_only_rows_on_all_sides_and_unchanged_between_exports(
    spark,
):
    id_exprs = {"payment_id": "nullif(id, 0)"}
    old = receipts(spark, 7, bank_name="'x'", **id_exprs)
    swapped_exprs = {
        "bank_name": "if(id = 4, NULL, 'x')",
        "remarks": "if(id = 4, 'x', NULL)",
    }
    merge_inputs = old, old.union(old), receipts(spark, 7, **id_exprs | swapped_exprs)
    merge_inputs = [
        df.filter(f"NOT payment_id <=> {n}")
        for n, df in enumerate(merge_inputs, start=1)
    ]
    assert {key for (key,) in find_changed_keys(PAYMENTS, *merge_inputs).collect()} == {
        None,
        1,
        2,
        3,
        4,
    }
