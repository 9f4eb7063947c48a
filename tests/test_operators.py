"""Test the generic operators against brute-force results, including hot keys and extreme IDs."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plinth.operators import ids
from plinth.operators.components import connected_components
from plinth.operators.joins import MAX_PUSHED_KEYS, lookup, make_key_pruner
from plinth.operators.timeline import HOT_KEY_ROWS_SETTING, Timeline
from tests.builders import collect_by_key


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("hot_rows", [1, 16, 100, 10_000])
def test_running_values_are_independent_of_slice_boundaries(spark, hot_rows):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, hot_rows)
    rng = random.Random(3)
    row_ids = [-(2**63), 2**63 - 1, *(rng.getrandbits(62) for _ in range(400))]
    keys = [rng.choice([0, 0, 1, rng.randrange(40)]) for _ in row_ids]
    days = [rng.choice([None, 1, 2]) for _ in row_ids]
    values = [rng.choice([None, None, None, -5, 7]) for _ in row_ids]

    expected, totals, last_values = {}, Counter(), {}
    for key, _, row_id, value in sorted(
        zip(keys, (day or 0 for day in days), row_ids, values)
    ):
        totals[key] += value or 0
        expected[row_id] = (totals[key], last_values.get(key))
        last_values[key] = last_values.get(key) if value is None else value

    df = make_df(session, key=keys, day=days, id=row_ids, value=values)
    timeline = Timeline(df, ["key"], ["day", "id"])
    result = timeline.running(
        timeline.slice(df),
        sums={"total": F.col("value")},
        previous={"last": F.col("value")},
    )
    assert collect_by_key(result, "id", "total", "last") == expected


def test_hot_key_window_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(60_000).withColumn(
        "key", F.greatest(F.col("id") - 50_000, F.lit(0))
    )
    timeline = Timeline(df, ["key"], ["id"])
    result = timeline.running(timeline.slice(df), sums={"position": F.lit(1)})
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("position"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 20_000
    assert max(position for _, _, position in partition_stats) == 50_001


def test_lookup_allows_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "id", "greatest(id - 59000, 0) AS key"
    )
    joined = lookup(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [0, 3, MAX_PUSHED_KEYS, MAX_PUSHED_KEYS + 1])
def test_key_pruning_keeps_matching_rows_for_small_and_large_batches(spark, size):
    num_keys = 2 * MAX_PUSHED_KEYS
    key_expr = f"nullif(id % {num_keys}, {num_keys - 1}) AS key"
    stored = spark.range(2 * num_keys).selectExpr("-id AS other", key_expr)
    batch = spark.range(size).selectExpr("nullif(id, 0) AS key")
    expected = [
        (-i, i % num_keys) for i in range(2 * num_keys) if 0 < i % num_keys < size
    ]
    assert (
        sorted(make_key_pruner(batch, "key")(stored).collect(), reverse=True)
        == expected
    )


@pytest.mark.parametrize("rows_per_range", [1, ids.ROWS_PER_RANGE])
@pytest.mark.parametrize(
    "orders",
    [
        [1, 50],
        [1, 50, 2**62],
        [-(2**63), 0, 2**63 - 2, 2**63 - 1],
        list(range(0, 3000, 3)),
        [],
    ],
)
def test_ids_are_sequential_for_any_sort_key_distribution(
    spark, monkeypatch, orders, rows_per_range
):
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", rows_per_range)
    df = make_df(spark, seq=pa.array(orders[::-1], pa.int64()))
    with_ids, last_id = ids.assign_sequential_ids(df, ["seq"], "id", above=100)
    assert collect_by_key(with_ids, "seq", "id") == {
        seq: 101 + i for i, seq in enumerate(orders)
    }
    assert last_id == 100 + len(orders)


def test_id_assignment_raises_on_overflow(spark):
    with pytest.raises(OverflowError):
        ids.assign_sequential_ids(spark.range(2), ["id"], "new_id", above=2**63 - 2)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(1, 100)]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(150)] * 2

    members = defaultdict(set)
    for a, b in edges:
        merged = members[a] | members[b] | {a, b}
        members.update(dict.fromkeys(merged, merged))

    a, b = zip(*edges)
    result = collect_by_key(
        connected_components(make_df(spark, a=a, b=b)), "node", "component", "size"
    )
    assert result == {
        node: (min(component), len(component)) for node, component in members.items()
    }
