"""Test the physical plans Spark would run if no table were small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from plinth.catalog import JOBS, REPORTS


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    """Return a function that captures the plans of a report's or job's writes, then its result."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def capture_plans(name: str) -> str:
        plans = []
        original_write = DataFrameWriter.parquet

        def record_and_write(writer, path):
            plans.append(get_physical_plan(writer._df))
            return original_write(writer, path)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            result = (REPORTS | JOBS)[name](session, str(data_root / "sf0.001"))
        return "\n".join([*plans, get_physical_plan(result)])

    return capture_plans


@pytest.mark.parametrize("name", [*REPORTS, "intake_and_post", "nightly_close"])
def test_queries_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


def test_receipts_are_column_pruned_and_preaggregated_before_shuffle(plan_of):
    plan = plan_of("outstanding_balances")
    assert "ReadSchema: struct<booking_id:bigint,amount:decimal(12,2)>" in plan
    assert "partial_sum(amount" in plan
    assert plan.count("Exchange ") == 2


def test_reminder_date_filter_is_pushed_down(plan_of):
    assert "LessThanOrEqual(due_date,2025-07-06)" in plan_of("due_reminders")


def test_top_debtors_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_debtors"))


def test_posting_sorts_receipts_once(plan_of):
    plans = plan_of("post_payments")
    assert (
        len(re.findall(r"Sort \[booking_id#\w+ ASC NULLS FIRST, payment_id", plans))
        == 1
    )


@pytest.mark.parametrize("name", ["replay_instalments", "replay_allocations"])
def test_replay_computes_event_window_sum_once(plan_of, name):
    assert plan_of(name).count("Window [sum(amount") == 1
