"""Restatement of previously reported collections after a corrected export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.money import TOTAL
from plinth.sources.snapshots import Source, open_tables

_CHANGE_TYPES = ("added", "withdrawn", "corrected", "moved_in", "moved_out")


def revenue_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reconcile the ``reported`` total to the ``restated`` total for each project and month.

    The signed adjustments sum exactly to the difference. They cover receipts that were ``added``,
    ``withdrawn``, ``corrected`` in amount, or ``moved_in`` or ``moved_out`` by a change of date or
    project. A receipt moves at its old amount, and any correction applies to the destination
    group. ``changed_receipts`` counts the affected receipts, so changes that net to zero remain
    visible.

    Rows are joined on ``payment_id`` and partially aggregated in each task, which avoids skew from
    a hot booking or month.
    """
    key = F.struct("project_id", F.trunc("payment_date", "month").alias("month")).alias(
        "place"
    )
    old, new = (
        df.select("payment_id", F.struct(key, "amount").alias(side))
        for df, side in ((before, "old"), (after, "new"))
    )
    old_amount = F.col("old.amount")
    new_amount = F.col("new.amount")
    has_moved = F.col("old.place") != F.col("new.place")

    def build_entry(side: str, cause: str, amount: Column, condition: Column) -> Column:
        fields = F.col(side)["place"].alias("place"), amount.cast(TOTAL).alias("amount")
        counts_as_change = (
            ~has_moved if cause == "corrected" else F.lit(cause in _CHANGE_TYPES)
        )
        entry = F.struct(
            *fields, F.lit(cause).alias("cause"), counts_as_change.alias("counted")
        )
        return F.when(condition, entry)

    entries = F.array(
        build_entry("old", "reported", old_amount, F.isnotnull("old")),
        build_entry("new", "added", new_amount, F.isnull("old")),
        build_entry("old", "withdrawn", -old_amount, F.isnull("new")),
        build_entry(
            "new", "corrected", new_amount - old_amount, new_amount != old_amount
        ),
        build_entry("new", "moved_in", old_amount, has_moved),
        build_entry("old", "moved_out", -old_amount, has_moved),
    )
    sums = (
        F.sum(F.when(F.col("cause") == name, F.col("amount")).otherwise(0))
        .cast(TOTAL)
        .alias(name)
        for name in ("reported", *_CHANGE_TYPES)
    )
    return (
        old.join(new, "payment_id", "full")
        .select(F.inline(entries))
        .filter(F.isnotnull("cause"))
        .groupBy("place.project_id", "place.month")
        .agg(
            *sums,
            F.sum("amount").cast(TOTAL).alias("restated"),
            F.count_if("counted").alias("changed_receipts"),
        )
    )


def revenue_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Break down how the newer export changes collections for each project and month."""
    tables = open_tables(spark, source)
    return revenue_bridge(tables["payments"], tables["newer_payments"])
