"""Validation of an allocation table against the receipts, instalments and bookings it references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from, explode_failures
from plinth.functions.money import MONEY, total
from plinth.operators.joins import union_all
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import Tables


def audit_allocations(allocations: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per id in ``allocations`` and violated ``rule``, with the id as ``row_key``.

    - Receipt rules: ``no_payment``; ``repeated`` on one instalment; ``payment_exceeded``.
    - Instalment rules: ``no_instalment``; ``other_booking``; ``instalment_exceeded``.
    - Booking rules: ``no_booking``.

    ``allocation_count`` and ``allocated`` aggregate all rows with that id. ``allowed`` is the limit
    that was exceeded, and is null for the other rules.
    """
    allocation_totals = allocations.groupBy(
        "payment_id", "schedule_id", "booking_id"
    ).agg(
        F.count("*").alias("allocation_count"),
        total("allocated_amount").alias("allocated"),
    )
    allocation_totals = materialize(allocation_totals, "allocation-links")
    sum_exprs = [
        F.sum("allocation_count").alias("allocation_count"),
        total("allocated").alias("allocated"),
    ]
    is_orphan = F.col("found").isNull()
    exceeds_limit = F.col("allocated") > F.col("allowed")

    pair_totals = allocation_totals.groupBy("payment_id", "schedule_id").agg(*sum_exprs)
    receipt_violations = _find_violations(
        pair_totals.groupBy("payment_id").agg(
            F.max("allocation_count").alias("most"), *sum_exprs
        ),
        tables["payments"].select("payment_id", F.col("amount").alias("allowed")),
        {
            "no_payment": is_orphan,
            "repeated": F.col("most") > 1,
            "payment_exceeded": exceeds_limit,
        },
    )

    booking_id_bounds = F.min("booking_id").alias("lowest"), F.max("booking_id").alias(
        "highest"
    )
    owner_id = F.col("booking_id")
    due_amount = F.col("due_amount").alias("allowed")
    booking_mismatch = ~is_orphan & (
        is_distinct_from("lowest", owner_id) | is_distinct_from("highest", owner_id)
    )
    instalment_violations = _find_violations(
        allocation_totals.groupBy("schedule_id").agg(*booking_id_bounds, *sum_exprs),
        tables["payment_schedules"].select("schedule_id", owner_id, due_amount),
        {
            "no_instalment": is_orphan,
            "other_booking": booking_mismatch,
            "instalment_exceeded": exceeds_limit,
        },
    )

    booking_violations = _find_violations(
        allocation_totals.groupBy("booking_id").agg(*sum_exprs),
        tables["bookings"].select(
            "booking_id", F.lit(None).cast(MONEY).alias("allowed")
        ),
        {"no_booking": is_orphan},
    )
    return union_all([receipt_violations, instalment_violations, booking_violations])


def _find_violations(
    df: DataFrame, parent_df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    join_key = parent_df.columns[0]
    return (
        df.join(parent_df.withColumn("found", F.lit(True)), join_key, "left")
        .withColumn("rule", explode_failures(rules))
        .select(
            "rule",
            F.col(join_key).alias("row_key"),
            "allocation_count",
            "allocated",
            F.when(F.col("rule").endswith("_exceeded"), F.col("allowed")).alias(
                "allowed"
            ),
        )
    )
