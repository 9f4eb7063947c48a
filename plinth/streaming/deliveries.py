"""Process the journal in arrival order, handling late and duplicate entries.

An entry is *late* if an earlier batch contained a higher ``seq`` for the same booking. Applying it
in arrival order would produce a different ledger than ``seq`` order. The ``late_events`` stream
defers it to ``repair_late_bookings``. The ``ledger_corrections`` stream replays the booking
immediately and emits signed allocation deltas for downstream consumers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from
from plinth.functions.money import MONEY
from plinth.operators.joins import (
    filter_from_batch_min,
    lookup,
    make_key_pruner,
    build_scan_filter,
    force_shuffle_join,
)
from plinth.sources.schemas import DELIVERIES, JOURNAL
from plinth.sources.snapshots import Tables, Transaction
from plinth.streaming import journal
from plinth.streaming.history import BatchResult, advance_ledger
from plinth.streaming.runner import StreamJob
from plinth.warehouse import Warehouse

# The first delivery of each entry, and the highest ``seq`` per booking in each batch.
DELIVERED = "journal_delivered"
POSITIONS = "journal_positions"
SKIPPED_DELIVERIES = "journal_set_aside"
CORRECTIONS = "journal_allocation_changes"

LATE = "late"
DUPLICATE = "repeated"

_ALLOCATION_KEY = ("seq", "booking_id", "instalment_no")


def classify_deliveries(arrivals: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add ``last_seq`` and ``verdict`` (null if on time) to deliveries joined to their entries.

    ``delivered`` holds the ``booking_id`` and ``seq`` of entries received before all ``arrivals``.
    """
    first_deliveries = (
        arrivals.groupBy("seq")
        .agg(
            F.min(F.struct("batch_no", "delivery_no"))["delivery_no"].alias(
                "first_delivery"
            )
        )
        .join(force_shuffle_join(delivered), "seq", "left_anti")
    )
    # The window sees one row per booking and batch, plus a null-batch row for past deliveries.
    prior_batches = (
        Window.partitionBy("booking_id")
        .orderBy(F.asc_nulls_first("batch_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = (
        arrivals.select("booking_id", "batch_no", "seq")
        .unionByName(delivered.select("booking_id", "seq"), allowMissingColumns=True)
        .groupBy("booking_id", "batch_no")
        .agg(F.max(F.max("seq")).over(prior_batches).alias("last_seq"))
    )
    verdict = F.when(
        is_distinct_from("delivery_no", F.col("first_delivery")), DUPLICATE
    ).when(F.col("seq") < F.col("last_seq"), LATE)
    joined = lookup(arrivals, force_shuffle_join(first_deliveries), "seq")
    joined = lookup(
        joined, force_shuffle_join(high_water_marks), "booking_id", "batch_no"
    )
    return joined.withColumn("verdict", verdict).drop("first_delivery")


def _join_journal_entries(tx: Transaction, deliveries: DataFrame) -> DataFrame:
    """Join deliveries to their journal entries, dropping deliveries with no matching entry."""
    pruned_journal = filter_from_batch_min(tx[JOURNAL.name], deliveries, "seq")
    entries = (
        pruned_journal.filter(build_scan_filter(deliveries, "seq"))
        .repartition("seq")
        .distinct()
    )
    return tx.stage(deliveries.join(force_shuffle_join(entries), "seq"))


def take_deliveries(tx: Transaction, deliveries: DataFrame) -> None:
    """Apply on-time journal entries, and record late and duplicate deliveries as skipped.

    The input may span several delivery batches.
    """
    arrivals = _join_journal_entries(tx, deliveries)
    delivered = arrivals.limit(0)
    if DELIVERED in tx:
        dedup_candidates = filter_from_batch_min(tx[DELIVERED], arrivals, "seq").drop(
            "delivery_no"
        )
        delivered = make_key_pruner(arrivals, "booking_id")(
            tx[POSITIONS].unionByName(dedup_candidates)
        )
    classified = tx.stage(classify_deliveries(arrivals, delivered))

    first_deliveries = classified.filter(is_distinct_from("verdict", DUPLICATE))
    tx.append(DELIVERED, first_deliveries.select("seq", "booking_id", "delivery_no"))
    tx.append(
        POSITIONS, first_deliveries.groupBy("booking_id").agg(F.max("seq").alias("seq"))
    )
    log_cols = (
        "delivery_no",
        "batch_no",
        "seq",
        "booking_id",
        "kind",
        "verdict",
        "last_seq",
    )
    tx.append(SKIPPED_DELIVERIES, classified.dropna(subset="verdict").select(*log_cols))
    new_entries = journal.filter_unprocessed(tx, first_deliveries).withColumnRenamed(
        "last_seq", "behind_seq"
    )
    journal.apply_or_defer_entries(tx, new_entries)


def correct_ledger(tx: Transaction, deliveries: DataFrame) -> None:
    """Apply all delivered entries, including late ones, and append the allocation deltas.

    If the input spans several delivery batches, they are processed sequentially.
    """
    first_deliveries = (
        journal.filter_unprocessed(tx, deliveries)
        .groupBy("seq")
        .agg(F.min("batch_no").alias("batch_no"))
    )
    arrivals = _join_journal_entries(tx, tx.stage(first_deliveries))
    batch_numbers = sorted(
        batch_no for (batch_no,) in arrivals.select("batch_no").distinct().collect()
    )
    for batch_no in batch_numbers if batch_numbers or CORRECTIONS in tx else [0]:
        result = advance_ledger(tx, arrivals.filter(F.col("batch_no") == batch_no))
        tx.append(
            CORRECTIONS,
            compute_allocation_deltas(result).select(
                F.lit(batch_no).alias("batch_no"), "*"
            ),
        )


def compute_allocation_deltas(result: BatchResult) -> DataFrame:
    """Return the ``delta`` and new ``allocated_amount`` of each allocation a batch changed."""
    amount = F.col("allocated_amount")
    additions = result.allocations.select(
        *_ALLOCATION_KEY, amount.alias("delta"), amount
    )
    retractions = result.superseded.select(*_ALLOCATION_KEY, -amount, F.lit(0))
    sums = (
        F.sum(name).cast(MONEY).alias(name) for name in ("delta", "allocated_amount")
    )
    changes = (
        additions.union(retractions)
        .groupBy(*_ALLOCATION_KEY)
        .agg(*sums)
        .filter("delta != 0")
    )
    return changes.withColumn("version", F.lit(result.version))


def allocation_changes(tables: Tables) -> DataFrame:
    """Return net allocation deltas per delivery batch, even if it arrived in several parts."""
    return (
        tables[CORRECTIONS]
        .groupBy("batch_no", *_ALLOCATION_KEY)
        .agg(
            F.sum("delta").cast(MONEY).alias("delta"),
            F.max_by("allocated_amount", "version").alias("allocated_amount"),
        )
        .filter("delta != 0")
    )


def catch_up(tx: Transaction) -> None:
    """Process stored deliveries not yet handled by the stream or an earlier run."""
    deliveries = tx[DELIVERIES.name]
    for name in tx.keys() & {DELIVERED, SKIPPED_DELIVERIES}:
        deliveries = deliveries.join(tx[name], "delivery_no", "left_anti")
    take_deliveries(tx, tx.stage(deliveries))


def repair_late_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply deferred journal entries and return each repaired booking's before and after state."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if DELIVERIES.name in warehouse.snapshot():
        warehouse.run(catch_up)
    return warehouse.run(journal.repair_bookings)[journal.REPAIRS]


LATE_EVENTS = StreamJob("late_events", DELIVERIES, take_deliveries, staged=True)
LEDGER_CORRECTIONS = StreamJob(
    "ledger_corrections", DELIVERIES, correct_ledger, staged=True
)
