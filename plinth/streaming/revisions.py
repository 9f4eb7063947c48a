"""Streaming totals that reflect receipt corrections, reassignments and deletions.

A *revision* is a change data capture (CDC) record with a receipt's values before and after one
change. It retracts the old values and adds the new ones, and these signed deltas sum to the same
totals in any order. Spark's state store holds the deduplication state and the totals, so a batch
reads no stored table and writes one row for each affected booking and month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from
from plinth.functions.money import MONEY, subtract_amount, coalesce_zero, total
from plinth.sources.schemas import DATE, ID, INT, Field, Table
from plinth.sources.snapshots import Tables, Transaction
from plinth.streaming.runner import StreamJob, get_stream_id

# Revision numbers are unique per receipt. A null amount marks a side as absent: the old side of an
# inserted receipt, or the new side of a deleted receipt.
REVISIONS = Table(
    "receipt_revisions",
    (
        Field("payment_id", ID, required=True),
        Field("revision", INT, required=True),
        Field("old_booking_id", ID),
        Field("old_payment_date", DATE),
        Field("old_amount", MONEY),
        Field("new_booking_id", ID),
        Field("new_payment_date", DATE),
        Field("new_amount", MONEY),
    ),
    natural_key=("payment_id", "revision"),
    has_id=False,
)

# Changelog of booking and month totals by batch. The row with the highest ``entries`` is the latest.
REVISED_TOTALS = "revised_total_updates"

BOOKING = "booking"
MONTH = "month"

_VALUE_COLUMNS = ("booking_id", "payment_date", "amount")
_ACCOUNT_KEY = ("booking_id", "month", "level")


def compute_revisions(
    before_df: DataFrame | None, after_df: DataFrame, revision: int
) -> DataFrame:
    """Diff two receipt exports into revisions. If ``before_df`` is None, all receipts are inserts.

    Only the booking, date and amount are compared. Use a distinct ``revision`` for each export.
    """
    old_df, new_df = (
        df.select("payment_id", F.struct(*_VALUE_COLUMNS).alias(side))
        for df, side in (
            (after_df.limit(0) if before_df is None else before_df, "old"),
            (after_df, "new"),
        )
    )
    value_columns = (
        f"{side}.{name}" for side in ("old", "new") for name in _VALUE_COLUMNS
    )
    changed_df = old_df.join(new_df, "payment_id", "full").filter(
        is_distinct_from("old", F.col("new"))
    )
    return changed_df.select("payment_id", F.lit(revision), *value_columns).toDF(
        *REVISIONS.schema.names
    )


def compute_revision_deltas(revisions: DataFrame) -> DataFrame:
    """Explode each revision into signed deltas for its old and new booking and month."""

    def build_delta(side: str, sign: int, level: str) -> Column:
        booking_id, payment_date, amount = (
            F.col(f"{side}_{name}") for name in _VALUE_COLUMNS
        )
        return F.struct(
            F.when(F.lit(level == BOOKING), booking_id).alias("booking_id"),
            F.when(F.lit(level == MONTH), F.trunc(payment_date, "month")).alias(
                "month"
            ),
            F.lit(level).alias("level"),
            F.lit(sign).alias("sign"),
            (amount * sign).alias("delta"),
        )

    sides = ("old", -1), ("new", 1)
    deltas = F.array(
        *(build_delta(*side, level) for side in sides for level in (BOOKING, MONTH))
    )
    return revisions.select(F.inline(deltas)).dropna(subset="delta")


def running_totals(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions and aggregate them into totals per booking and per month.

    Deduplication partitions revisions by their natural key, and each task then pre-aggregates its
    own rows. A hot booking or month therefore sends only one row per task to the state store.
    """
    return (
        compute_revision_deltas(revisions.dropDuplicates(list(REVISIONS.natural_key)))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            total("delta").alias("amount"),
            F.sum("sign").alias("receipt_count"),
            F.count_if(F.col("sign") < 0).alias("retractions"),
            F.count("*").alias("entries"),
        )
    )


def append_totals(tx: Transaction, totals: DataFrame) -> None:
    """Append the updated totals of the bookings and months whose receipts were revised."""
    tx.append(
        REVISED_TOTALS, totals.withColumn("stream", F.lit(get_stream_id(tx.spark)))
    )


def get_latest_totals(updates_df: DataFrame) -> DataFrame:
    """Return the latest row for each booking and each month, separately per stream checkpoint."""
    latest_row = F.max_by(F.struct("*"), "entries").alias("latest")
    return (
        updates_df.groupBy(*_ACCOUNT_KEY, "stream").agg(latest_row).select("latest.*")
    )


def revised_balances(tables: Tables) -> DataFrame:
    """Return each booking's current paid amount, balance, receipt count and retraction count.

    Payments for an unknown booking appear once that booking is stored. If a receipt's revisions
    arrive out of order, the totals include only the later one's delta until the earlier one arrives.
    """
    paid_df = tables["bookings"].join(
        _aggregate_current_totals(tables, BOOKING, "booking_id"), "booking_id", "left"
    )
    return paid_df.select(
        "booking_id",
        coalesce_zero("amount").alias("paid_amount"),
        subtract_amount("booking_price", coalesce_zero("amount")).alias("balance"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("receipt_count", "retractions")
        ),
    )


def revised_revenue(tables: Tables) -> DataFrame:
    """Return current revenue per month. A month with no remaining receipts reports 0."""
    return _aggregate_current_totals(tables, MONTH, "month").withColumnRenamed(
        "amount", "total_revenue"
    )


def _aggregate_current_totals(tables: Tables, level: str, key: str) -> DataFrame:
    latest_df = get_latest_totals(
        tables[REVISED_TOTALS].filter(F.col("level") == level)
    )
    counts = (F.sum(name).alias(name) for name in ("receipt_count", "retractions"))
    return latest_df.groupBy(key).agg(total("amount").alias("amount"), *counts)


REVISED_RECEIPTS = StreamJob(
    "receipt_revisions", REVISIONS, append_totals, running_totals, mode="update"
)
