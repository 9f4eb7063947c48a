"""Compact the append-only history tables written by streaming jobs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from plinth.sources.snapshots import Transaction
from plinth.streaming.deliveries import POSITIONS
from plinth.streaming.history import (
    ALLOCATIONS,
    STATES,
    STATUS_WRITES,
    drop_superseded,
    with_validity,
)
from plinth.streaming.receipts import BALANCE_UPDATES, get_latest_updates
from plinth.streaming.revisions import REVISED_TOTALS, get_latest_totals

RETAINED_STATES = 3


def trim_histories(tx: Transaction, kept_states: int = RETAINED_STATES) -> None:
    """Drop superseded rows and retain only the latest ``kept_states`` states per booking.

    Current and future results are unaffected. If a late event predates all retained states, its
    booking is replayed from the opening state.
    """
    if kept_states < 1:
        raise ValueError("A booking must keep its current state")
    if BALANCE_UPDATES in tx:
        tx.replace(BALANCE_UPDATES, get_latest_updates(tx[BALANCE_UPDATES]))
    if REVISED_TOTALS in tx:
        tx.replace(REVISED_TOTALS, get_latest_totals(tx[REVISED_TOTALS]))
    if POSITIONS in tx:
        max_seq_df = tx[POSITIONS].groupBy("booking_id").agg(F.max("seq").alias("seq"))
        tx.replace(POSITIONS, max_seq_df.orderBy("booking_id"))
    if STATES not in tx:
        return

    states_df = tx[STATES]
    booking_window = Window.partitionBy("booking_id")
    for name in ALLOCATIONS, STATUS_WRITES:
        tx.replace(
            name, drop_superseded(tx[name], states_df).orderBy("booking_id", "seq")
        )
    valid_df = with_validity(states_df).filter(
        "valid_below IS NULL OR last_seq < valid_below"
    )
    ranked_df = valid_df.withColumn(
        "age", F.row_number().over(booking_window.orderBy(F.desc("last_seq")))
    )
    retained_df = ranked_df.filter(F.col("age") <= kept_states).select(
        states_df.columns
    )
    tx.replace(STATES, retained_df.orderBy("booking_id"))
