"""A change journal stream that defers late entries, and the repair job that applies them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_true
from plinth.lifecycle.edits import merge_edits
from plinth.operators.joins import (
    filter_from_batch_min,
    lookup,
    make_key_pruner,
    force_shuffle_join,
    union_all,
)
from plinth.sources.schemas import JOURNAL
from plinth.sources.snapshots import Tables, Transaction
from plinth.streaming.history import (
    ENTRIES,
    ENTRY_COLUMNS,
    STATES,
    advance_ledger,
    ledger_state,
)
from plinth.streaming.runner import StreamJob

# Every entry ever deferred. Those that also appear in ``ENTRIES`` have since been applied.
LATE_EVENTS = "journal_late_events"
REPAIRS = "journal_repairs"


def filter_unprocessed(tables: Tables, entries: DataFrame) -> DataFrame:
    """Return the ``entries`` whose ``seq`` has been neither applied nor deferred."""
    processed_dfs = [
        tables[name].select("seq") for name in (ENTRIES, LATE_EVENTS) if name in tables
    ]
    if not processed_dfs:
        return entries
    recent_seqs = filter_from_batch_min(union_all(processed_dfs), entries, "seq")
    return entries.join(force_shuffle_join(recent_seqs), "seq", "left_anti")


def apply_or_defer_entries(tx: Transaction, entries: DataFrame) -> None:
    """Defer new ``entries`` that are late (``seq < behind_seq``) and apply the rest."""
    entries = tx.stage(entries.select(*ENTRY_COLUMNS, "behind_seq"))
    if STATES in tx and LATE_EVENTS in tx and entries.isEmpty():
        return
    is_late = is_true(F.col("seq") < F.col("behind_seq"))
    tx.append(LATE_EVENTS, entries.filter(is_late))
    advance_ledger(tx, entries.filter(~is_late))


def apply_events(tx: Transaction, events: DataFrame) -> None:
    """Apply a batch of journal events and append the resulting allocations and status writes."""
    entries = filter_unprocessed(tx, events).distinct()
    if STATES in tx:
        states = make_key_pruner(events, "booking_id")(tx[STATES]).groupBy("booking_id")
        entries = lookup(
            entries, states.agg(F.max("last_seq").alias("behind_seq")), "booking_id"
        )
    else:
        entries = entries.withColumn("behind_seq", F.lit(None).cast("long"))
    apply_or_defer_entries(tx, entries)


def repair_bookings(tx: Transaction) -> None:
    """Apply deferred entries, replaying each booking from just before its earliest one."""
    applied = filter_from_batch_min(tx[ENTRIES], tx[LATE_EVENTS], "seq")
    pending = tx.stage(tx[LATE_EVENTS].join(applied, "seq", "left_anti"))
    if REPAIRS in tx and pending.isEmpty():
        return
    late_counts = pending.groupBy("booking_id").agg(F.count("*").alias("late_events"))
    prune_to_affected = make_key_pruner(pending, "booking_id")

    def get_current_state() -> DataFrame:
        return ledger_state({STATES: prune_to_affected(tx[STATES])})

    comparison_cols = ("booking_status", "received", "allocated")
    old_state = get_current_state().select(
        "booking_id", *(F.col(name).alias(f"old_{name}") for name in comparison_cols)
    )
    advance_ledger(tx, pending)
    if REPAIRS in tx:
        tx.delete(REPAIRS, late_counts, "booking_id")
    tx.append(
        REPAIRS,
        late_counts.join(old_state, "booking_id", "left").join(
            get_current_state(), "booking_id", "left"
        ),
    )


LEDGER = StreamJob("ledger", JOURNAL, apply_events, staged=True)

# The journal also contains edits to stored bookings, which the replay above ignores.
STATUS_EDITS = StreamJob("status_edits", JOURNAL, merge_edits, updates=True)
