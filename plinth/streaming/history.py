"""Append-only ledger history for the journal streams.

Each batch saves the resulting *state* of every booking it touches: the account and its instalments.
New entries are replayed from the last state that precedes them all. That is the booking's latest
state if they arrive in order, or an older one if any is late. Writes are therefore proportional to
the batch size, and a late entry only reprocesses the entries that follow it.

Batches are numbered by ``version``. For each booking, a version supersedes the rows that earlier
versions wrote at or after its ``since_seq``.

The replay logic is shared with the batch jobs and splits hot bookings into slices to handle skew.
A fold in Spark's state store would send all of a booking's events to one task. State never expires,
because a closed booking can still receive payments.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.domain import Instalment
from plinth.functions.columns import is_true
from plinth.functions.money import TOTAL
from plinth.lifecycle.replay import (
    INSTALMENT_COLUMNS,
    Replay,
    build_opening_accounts,
    build_opening_instalments,
)
from plinth.operators.joins import (
    filter_from_batch_min,
    lookup,
    make_key_pruner,
    force_shuffle_join,
    union_all,
)
from plinth.session import run_concurrently
from plinth.sources.schemas import JOURNAL
from plinth.sources.snapshots import Tables, Transaction

ENTRIES = "journal_entries"
STATES = "journal_states"
ALLOCATIONS = "journal_allocations"
STATUS_WRITES = "journal_status_writes"

ENTRY_COLUMNS = (
    "booking_id",
    *(name for name in JOURNAL.schema.names if name != "booking_id"),
)

_VERSION_KEY = "journal/version"
_MIN_SEQ = -(2**63)


@dataclass(frozen=True)
class BatchResult:
    """The ``allocations`` a batch created and the earlier ones it ``superseded``."""

    version: int
    allocations: DataFrame
    superseded: DataFrame


def advance_ledger(tx: Transaction, entries: DataFrame) -> BatchResult:
    """Apply ``entries`` in ``seq`` order. They must be distinct and not yet applied."""
    version = tx.marks[_VERSION_KEY] = tx.marks.get(_VERSION_KEY, 0) + 1
    events = entries = entries.select(*ENTRY_COLUMNS)
    replay_starts = entries.groupBy("booking_id").agg(F.min("seq").alias("since_seq"))
    needs_rewind = False
    if STATES in tx:
        states = make_key_pruner(entries, "booking_id")(tx[STATES])
        replay_starts = tx.stage(find_replay_starts(replay_starts, states))
        entries_to_replay = tx.stage(
            _filter_from_seq(tx[ENTRIES], replay_starts, "redo_from")
        )
        if needs_rewind := not entries_to_replay.isEmpty():
            events = entries.unionByName(entries_to_replay)

    accounts, initial_instalments = _load_initial_state(tx, replay_starts, events)
    replay = Replay.of(events, accounts).stored()
    # Also save the state just before a late entry. Otherwise a booking with a late entry in every
    # batch would have each state invalidated by the next batch and be replayed from the beginning.
    replays = (
        [replay, _filter_effects(replay, "seq < since_seq")]
        if needs_rewind
        else [replay]
    )
    staging_tasks = (
        partial(tx.stage, r.instalments(initial_instalments)) for r in replays
    )
    instalments = run_concurrently(tx.spark, staging_tasks)

    incremental_replay = _filter_effects(replay, "seq >= since_seq")
    version_col = F.lit(version).alias("version")
    allocations = _with_booking_id_first(
        incremental_replay.allocations(instalments[0])
    ).select("*", version_col)
    superseded = allocations.limit(0)
    if needs_rewind:
        superseded = drop_superseded(
            _filter_from_seq(tx[ALLOCATIONS], replay_starts, "since_seq"), states
        )
    tx.append(
        STATES,
        union_all(map(_build_states, replays, instalments)).select("*", version_col),
    )
    tx.append(
        STATUS_WRITES, incremental_replay.status_writes().select("*", version_col)
    )
    tx.append(ALLOCATIONS, allocations)
    tx.append(ENTRIES, entries)
    return BatchResult(version, allocations, superseded)


def find_replay_starts(first_new_seqs: DataFrame, states: DataFrame) -> DataFrame:
    """Find the replay starting point for each booking with new entries from ``since_seq`` onward.

    ``saved`` is the last valid state before the new entries, or null. Any entries already applied
    after that state must also be replayed, starting at ``redo_from``.
    """
    last_seq = F.col("last_seq")
    saved_seq = F.col("saved.last_seq")
    resumable_seq = F.when(last_seq < F.least("valid_below", "first_new"), last_seq)
    # A booking with no state was never opened, so only a new entry can open it.
    fallback_seq = F.when(F.col("reached").isNull(), F.col("first_new")).otherwise(
        _MIN_SEQ
    )
    redo_from = F.coalesce(saved_seq + 1, fallback_seq)
    is_current = is_true(saved_seq == F.col("reached"))
    return (
        first_new_seqs.withColumnRenamed("since_seq", "first_new")
        .join(force_shuffle_join(with_validity(states)), "booking_id", "left")
        .groupBy("booking_id", "first_new")
        .agg(
            F.max_by(F.struct(*states.columns), resumable_seq).alias("saved"),
            F.max(last_seq).alias("reached"),
        )
        .select(
            "booking_id",
            F.col("first_new").alias("since_seq"),
            "saved",
            F.when(~is_current, redo_from).alias("redo_from"),
        )
    )


def drop_superseded(df: DataFrame, states: DataFrame) -> DataFrame:
    """Drop the allocations or status writes in ``df`` that a later version has superseded."""
    versions = df.select("booking_id", "version").distinct()
    version_starts = states.select("booking_id", "version", "since_seq")
    upper_bounds = with_validity(
        versions.unionByName(version_starts, allowMissingColumns=True)
    )
    upper_bounds = upper_bounds.filter(
        F.col("since_seq").isNull() & F.col("valid_below").isNotNull()
    )
    joined = lookup(df, force_shuffle_join(upper_bounds), "booking_id", "version")
    return joined.filter("valid_below IS NULL OR seq < valid_below").select(df.columns)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each booking."""
    latest = F.max_by(F.struct("*"), F.struct("version", "last_seq")).alias("state")
    return states.groupBy("booking_id").agg(latest).select("state.*")


def get_current_instalments(tables: Tables) -> DataFrame:
    """Return every instalment with its current date, allocated amount and status."""
    return _explode_instalments(get_latest_states(tables[STATES]))


def ledger_state(tables: Tables) -> DataFrame:
    """Return each opened booking's statuses, totals, allocated amount and open instalment count."""
    allocated = F.aggregate(
        "instalments.allocated_amount",
        F.lit(0).cast(TOTAL),
        lambda acc, amount: (acc + amount).cast(TOTAL),
    )
    open_statuses = F.filter(
        "instalments.status", lambda status: status.isin(*Instalment.OPEN)
    )
    return get_latest_states(tables[STATES]).select(
        "booking_id",
        "booking_status",
        "agreement_status",
        "received",
        "total_paid",
        allocated.alias("allocated"),
        F.size(open_statuses).alias("open_instalments"),
    )


def with_validity(states: DataFrame) -> DataFrame:
    """Add ``valid_below``, the minimum ``since_seq`` across the booking's later versions.

    The window holds only a few rows per booking and batch.
    """
    later_versions = (
        Window.partitionBy("booking_id")
        .orderBy(F.desc("version"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return states.withColumn("valid_below", F.min("since_seq").over(later_versions))


def _filter_from_seq(
    existing: DataFrame, replay_starts: DataFrame, start_col: str
) -> DataFrame:
    """Return the ``existing`` rows of each rewound booking where ``seq >= start_col``."""
    lower_bounds = replay_starts.dropna(subset="redo_from").select(
        "booking_id", F.col(start_col).alias("seq")
    )
    df = make_key_pruner(lower_bounds, "booking_id")(
        filter_from_batch_min(existing, lower_bounds, "seq")
    )
    df = lookup(
        df,
        force_shuffle_join(lower_bounds.toDF("booking_id", start_col)),
        "booking_id",
        how="inner",
    )
    return df.filter(F.col("seq") >= F.col(start_col)).drop(start_col)


def _load_initial_state(
    tx: Transaction, replay_starts: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return initial accounts and instalments from saved states, falling back to opening events."""
    templates = tx["schedule_templates"]
    resumed_accounts = []
    resumed_instalments = []
    if "saved" in replay_starts.columns:
        saved_states = (
            replay_starts.dropna(subset="saved")
            .select("saved.*")
            .drop("version", "since_seq")
        )
        resumed_states = saved_states.withColumns(
            {"from_seq": F.col("last_seq") + 1, "is_new": F.lit(False)}
        )
        resumed_accounts = [resumed_states.drop("last_seq", "instalments")]
        resumed_instalments = [_explode_instalments(saved_states)]
        events = events.join(
            force_shuffle_join(saved_states), "booking_id", "left_anti"
        )
    accounts = union_all(
        [build_opening_accounts(events, templates), *resumed_accounts],
        fill_missing=True,
    )
    first_new_seqs = force_shuffle_join(replay_starts.select("booking_id", "since_seq"))
    accounts = tx.stage(accounts.join(first_new_seqs, "booking_id"))
    return accounts, union_all(
        [
            build_opening_instalments(accounts.filter("is_new"), templates),
            *resumed_instalments,
        ]
    )


def _filter_effects(replay: Replay, condition: str) -> Replay:
    return replace(replay, effects=replay.effects.filter(condition))


def _with_booking_id_first(df: DataFrame) -> DataFrame:
    return df.select("booking_id", *df.drop("booking_id").columns)


def _build_states(replay: Replay, instalments: DataFrame) -> DataFrame:
    schedules = instalments.groupBy("booking_id").agg(
        F.sort_array(F.collect_list(F.struct(*INSTALMENT_COLUMNS[1:]))).alias(
            "instalments"
        )
    )
    accounts = replay.accounts("since_seq").drop("is_new")
    accounts = accounts.join(force_shuffle_join(schedules), "booking_id", "left")
    return accounts.withColumn("instalments", F.coalesce("instalments", F.array()))


def _explode_instalments(states: DataFrame) -> DataFrame:
    return states.select("booking_id", F.inline("instalments"))
