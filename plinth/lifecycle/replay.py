"""Replay the change journal to derive state from any interleaving of payments, edits and sweeps."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.domain import Event, Instalment
from plinth.functions.columns import is_distinct_from, last_non_null
from plinth.functions.money import MONEY, TOTAL, coalesce_zero, total
from plinth.ledger.accounts import (
    ACCOUNT_TERM_COLUMNS,
    with_payment_effects,
    with_payment_sums,
)
from plinth.ledger.allocation import match_receipts_to_instalments
from plinth.ledger.schedules import explode_planned_instalments, with_plan
from plinth.lifecycle.transitions import (
    get_latest_unit_writes,
    with_new_agreements,
    with_status_writes,
)
from plinth.operators.joins import force_shuffle_join
from plinth.operators.timeline import Timeline
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import Source, Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

STATUS_HISTORY = "booking_status_history"

INSTALMENT_COLUMNS = (
    "booking_id",
    "instalment_no",
    "due_date",
    "due_amount",
    "allocated_amount",
    "status",
)

_EVENT_COLUMNS = (
    "booking_id",
    "seq",
    "kind",
    "event_at",
    "amount",
    "instalment_no",
    "on_date",
    "status",
)

# The effect columns needed to compute instalments and allocations.
_MONEY_COLUMNS = (
    "seq",
    "kind",
    "instalment_no",
    "on_date",
    "is_new",
    "to_allocate",
    "funds",
    "cancels",
)


def build_opening_accounts(journal: DataFrame, templates: DataFrame) -> DataFrame:
    """Build an empty account from each booking's first opening with a price and a valid template.

    ``from_seq`` is the first event that applies to the account, in this case the opening event.
    """
    openings = journal.filter(
        (F.col("kind") == Event.BOOKING) & F.col("booking_price").isNotNull()
    )
    terms = F.struct(
        F.col("seq").alias("from_seq"),
        "unit_id",
        "client_id",
        "booking_price",
        F.col("threshold_amount").alias("threshold"),
        "schedule_template",
    )
    zero = F.lit(0).cast(TOTAL)
    null_status = F.lit(None).cast("string")
    return (
        with_plan(openings, templates)
        .filter(F.col("template_error").isNull())
        .groupBy("booking_id")
        .agg(F.min_by(terms, "seq").alias("terms"))
        .select(
            "booking_id",
            "terms.*",
            zero.alias("received"),
            zero.alias("total_paid"),
            null_status.alias("booking_status"),
            F.lit(False).alias("has_agreement"),
            null_status.alias("agreement_status"),
            F.lit(True).alias("is_new"),
        )
    )


def build_opening_instalments(accounts: DataFrame, templates: DataFrame) -> DataFrame:
    """Build the initial instalments for accounts returned by ``build_opening_accounts``."""
    instalments = explode_planned_instalments(with_plan(accounts, templates))
    unpaid = instalments.withColumn("allocated_amount", F.lit(0).cast(MONEY))
    return unpaid.select(*INSTALMENT_COLUMNS)


@dataclass(frozen=True)
class Replay:
    """A range of journal events applied to accounts, with one ``effects`` row per event."""

    timeline: Timeline
    effects: DataFrame

    @classmethod
    def of(cls, journal: DataFrame, accounts: DataFrame) -> "Replay":
        """Deduplicate the events and apply them to each account, starting at its ``from_seq``."""
        timeline = Timeline(journal, ["booking_id"], ["seq"])
        events = timeline.slice(journal.select(*_EVENT_COLUMNS)).distinct()
        amount = F.when(F.col("kind") == Event.PAYMENT, F.col("amount"))
        is_undirected = amount.isNotNull() & F.col("instalment_no").isNull()
        events = (
            timeline.join(events, accounts)
            .filter(F.col("seq") >= F.col("from_seq"))
            .withColumns(
                {
                    "opens": F.col("is_new") & (F.col("seq") == F.col("from_seq")),
                    "amount": amount,
                    "undirected": is_undirected,
                    "to_allocate": F.when(is_undirected & (amount > 0), amount),
                }
            )
        )
        events = with_payment_effects(with_payment_sums(timeline, timeline.pin(events)))
        events = with_new_agreements(timeline, events)
        return cls(timeline, with_status_writes(timeline, events))

    def stored(self, *columns: str) -> "Replay":
        """Return a copy with ``effects`` materialized, keeping only ``columns`` if given."""
        return replace(
            self, effects=materialize(self.effects.select(*columns or "*"), "effects")
        )

    def accounts(self, *extra_cols: str) -> DataFrame:
        """Return each account's final state, with ``last_seq`` and any ``extra_cols``."""

        def latest_value(update_col: str, state_col: str) -> Column:
            return F.coalesce(last_non_null(update_col, "seq"), F.max(state_col)).alias(
                state_col
            )

        return self.effects.groupBy("booking_id").agg(
            *(
                F.max(name).alias(name)
                for name in (*ACCOUNT_TERM_COLUMNS, "is_new", *extra_cols)
            ),
            (F.max("received") + total("amount")).cast(TOTAL).alias("received"),
            latest_value("paid_now", "total_paid"),
            latest_value("sets_booking", "booking_status"),
            F.bool_or(F.col("has_agreement") | F.col("creates")).alias("has_agreement"),
            latest_value("sets_agreement", "agreement_status"),
            F.max("seq").alias("last_seq"),
        )

    def status_writes(self) -> DataFrame:
        """Return one row per status an event writes to a booking, its agreement or its unit."""
        return (
            self.effects.withColumnsRenamed(
                {
                    "sets_booking": "booking",
                    "sets_agreement": "agreement",
                    "sets_unit": "unit",
                }
            )
            .unpivot(
                ["seq", "event_at", "booking_id", "unit_id"],
                ["booking", "agreement", "unit"],
                "entity",
                "status",
            )
            .filter(F.col("status").isNotNull())
        )

    def status_periods(self) -> DataFrame:
        """Return SCD Type 2 history: one row per booking status period, numbered by ``version``."""
        new_status = F.col("sets_booking")
        changes = self.effects.filter(
            new_status.isNotNull() & is_distinct_from("status_before", new_status)
        )
        changes = self.timeline.running(changes, sums={"number": F.lit(1)})

        # Each change opens one period and closes the previous one, which avoids a lookahead.
        boundaries = changes.withColumn(
            "starts", F.explode(F.array(F.lit(True), F.lit(False)))
        )
        is_start = F.col("starts")
        is_end = ~F.col("starts")
        return (
            boundaries.withColumn(
                "version", (F.col("number") - is_end.cast("int")).cast("int")
            )
            .filter("version > 0")
            .groupBy("booking_id", "version")
            .agg(
                F.max(F.when(is_start, new_status)).alias("booking_status"),
                F.max(F.when(is_start, F.col("seq"))).alias("from_seq"),
                F.max(F.when(is_end, F.col("seq"))).alias("to_seq"),
                F.max(F.when(is_start, F.col("event_at"))).alias("valid_from"),
                F.max(F.when(is_end, F.col("event_at"))).alias("valid_to"),
            )
        )

    def instalments(self, initial: DataFrame) -> DataFrame:
        """Apply the events to the ``initial`` instalments and return their final state.

        An overdue sweep or a cancellation closes an instalment at a point independent of any
        payment. Each instalment therefore has a ``ceiling``: the booking's cumulative funds at that
        point. Its allocation starts where the previous instalment's ended, and stops when it is
        fully paid or reaches the ceiling. The result includes this range (``starts_at``,
        ``ends_at``) for use by ``allocations``.
        """
        funds = self.effects.groupBy("booking_id", "is_new").agg(
            F.max("funds").alias("all_funds"),
            F.min(F.when(F.col("cancels"), F.col("funds"))).alias("cancelled_at"),
        )
        is_open = F.col("status").isin(*Instalment.OPEN)
        outstanding = F.greatest(
            F.col("due_amount") - F.col("allocated_amount"), F.lit(0)
        )
        with_ceilings = (
            initial.join(
                force_shuffle_join(self._calendar(initial)),
                ["booking_id", "instalment_no"],
                "left",
            )
            .join(force_shuffle_join(funds), "booking_id", "left")
            .withColumns(
                {
                    "open_amount": F.when(is_open, outstanding)
                    .otherwise(0)
                    .cast(MONEY),
                    "ceiling": coalesce_zero(
                        F.least("all_funds", "cancelled_at", "overdue_at")
                    ),
                }
            )
        )
        allocation = F.col("ends_at") - F.col("starts_at")
        status = (
            F.when(F.col("cancelled_at").isNotNull(), Instalment.CANCELLED)
            .when(
                (allocation > 0) & (allocation == F.col("open_amount")), Instalment.PAID
            )
            .when(is_open & F.col("overdue_at").isNotNull(), Instalment.OVERDUE)
            .when(allocation > 0, Instalment.PARTIALLY_PAID)
            .otherwise(F.col("status"))
        )
        return (
            _with_cumulative_ranges(with_ceilings)
            .withColumns(
                {
                    "due_date": _effective_due_date(F.col("redated")),
                    "allocated_amount": (F.col("allocated_amount") + allocation).cast(
                        MONEY
                    ),
                    "status": status,
                }
            )
            .select(
                *INSTALMENT_COLUMNS, "is_new", "open_amount", "starts_at", "ends_at"
            )
        )

    def allocations(self, instalments: DataFrame) -> DataFrame:
        """Return each payment's allocation per instalment, given the result of ``instalments``."""
        receipts = self.effects.filter(F.col("to_allocate").isNotNull())
        ranges = instalments.filter("starts_at < ends_at").drop("status")
        return match_receipts_to_instalments(
            self.timeline, receipts.drop("instalment_no"), ranges
        ).select(
            "seq", "booking_id", "instalment_no", "allocated_amount", "schedule_status"
        )

    def _calendar(self, instalments: DataFrame) -> DataFrame:
        """Return each instalment's latest due date change and its ``overdue_at``.

        ``overdue_at`` is the booking's cumulative funds when a sweep first found it overdue.
        """
        is_sweep = F.col("kind") == Event.SWEEP
        events = self.effects.filter(F.col("kind").isin(Event.SWEEP, Event.DUE_DATE))
        joined = self.timeline.join(
            events.withColumnRenamed("instalment_no", "named_no"),
            instalments.select("booking_id", "instalment_no", "due_date"),
        ).filter(is_sweep | (F.col("named_no") == F.col("instalment_no")))

        # The struct distinguishes setting the date to null from leaving it unchanged.
        date_change = F.when(~is_sweep, F.struct("on_date"))
        joined = self.timeline.running(
            joined, previous={"redated": date_change}, within=["instalment_no"]
        )
        is_overdue = is_sweep & (
            _effective_due_date(F.col("redated")) < F.col("on_date")
        )
        return joined.groupBy("booking_id", "instalment_no").agg(
            last_non_null(date_change, "seq").alias("redated"),
            F.min(F.when(is_overdue, F.col("funds"))).alias("overdue_at"),
        )


def _effective_due_date(date_change: Column) -> Column:
    return F.when(date_change.isNotNull(), date_change["on_date"]).otherwise(
        F.col("due_date")
    )


def _with_cumulative_ranges(instalments: DataFrame) -> DataFrame:
    """Add ``starts_at`` and ``ends_at`` by folding over the preceding instalments (at most 14)."""

    def compute_end(start: Column, instalment: Column) -> Column:
        capped_end = F.least(start + instalment["open_amount"], instalment["ceiling"])
        return F.greatest(start, capped_end).cast(TOTAL)

    instalment = F.struct("open_amount", "ceiling")
    window = (
        Window.partitionBy("booking_id")
        .orderBy("instalment_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.aggregate(
        F.collect_list(instalment).over(window), F.lit(0).cast(TOTAL), compute_end
    )
    return instalments.withColumn("starts_at", start).withColumn(
        "ends_at", compute_end(F.col("starts_at"), instalment)
    )


def _replay_journal(tables: Tables) -> Replay:
    """Replay the full journal, starting at each booking's opening event."""
    journal = tables["ledger_events"]
    return Replay.of(
        journal, build_opening_accounts(journal, tables["schedule_templates"])
    )


def _replay_with_instalments(tables: Tables) -> tuple[Replay, DataFrame]:
    """Return the full journal replay and the resulting instalments.

    The effects are materialized because computing the instalments reads them more than once.
    """
    journal = tables["ledger_events"]
    templates = tables["schedule_templates"]
    accounts = materialize(build_opening_accounts(journal, templates), "accounts")
    replay = Replay.of(journal, accounts)
    replay = replay.stored(*replay.timeline.partition, *_MONEY_COLUMNS)
    return replay, replay.instalments(build_opening_instalments(accounts, templates))


def replay_booking_states(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the journal, and return the totals and statuses of each booking opened in it."""
    replay = _replay_journal(open_tables(spark, source))
    return replay.accounts().select(
        "booking_id", "booking_status", "agreement_status", "received", "total_paid"
    )


def replay_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the journal, and return each instalment's due date, allocated amount and status."""
    _, instalments = _replay_with_instalments(open_tables(spark, source))
    return instalments.select(*INSTALMENT_COLUMNS)


def replay_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the journal, and return the amount allocated from each payment to each instalment."""
    replay, instalments = _replay_with_instalments(open_tables(spark, source))
    return replay.allocations(instalments)


def replay_unit_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the journal, and return each unit's status with the event that last set it."""
    tables = open_tables(spark, source)
    replay = _replay_journal(tables)
    return (
        tables["units"]
        .select("unit_id", F.col("status").alias("stored"))
        .join(get_latest_unit_writes(replay.effects), "unit_id", "left")
        .select(
            "unit_id",
            F.coalesce("status", "stored").alias("status"),
            "booking_id",
            "seq",
        )
    )


def write_status_history(tx: Transaction) -> None:
    """Step: rebuild the status history table from the full journal."""
    replay = _replay_journal(tx)
    tx.replace(STATUS_HISTORY, replay.status_periods())


def booking_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the booking status history (SCD Type 2) for point-in-time reports."""
    return Warehouse(spark, data_dir, warehouse_dir).run(write_status_history)[
        STATUS_HISTORY
    ]
