"""Quarantine review: release rows whose foreign keys are valid and restore their ledger amounts.

Stored and quarantined rows are validated together, in one pass in dependency order. A late-arriving
block therefore releases its units, their bookings and those bookings' receipts in the same run,
while a parent that is itself an orphan releases nothing.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF
from plinth.exports.arrival import (
    merge_deferred_statuses,
    reassign_duplicate_agreement_ids,
)
from plinth.exports.quarantined import (
    QUARANTINE_EXITS,
    RELEASED,
    to_quarantine_report_rows,
)
from plinth.exports.three_way import get_match_key
from plinth.functions.columns import is_distinct_from
from plinth.ledger import progress
from plinth.ledger.posting import post_new_payments
from plinth.ledger.retraction import retract_changed_receipts, wind_back
from plinth.ledger.totals import with_total_paid
from plinth.maintenance.cascade import remove_rows
from plinth.maintenance.orphans import FAILED_LINKS, collect_reasons_by_row
from plinth.operators.joins import lookup, prefilter_for_join, union_all
from plinth.operators.sieve import sieve
from plinth.quality.links import find_foreign_key_violations
from plinth.session import run_concurrently
from plinth.sources.links import (
    DEPENDENCY_ORDER,
    get_foreign_keys,
    quarantine_table_name,
)
from plinth.sources.schemas import (
    AGREEMENTS,
    ALLOCATION_TABLE,
    BOOKINGS,
    PAYMENTS,
    STORED_TABLES,
    Table,
)
from plinth.sources.sequences import retire_ids
from plinth.sources.snapshots import Tables, Transaction
from plinth.warehouse import Warehouse

HELD = "held"
# Quarantine reason for a row with valid foreign keys whose natural key is now used by another row.
KEY_CONFLICT = "taken"

_CHILD_TABLES = [
    table
    for table in DEPENDENCY_ORDER
    if table in STORED_TABLES and get_foreign_keys(table)
]

_RowsByTable = Mapping[Table, DataFrame]


def review(tx: Transaction) -> None:
    """Step: release quarantined rows whose foreign keys are now valid, and quarantine new orphans.

    A booking that gains or loses a receipt is rolled back to just before that receipt, and reposted
    if the ledger has been posted. Afterwards all foreign keys are valid, and no duplicate natural
    keys have been introduced.
    """
    # Each phase reads the tables many times, so write out the previous phase first.
    retract_changed_receipts(tx)
    tx.write()
    reasons = _find_quarantine_reasons(tx)
    released = _release_rows(tx, reasons)
    merge_deferred_statuses(tx, released)
    if progress.HANDLED_RECEIPTS in tx:
        _roll_back_bookings(tx, released, reasons[PAYMENTS])

    orphan_tasks = (
        partial(_stage_orphans, tx, table, df) for table, df in reasons.items()
    )
    orphans = dict(zip(reasons, run_concurrently(tx.spark, orphan_tasks)))
    for table, df in orphans.items():
        tx.append(
            quarantine_table_name(table),
            df.select(*tx[table.name].columns, FAILED_LINKS),
        )
    remove_rows(tx, _drop_empty_tables(orphans))
    if progress.HANDLED_RECEIPTS in tx and "posted_amount" in tx[BOOKINGS.name].columns:
        tx.write()
        post_new_payments(tx)
        _refresh_totals(tx)


def quarantine_outcomes(tables: Tables) -> DataFrame:
    """Return one row per quarantine entry with its outcome: ``held``, ``released`` or ``withdrawn``.

    ``failed_links`` lists why a row is held. An agreement's ``row_key`` is its ``booking_id``.
    """
    messages = F.transform(
        FAILED_LINKS, lambda x: F.concat_ws(" ", x["rule"], x["cause"])
    )
    outcome_dfs = [
        to_quarantine_report_rows(table, tables[name], HELD, FAILED_LINKS).withColumn(
            FAILED_LINKS, F.array_join(messages, "; ")
        )
        for table in _CHILD_TABLES
        if (name := quarantine_table_name(table)) in tables
    ]
    if QUARANTINE_EXITS in tables:
        outcome_dfs.append(tables[QUARANTINE_EXITS])
    return union_all(outcome_dfs, fill_missing=True)


def review_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Release quarantined rows whose parents have arrived, and quarantine new orphans.

    Released rows include changes exported while they were quarantined, and receipts are posted in
    order within their booking. Returns the outcome of every row that was ever quarantined.
    """
    return quarantine_outcomes(
        Warehouse(spark, data_dir, warehouse_dir).run(review, as_of=as_of)
    )


def _key(table: Table) -> list[str]:
    """Return the join key: the primary key plus the match key.

    An export may have reused a quarantined agreement's ID for another booking's agreement.
    """
    return list(dict.fromkeys([table.key, *get_match_key(table)]))


def _stage_tables(tx: Transaction, dfs: _RowsByTable) -> _RowsByTable:
    return dict(
        zip(
            dfs,
            run_concurrently(tx.spark, (partial(tx.stage, df) for df in dfs.values())),
        )
    )


def _drop_empty_tables(dfs: _RowsByTable) -> _RowsByTable:
    return {table: df for table, df in dfs.items() if not df.isEmpty()}


def _find_quarantine_reasons(tx: Transaction) -> _RowsByTable:
    """Return the keys and violations of all stored and quarantined rows that fail validation."""
    all_rows = {
        t.name: _union_with_quarantined(tx, t) for t in STORED_TABLES if t.name in tx
    }
    violations: dict[Table, DataFrame] = {}
    for table in (table for table in _CHILD_TABLES if table.name in tx):
        fk_results = (
            find_foreign_key_violations(all_rows, fk, violations.get(fk.parent))
            for fk in get_foreign_keys(table)
        )
        violations[table] = fk_violations = tx.stage(
            union_all(fk_results).select(*_key(table), "rule", "cause")
        )
        if (
            quarantine_table_name(table) in tx
            and not tx[quarantine_table_name(table)].isEmpty()
        ):
            key_filter = sieve(
                tx[quarantine_table_name(table)].select(*table.natural_key)
            )
            candidates = (
                all_rows[table.name]
                .filter(key_filter)
                .join(fk_violations, _key(table), "left_anti")
            )
            violations[table] = fk_violations.unionByName(
                tx.stage(_find_key_conflicts(table, candidates))
            )
    return {
        table: collect_reasons_by_row(df, _key(table))
        for table, df in violations.items()
    }


def _stage_orphans(tx: Transaction, table: Table, reasons: DataFrame) -> DataFrame:
    join_keys = _key(table)
    return tx.stage(
        prefilter_for_join(tx[table.name], reasons, *join_keys).join(reasons, join_keys)
    )


def _union_with_quarantined(tables: Tables, table: Table) -> DataFrame:
    names = (
        name for name in (table.name, quarantine_table_name(table)) if name in tables
    )
    dfs = (
        tables[name].withColumn("_aside", F.lit(name != table.name)) for name in names
    )
    return union_all(dfs, fill_missing=True)


def _find_key_conflicts(table: Table, df: DataFrame) -> DataFrame:
    """Return quarantined rows that share a natural key with a stored row or one with a lower ID."""
    natural_key = list(table.natural_key)
    quarantined = df.filter("_aside")
    priority = F.struct("_aside", table.key)
    has_conflict = F.bool_or("_aside") & (F.count("*") > 1)
    key_owners = (
        df.groupBy(natural_key)
        .agg(F.when(has_conflict, F.min(priority)).alias("holder"))
        .dropna()
    )
    return (
        lookup(quarantined, key_owners, *natural_key, how="inner")
        .filter(priority != F.col("holder"))
        .select(
            *_key(table),
            F.lit(",".join(natural_key)).alias("rule"),
            F.lit(KEY_CONFLICT).alias("cause"),
        )
    )


def _release_rows(tx: Transaction, reasons: _RowsByTable) -> _RowsByTable:
    """Step: restore and return quarantined rows with no ``reasons``; update reasons for the rest."""

    def find_changed_rows(table: Table) -> DataFrame:
        quarantined = tx[quarantine_table_name(table)].withColumnRenamed(
            FAILED_LINKS, "_before"
        )
        joined = quarantined.join(reasons[table], _key(table), "left")
        return joined.filter(is_distinct_from("_before", F.col(FAILED_LINKS)))

    changed = _stage_tables(
        tx, {t: find_changed_rows(t) for t in reasons if quarantine_table_name(t) in tx}
    )
    changed, agreements = _drop_empty_tables(changed), tx.get(AGREEMENTS.name)
    for table, df in changed.items():
        tx.delete(quarantine_table_name(table), df, *_key(table))
        tx.append(quarantine_table_name(table), df.dropna(subset=FAILED_LINKS))

    released = _drop_empty_tables(
        {t: df.filter(F.isnull(FAILED_LINKS)) for t, df in changed.items()}
    )
    for table, df in released.items():
        tx.append(table.name, df)
        tx.append(QUARANTINE_EXITS, to_quarantine_report_rows(table, df, RELEASED))
    if AGREEMENTS in released:
        retire_ids(tx, AGREEMENTS, released[AGREEMENTS])
        reassign_duplicate_agreement_ids(tx, agreements)
    return released


def _refresh_totals(tx: Transaction) -> None:
    """Step: recompute ``total_paid`` to exclude previously quarantined, unallocated receipts."""
    stored = tx[BOOKINGS.name].select(BOOKINGS.key, F.col("total_paid").alias("before"))
    stale = with_total_paid(stored, tx[PAYMENTS.name]).filter(
        is_distinct_from("before", F.col("total_paid"))
    )
    tx.update(BOOKINGS.name, tx.stage(stale.select(BOOKINGS.key, "total_paid")))


def _roll_back_bookings(
    tx: Transaction, released: _RowsByTable, invalid_payments: DataFrame
) -> None:
    """Step: roll back each booking's receipts, starting at the first released or quarantined one.

    Rows quarantined after posting still include the posted amounts. Their allocations are restored
    only so they can be reversed, which reopens the instalments and corrects the totals.
    """
    affected_dfs = [tx[PAYMENTS.name].join(invalid_payments, PAYMENTS.key, "left_semi")]
    if PAYMENTS in released:
        affected_dfs.append(released[PAYMENTS])
    if BOOKINGS in released:
        quarantined = tx[quarantine_table_name(PAYMENTS)]
        affected_dfs.append(
            quarantined.join(released[BOOKINGS], BOOKINGS.key, "left_semi")
        )
    if (name := quarantine_table_name(ALLOCATION_TABLE)) in tx:
        allocations = tx[name].join(
            progress.get_stream_only_receipts(tx), PAYMENTS.key, "left_anti"
        )
        affected_dfs.append(allocations := tx.stage(allocations))
        tx.delete(name, allocations, PAYMENTS.key)
        tx.append(ALLOCATION_TABLE.name, allocations)
    wind_back(
        tx, union_all(df.select(BOOKINGS.key, PAYMENTS.key) for df in affected_dfs)
    )
