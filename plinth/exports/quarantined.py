"""Sync quarantined rows with newer exports so that they are up to date when released.

Value changes are applied immediately. Status changes must cascade, which is not possible while a
row is quarantined, so they are deferred until the row is released.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.exports.three_way import (
    MISSING,
    compare_three_way,
    get_match_key,
    validate_no_key_collisions,
    status_outcome,
    status_columns,
)
from plinth.functions.columns import is_distinct_from
from plinth.functions.money import MONEY
from plinth.operators.sieve import sieve
from plinth.sources.links import quarantine_table_name
from plinth.sources.schemas import PAYMENTS, Table
from plinth.sources.snapshots import Transaction

# Status changes that exports made to rows while they were quarantined.
DEFERRED_STATUSES = "deferred_statuses"
# Audit log of rows removed from quarantine, with the outcome for each.
QUARANTINE_EXITS = "quarantine_exits"

RELEASED = "released"
WITHDRAWN = "withdrawn"


def to_quarantine_report_rows(
    table: Table, df: DataFrame, outcome: str, *extra_columns: str
) -> DataFrame:
    """Project ``df`` to the quarantine report schema. ``amount`` is null except for receipts."""
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(*get_match_key(table)).alias("row_key"),
        F.lit(outcome).alias("outcome"),
        (F.col("amount") if table is PAYMENTS else F.lit(None).cast(MONEY)).alias(
            "amount"
        ),
        *extra_columns,
    )


def follow_export(
    tx: Transaction, table: Table, old: DataFrame, newer: DataFrame, export_no: int
) -> None:
    """Step: merge an export into the quarantined rows of ``table``, deleting withdrawn receipts."""
    quarantine_name = quarantine_table_name(table)
    key = get_match_key(table)
    if quarantine_name not in tx or tx[quarantine_name].isEmpty():
        return
    _, old_status, newer_status = status_columns(table)
    is_edited = is_distinct_from("merged", F.col("stored"))
    is_withdrawn = (F.col("outcome") == MISSING) & F.lit(table is PAYMENTS)
    has_status_change = F.col("newer").isNotNull() & is_distinct_from(
        old_status, newer_status
    )
    key_filter = sieve(tx[quarantine_name].select(key))
    diff = compare_three_way(
        table, tx[quarantine_name], old.filter(key_filter), newer.filter(key_filter)
    )
    diff = diff.filter(F.col("stored").isNotNull())
    diff = tx.stage(
        diff.filter(
            is_edited | is_withdrawn | has_status_change | F.col("old").isNull()
        )
    )
    if diff.isEmpty():
        return
    validate_no_key_collisions(table, diff)

    tx.delete(quarantine_name, diff.filter(is_edited | is_withdrawn), *key)
    tx.append(quarantine_name, diff.filter(is_edited).select("merged.*"))
    withdrawn_rows = diff.filter(is_withdrawn).select("stored.*")
    tx.append(
        QUARANTINE_EXITS, to_quarantine_report_rows(table, withdrawn_rows, WITHDRAWN)
    )

    status_changes = diff.filter(has_status_change)
    status_changes = status_changes.select(
        F.lit(table.name), *key, F.lit(export_no), old_status, newer_status
    )
    column_names = "table_name", "row_key", "export_no", "old_status", "newer_status"
    tx.append(DEFERRED_STATUSES, status_changes.toDF(*column_names))


def pop_deferred_statuses(
    tx: Transaction, table: Table, released: DataFrame
) -> DataFrame:
    """Step: remove and return the deferred status changes for the ``released`` rows.

    The result follows the ``compare_three_way`` format, as if one export had made all the changes.
    """
    (key,) = get_match_key(table)
    deferred = tx[DEFERRED_STATUSES].filter(F.col("table_name") == table.name)
    net_changes = deferred.groupBy("table_name", "row_key").agg(
        F.min_by("old_status", "export_no").alias("old"),
        F.max_by("newer_status", "export_no").alias("newer"),
    )
    stored = released.select(
        key, F.col(key).alias("row_key"), F.col(table.status).alias("stored")
    )
    released_changes = tx.stage(stored.join(net_changes, "row_key"))
    tx.delete(DEFERRED_STATUSES, released_changes, "table_name", "row_key")

    sides = "stored", "old", "newer"
    structs = (F.struct(F.col(side).alias(table.status)).alias(side) for side in sides)
    return released_changes.select(
        key, status_outcome(*map(F.col, sides)).alias("outcome"), *structs
    )
