"""Surrogate key generation for warehouse tables. Stored IDs are never reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.ids import assign_sequential_ids
from plinth.operators.joins import union_all
from plinth.sources.schemas import ALLOCATION_TABLE, STORED_TABLES, Table
from plinth.sources.snapshots import SHORTCUT, Snapshot, Tables, Transaction


def get_max_used_id(tables: Tables, table: Table) -> int:
    """Return the highest ID stored in ``table`` or referenced by another table, or 0 if none.

    Orphaned foreign keys count; otherwise a new booking could inherit a missing booking's receipts.
    """
    id_dfs = [
        tables[other.name].select(table.key)
        for other in (*STORED_TABLES, ALLOCATION_TABLE)
        if other.name in tables and table.key in other.schema.names
    ]
    return (union_all(id_dfs).agg(F.max(table.key)).first()[0] or 0) if id_dfs else 0


def with_new_ids(
    tx: Transaction, table: Table, df: DataFrame, *order_by: str
) -> DataFrame:
    """Add the key column of ``table`` using ``assign_sequential_ids``.

    The high-water mark is cached, so stored IDs are scanned only once per export.
    """
    last_id_key = f"{SHORTCUT}last_id/{table.name}"
    max_id = (
        tx.marks[last_id_key] if last_id_key in tx.marks else get_max_used_id(tx, table)
    )
    max_id = max(max_id, tx.marks.get(_max_deleted_id_key(table), max_id))
    df, tx.marks[last_id_key] = assign_sequential_ids(df, order_by, table.key, max_id)
    return df


def retire_ids(tx: Transaction, table: Table, deleted: DataFrame) -> None:
    """Transaction step: record the highest ID in ``deleted`` so that new IDs stay above it."""
    if (max_id := deleted.agg(F.max(table.key)).first()[0]) is not None:
        tx.marks[_max_deleted_id_key(table)] = max(
            max_id, tx.marks.get(_max_deleted_id_key(table), max_id)
        )


def has_deleted_rows(snapshot: Snapshot, table: Table) -> bool:
    """Return whether a job has ever deleted a row from ``table``."""
    return _max_deleted_id_key(table) in snapshot.marks


def _max_deleted_id_key(table: Table) -> str:
    return f"highest_deleted_id/{table.name}"
