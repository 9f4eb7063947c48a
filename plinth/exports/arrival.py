"""Idempotent export ingestion. Rerunning a job on an already ingested export reverts nothing.

Bookings, agreements and any table modified by a job are merged, so the previous export should
still be available. Other tables are read directly from the latest export. Receipts posted with
outdated values are retracted by the next posting run; see ``plinth.ledger.retraction``.
"""

import hashlib
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import Event
from plinth.exports.quarantined import (
    DEFERRED_STATUSES,
    follow_export,
    pop_deferred_statuses,
)
from plinth.exports.survivors import with_current_buyer_ids
from plinth.exports.three_way import APPLIED, get_match_key, merge_table, status_columns
from plinth.lifecycle.cascade import apply_edits
from plinth.operators.joins import lookup, union_all
from plinth.operators.merge import conform_to_schema
from plinth.session import run_concurrently
from plinth.sources import files
from plinth.sources.parquet import read_paths
from plinth.sources.schemas import (
    AGREEMENTS,
    BOOKINGS,
    PAYMENTS,
    STORED_TABLES,
    TABLES,
    Table,
)
from plinth.sources.sequences import has_deleted_rows, with_new_ids
from plinth.sources.snapshots import SHORTCUT, Snapshot, Transaction

# Audit log of added, changed, missing and conflicting rows, with ledger, old and newer statuses.
MERGE_LOG = "export_merge_log"

# Status changes in these tables are treated as manual edits, applied in this order per booking.
_EVENT_KIND_BY_TABLE = {
    BOOKINGS: Event.BOOKING_STATUS,
    AGREEMENTS: Event.AGREEMENT_STATUS,
}

_LOG = logging.getLogger(__name__)


def count_ingested_exports(snapshot: Snapshot, table: Table) -> int:
    """Return the number of exports ingested for ``table``."""
    return len(_get_ingested_digests(snapshot, table))


def is_export_ingested(snapshot: Snapshot, table: Table, path: str) -> bool:
    """Return whether the export of ``table`` currently at ``path`` has been ingested."""
    spark = snapshot.spark
    return files.exists(spark, path) and _digest(
        files.get_path_signature(spark, path)
    ) in _get_ingested_digests(snapshot, table)


def ingest_exports(tx: Transaction, paths: Mapping[str, str]) -> None:
    """Step: ingest the exports in ``paths``, a mapping of table name to export path."""
    new_exports = {}
    for name, path in paths.items():
        if TABLES[name] not in STORED_TABLES:
            tx.attach(name, path)
        elif _digest(
            signature := files.get_path_signature(tx.spark, path)
        ) not in _get_ingested_digests(tx, TABLES[name]):
            new_exports[TABLES[name]] = path, signature
    if not new_exports:
        return

    tx.marks = {
        mark: value for mark, value in tx.marks.items() if not mark.startswith(SHORTCUT)
    }
    versions = {}
    for table, (path, signature) in new_exports.items():
        if _needs_merge(tx, table):
            newer = read_paths(tx.spark, table.schema, [path])
            versions[table] = _read_previous_export(tx, table, newer), newer
        else:
            tx.attach(table.name, path)
        tx.marks[f"exports/{table.name}"] = " ".join(
            [*_get_ingested_digests(tx, table), _digest(signature)]
        )
        tx.marks[f"last_export/{table.name}"] = path
    merge_exports(tx, versions)


def merge_exports(
    tx: Transaction, versions: Mapping[Table, tuple[DataFrame, DataFrame]]
) -> None:
    """Step: three-way merge each table with its old and newer exports and apply status changes."""
    versions = {
        table: [with_current_buyer_ids(tx, table, df) for df in exports]
        for table, exports in versions.items()
    }
    merge_tasks = (
        partial(merge_table, tx, table, *exports) for table, exports in versions.items()
    )
    diffs = dict(zip(versions, run_concurrently(tx.spark, merge_tasks)))
    for table, exports in versions.items():
        follow_export(tx, table, *exports, count_ingested_exports(tx, table))
    if AGREEMENTS in versions:
        reassign_duplicate_agreement_ids(tx, versions[AGREEMENTS][1])
    _log_and_apply_statuses(tx, diffs)


def merge_deferred_statuses(
    tx: Transaction, released: Mapping[Table, DataFrame]
) -> None:
    """Step: merge the status changes deferred while the ``released`` rows were quarantined."""
    if released and DEFERRED_STATUSES in tx:
        deferred_tables = (
            tx[DEFERRED_STATUSES].select("table_name").distinct().collect()
        )
        tables = [table for table in released if (table.name,) in deferred_tables]
        _log_and_apply_statuses(
            tx, {t: pop_deferred_statuses(tx, t, released[t]) for t in tables}
        )


def _log_and_apply_statuses(tx: Transaction, diffs: Mapping[Table, DataFrame]) -> None:
    updates = {}
    for table, diff in diffs.items():
        tx.append(
            MERGE_LOG,
            _build_merge_log_rows(table, diff, count_ingested_exports(tx, table)),
        )
        applied = diff.filter(F.col("outcome") == APPLIED)
        updates[table] = applied.select(
            *get_match_key(table), status_columns(table)[-1].alias("newer_status")
        )
    apply_statuses(tx, updates)


def apply_statuses(tx: Transaction, updates: Mapping[Table, DataFrame]) -> None:
    """Step: set the status of rows matched on ``get_match_key`` to ``newer_status``, even if null.

    Signings and cancellations cascade to the unit and instalments, just as manual edits do.
    Edits are ordered by ``booking_id``, so if two bookings share a unit, the higher id wins.
    """
    updates = {table: df for table, df in updates.items() if not df.isEmpty()}
    edits = [
        updates[table].select(
            "booking_id",
            F.struct("booking_id", F.lit(edit_order).alias("turn")).alias("seq"),
            F.lit(kind).alias("kind"),
            F.col("newer_status").alias("status"),
        )
        for edit_order, (table, kind) in enumerate(_EVENT_KIND_BY_TABLE.items())
        if table in updates
    ]
    # A null status does not cascade, so it only needs to be written in the correct order.
    is_cleared = F.col("newer_status").isNull()
    for table in updates.keys() - {AGREEMENTS}:
        _overwrite_statuses(
            tx,
            table,
            updates[table].filter(is_cleared) if table is BOOKINGS else updates[table],
        )
    if edits:
        apply_edits(tx, union_all(edits).dropna(subset="status"))
    if AGREEMENTS in updates:
        _overwrite_statuses(tx, AGREEMENTS, updates[AGREEMENTS].filter(is_cleared))


def _overwrite_statuses(tx: Transaction, table: Table, updates: DataFrame) -> None:
    key = get_match_key(table)
    flagged_updates = updates.withColumn("_named", F.lit(True))
    status = F.when(F.col("_named"), F.col("newer_status")).otherwise(
        F.col(table.status)
    )

    def update_status(df: DataFrame) -> DataFrame:
        return (
            df.join(flagged_updates, key, "left")
            .withColumn(table.status, status)
            .select(df.columns)
        )

    tx.edit(table.name, updates.select(key), update_status)


def reassign_duplicate_agreement_ids(tx: Transaction, preferred: DataFrame) -> None:
    """Step: reassign duplicate agreement ids, letting a ``preferred`` agreement keep its id."""
    id_columns = ["agreement_id", "booking_id"]
    ids = tx[AGREEMENTS.name].select(id_columns)
    candidates = ids.join(
        preferred.select(*id_columns, F.lit(0).alias("place")), id_columns, "left"
    )
    owner_booking_id = F.min(F.struct(F.coalesce("place", F.lit(1)), "booking_id"))[
        "booking_id"
    ]
    id_owners = candidates.groupBy("agreement_id").agg(owner_booking_id.alias("holder"))
    duplicates = lookup(ids, id_owners, "agreement_id").filter("booking_id != holder")
    duplicates = tx.stage(duplicates.select("booking_id"))
    if not duplicates.isEmpty():
        reassigned = with_new_ids(tx, AGREEMENTS, duplicates, "booking_id")
        tx.update(AGREEMENTS.name, reassigned, ["booking_id"])


def _build_merge_log_rows(table: Table, diff: DataFrame, export_no: int) -> DataFrame:
    aliases = ("ledger_status", "old_status", "newer_status")
    return diff.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws(",", *get_match_key(table)).alias("row_key"),
        F.lit(export_no).alias("export_no"),
        "outcome",
        *(status.alias(name) for status, name in zip(status_columns(table), aliases)),
    )


def _needs_merge(tx: Transaction, table: Table) -> bool:
    if table.name not in tx:
        return False
    if not tx.locations[table.name].exported:
        return True
    return table in _EVENT_KIND_BY_TABLE and is_export_ingested(
        tx, table, *tx.paths(table.name)
    )


def _read_previous_export(tx: Transaction, table: Table, newer: DataFrame) -> DataFrame:
    """Read the last ingested export, or build key-only rows if it was overwritten or deleted.

    With key-only rows as the merge base, every exported value counts as an edit and every status
    mismatch as a conflict. Withdrawn or deleted rows cannot be detected this way, so ambiguous
    cases raise ``ValueError``.
    """
    path = tx.marks.get(f"last_export/{table.name}")
    key = get_match_key(table)
    if path is None or is_export_ingested(tx, table, path):
        return read_paths(tx.spark, table.schema, [path] if path else [])

    stored_keys = tx[table.name].select(key)
    if path in tx.paths(table.name):
        is_ambiguous = (
            not stored_keys.groupBy(key).count().filter("count > 1").isEmpty()
        )
    else:
        is_ambiguous = table is PAYMENTS or has_deleted_rows(tx, table)
    if is_ambiguous:
        raise ValueError(
            f"To merge the exported {table.name}, restore the last export at {path}"
        )
    _LOG.warning(
        "The last export at %s is gone, so new statuses count as conflicts", path
    )
    return conform_to_schema(
        stored_keys.join(newer, key, "left_semi"), table.schema, None, tx.now
    )


def _get_ingested_digests(snapshot: Snapshot, table: Table) -> list[str]:
    return snapshot.marks.get(f"exports/{table.name}", "").split()


def _digest(signature: str) -> str:
    return hashlib.sha256(signature.encode()).hexdigest()[:12]
