"""Resolve status conflicts between jobs and exports. The job's status is kept until resolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.exports.arrival import MERGE_LOG, apply_statuses
from plinth.exports.three_way import CONFLICT, get_match_key
from plinth.sources.schemas import STORED_TABLES
from plinth.sources.snapshots import Tables, Transaction

# Resolved conflicts. The ``taken`` column records whether the export's status was accepted.
SETTLED_CONFLICTS = "settled_export_conflicts"

_ROW_KEY_COLUMNS = ["table_name", "row_key"]


def get_open_conflicts(tables: Tables) -> DataFrame:
    """Return each row's latest conflict, unless resolved or superseded by a later export."""
    changes = tables[MERGE_LOG].filter("NOT newer_status <=> old_status")
    latest = changes.groupBy(_ROW_KEY_COLUMNS).agg(
        F.max_by(F.struct("*"), "export_no").alias("last")
    )
    conflicts = (
        latest.select("last.*").filter(F.col("outcome") == CONFLICT).drop("outcome")
    )
    if SETTLED_CONFLICTS not in tables:
        return conflicts
    return conflicts.join(
        tables[SETTLED_CONFLICTS], [*_ROW_KEY_COLUMNS, "export_no"], "left_anti"
    )


def settle_conflicts(tx: Transaction, decisions: DataFrame) -> None:
    """Step: resolve the open conflicts that match ``decisions`` on ``table_name`` and ``row_key``.

    If ``taken`` is true, the export's status is applied and cascades as it would during a merge.
    Otherwise the ledger's status is kept. Conflicts with contradictory decisions remain open.
    """
    unanimous_decision = F.when(
        F.bool_and("taken") == F.bool_or("taken"), F.bool_or("taken")
    )
    resolutions = (
        decisions.groupBy(_ROW_KEY_COLUMNS)
        .agg(unanimous_decision.alias("taken"))
        .dropna()
    )
    resolved = tx.append_now(
        SETTLED_CONFLICTS, get_open_conflicts(tx).join(resolutions, _ROW_KEY_COLUMNS)
    )
    updates = {
        table: resolved.filter(F.col("taken") & (F.col("table_name") == table.name))
        .select(F.col("row_key").try_cast("long"), "newer_status")
        .toDF(*get_match_key(table), "newer_status")
        for table in STORED_TABLES
        if table.status
    }
    apply_statuses(tx, updates)
