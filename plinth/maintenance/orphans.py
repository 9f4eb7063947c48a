"""Create a snapshot with referential integrity by quarantining rows that violate a foreign key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.maintenance.cascade import remove_rows
from plinth.operators.joins import union_all
from plinth.quality.links import find_foreign_key_violations, row_identifier_columns
from plinth.sources.links import (
    DEPENDENCY_ORDER,
    get_foreign_keys,
    quarantine_table_name,
)
from plinth.sources.schemas import Table
from plinth.sources.snapshots import Transaction
from plinth.warehouse import Warehouse

# One row per quarantined row and violated foreign key.
FAILED_LINKS = "failed_links"


def collect_reasons_by_row(violations: DataFrame, key_columns: list[str]) -> DataFrame:
    """Collect the distinct ``rule`` and ``cause`` pairs for each key into a small sorted array."""
    reasons = F.sort_array(F.collect_set(F.struct("rule", "cause")))
    return violations.groupBy(key_columns).agg(reasons.alias(FAILED_LINKS))


def move_orphans_to_quarantine(tx: Transaction) -> DataFrame:
    """Step: quarantine rows that violate a foreign key, along with all their dependents.

    Parents are validated before their children, so one pass covers all transitive dependents.
    Returns the violations found in this run.
    """
    violations_by_table: dict[Table, DataFrame] = {}
    for table in (
        table
        for table in DEPENDENCY_ORDER
        if table.name in tx and get_foreign_keys(table)
    ):
        fk_violations = (
            find_foreign_key_violations(tx, fk, violations_by_table.get(fk.parent))
            for fk in get_foreign_keys(table)
        )
        violations_by_table[table] = tx.stage(
            union_all(fk_violations).select(*table.identity, "rule", "cause")
        )

    for table, violations in violations_by_table.items():
        key_columns = list(table.identity)
        df = tx[table.name]
        orphans = df.join(collect_reasons_by_row(violations, key_columns), key_columns)
        tx.append(
            quarantine_table_name(table), orphans.select(*df.columns, FAILED_LINKS)
        )
    remove_rows(tx, violations_by_table)
    reports = (
        violations.select(*row_identifier_columns(table), "rule", "cause")
        for table, violations in violations_by_table.items()
    )
    return tx.append_now(FAILED_LINKS, union_all(reports))


def quarantine_orphans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine all orphaned rows and their dependents, and return the foreign key violations.

    A violation's ``cause`` is ``missing`` if the parent does not exist, or ``quarantined`` if the
    parent was itself quarantined. No data is lost: each row is preserved in full in
    ``quarantined_<table>`` and can be restored with ``review_quarantine``.
    """
    results = []
    Warehouse(spark, data_dir, warehouse_dir).run(
        lambda tx: results.append(move_orphans_to_quarantine(tx))
    )
    return results[0]
