"""Migrate stored tables to the current schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plinth.operators.merge import with_added_columns
from plinth.session import run_concurrently
from plinth.sources.schemas import BOOKINGS, SCHEDULES, Table
from plinth.sources.snapshots import Transaction
from plinth.warehouse import Warehouse

# Tables exported with an outdated schema, mapped to the columns to add.
MIGRATIONS = {BOOKINGS: ("advance_amount",), SCHEDULES: ()}


def migrate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add new columns with their defaults and drop retired columns. Other values are unchanged."""
    retired_columns = [field.name for field in table.fields if field.retired]
    return with_added_columns(df, table, *MIGRATIONS[table]).drop(*retired_columns)


def check_schema(df: DataFrame, table: Table) -> None:
    """Raise ``ValueError`` unless ``df`` has the current column names and types of ``table``."""
    actual = {field.name: field.dataType for field in df.schema}
    expected = {
        field.name: field.type
        for field in table.fields
        if not field.retired
        and (not field.added or field.name in MIGRATIONS[table] or field.name in actual)
    }
    mismatched = sorted(
        name for name in actual | expected if actual.get(name) != expected.get(name)
    )
    if mismatched:
        raise ValueError(
            f"{table.name} differs from its declared schema in: {', '.join(mismatched)}"
        )


def migrate(tx: Transaction) -> None:
    """Step: write the migrated tables and validate the written files' schema before commit."""

    def write_and_validate(table: Table) -> None:
        tx.replace_now(table.name, migrate_rows(tx[table.name], table))
        if paths := tx.paths(table.name):
            check_schema(tx.spark.read.parquet(*paths), table)

    run_concurrently(
        tx.spark, (partial(write_and_validate, table) for table in MIGRATIONS)
    )


def migrate_snapshot_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate bookings and instalments into a new snapshot, leaving the previous one unchanged.

    Returns the instalments read from the new snapshot, each with its booking's ``advance_amount``.
    """
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(migrate)
    schedules = snapshot["payment_schedules"]
    advances = snapshot["bookings"].select("booking_id", "advance_amount")
    joined = schedules.join(advances, "booking_id", "left")
    return joined.select(*schedules.columns, "advance_amount")
