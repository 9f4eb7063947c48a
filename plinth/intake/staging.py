"""Bulk imports of receipts and instalments, joined to bookings on a normalized booking code.

Line numbers restart with every import, so each import is identified by a content hash. Imports
are idempotent: a rerun changes nothing and returns the outcomes of the first run.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF
from plinth.functions.columns import is_distinct_from, first_failure
from plinth.functions.text import is_blank, loose_code
from plinth.intake.entries import (
    AMOUNTS,
    is_receipt_text_too_long,
    is_unknown_payment_type,
)
from plinth.ledger.schedules import append_instalments
from plinth.operators.joins import lookup, filter_by_batch_keys
from plinth.operators.merge import get_default_value
from plinth.operators.rules import amount_discrepancy, any_null, violates_any_rule
from plinth.operators.uniqueness import reject_duplicates
from plinth.sources.schemas import PAYMENTS, SCHEDULES
from plinth.sources.sequences import with_new_ids
from plinth.sources.snapshots import Source, Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

LOADED = "loaded"
PAYMENT_IMPORT = "payment_import"
SCHEDULE_IMPORT = "schedule_import"

_PAYMENT_LOG_COLUMNS = (
    "line_no",
    "outcome",
    "payment_id",
    "booking_id",
    "project_id",
    "receipt_no",
    "payment_date",
    "amount",
)


def _with_match_code(df: DataFrame) -> DataFrame:
    return df.withColumn("match_code", loose_code("booking_code"))


def _get_referenced_bookings(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    booking_keys = _with_match_code(bookings).select(
        "match_code", "booking_id", "project_id"
    )
    return filter_by_batch_keys(booking_keys, lines, "match_code")


def _with_outcome(df: DataFrame) -> DataFrame:
    outcome = F.coalesce("error", F.lit(LOADED))
    return df.withColumn("outcome", outcome).drop("error", "match_code")


def validate_staged_payments(staged: DataFrame, tables: Tables) -> DataFrame:
    """Validate staged payments, adding an ``outcome`` and the lowest-ID matching booking."""
    lines = _with_match_code(staged)
    booking_lookup = (
        _get_referenced_bookings(tables["bookings"], lines)
        .groupBy("match_code")
        .agg(
            F.min("booking_id").alias("booking_id"),
            F.min_by("project_id", "booking_id").alias("project_id"),
        )
    )
    has_missing_field = (
        is_blank("booking_code")
        | is_blank("receipt_no")
        | any_null("payment_date", *AMOUNTS)
    )
    error = first_failure(
        (has_missing_field | (F.col("amount") == 0), "missing_field"),
        (any_null("booking_id"), "unmatched"),
        (is_receipt_text_too_long(), "too_long"),
        (amount_discrepancy() != 0, "amount_mismatch"),
        (is_unknown_payment_type(), "bad_type"),
    )
    df = lookup(lines, booking_lookup, "match_code").withColumn("error", error)
    df = reject_duplicates(
        df, tables["payments"], ["receipt_no"], "line_no", "duplicate"
    )
    return _with_outcome(df)


def validate_staged_schedules(
    staged: DataFrame, tables: Tables, now: datetime
) -> DataFrame:
    """Apply defaults and validate instalments, with one ``outcome`` per line and booking match."""
    defaults = {
        name: F.coalesce(name, get_default_value(SCHEDULES[name], now))
        for name in ("gst_amount", "status", "created_at")
    }
    lines = _with_match_code(staged).withColumns(defaults)
    bookings = _get_referenced_bookings(tables["bookings"], lines).drop("project_id")
    is_invalid = violates_any_rule(
        SCHEDULES, "instalment_no", "due_amount", "milestone_name", "status"
    )
    error = first_failure(
        (any_null("booking_id"), "unmatched"), (is_invalid, "invalid")
    )
    df = lookup(lines, bookings, "match_code").withColumn("error", error)
    existing = tables["payment_schedules"]
    df = reject_duplicates(df, existing, SCHEDULES.natural_key, "line_no", "duplicate")
    return _with_outcome(df)


def get_revised_due_dates(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return each matched instalment's old due date and its last staged line with a due date."""
    latest_lines = (
        _with_match_code(staged.filter(F.col("due_date").isNotNull()))
        .groupBy("match_code", "instalment_no")
        .agg(
            F.max_by("due_date", "line_no").alias("due_date"),
            F.max("line_no").alias("line_no"),
        )
    )
    bookings = _with_match_code(tables["bookings"]).select("match_code", "booking_id")
    existing = tables["payment_schedules"].select(
        "schedule_id",
        "booking_id",
        "instalment_no",
        F.col("due_date").alias("old_due_date"),
    )
    return (
        latest_lines.join(bookings, "match_code")
        .join(existing, ["booking_id", "instalment_no"])
        .select("schedule_id", "old_due_date", "due_date", "line_no")
    )


def compute_import_id(staged: DataFrame, name: str | None = None) -> str:
    """Build an import ID from ``name`` and a content hash of ``staged`` that ignores row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *staged.columns, *(F.col(column).isNull() for column in staged.columns)
    )
    row_count, digest = staged.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return f"{name or 'import'}/{row_count}/{int(digest or 0) % 2**64:016x}"


def _register_import(tx: Transaction, import_type: str, import_id: str) -> bool:
    """Mark an import as processed. Return false if an earlier run already processed it."""
    idempotency_key = f"{import_type}/{import_id}"
    is_new = idempotency_key not in tx.marks
    tx.marks.setdefault(idempotency_key, tx.now.isoformat())
    return is_new


def import_payments(tx: Transaction, staged: DataFrame, import_id: str) -> None:
    """Step: append the valid lines as receipts, assigning consecutive IDs in import order."""
    if not _register_import(tx, PAYMENT_IMPORT, import_id):
        return
    outcomes = tx.stage(
        validate_staged_payments(staged, tx).withColumn("import_id", F.lit(import_id))
    )
    rejected = outcomes.filter(F.col("outcome") != LOADED)
    loaded = outcomes.filter(F.col("outcome") == LOADED)
    loaded = with_new_ids(tx, PAYMENTS, loaded, "line_no")
    tx.append("payments", loaded)
    tx.append(f"{PAYMENT_IMPORT}_quarantine", rejected)
    all_lines = loaded.unionByName(rejected, allowMissingColumns=True)
    tx.append(
        f"{PAYMENT_IMPORT}_log", all_lines.select("import_id", *_PAYMENT_LOG_COLUMNS)
    )


def import_schedules(tx: Transaction, staged: DataFrame, import_id: str) -> None:
    """Step: append the valid lines as instalments. Existing instalments are never updated."""
    if not _register_import(tx, SCHEDULE_IMPORT, import_id):
        return
    outcomes = validate_staged_schedules(staged, tx, tx.now).withColumn(
        "import_id", F.lit(import_id)
    )
    outcomes = tx.append_now(f"{SCHEDULE_IMPORT}_log", outcomes)
    append_instalments(tx, outcomes.filter(F.col("outcome") == LOADED))
    tx.append(
        f"{SCHEDULE_IMPORT}_quarantine", outcomes.filter(F.col("outcome") != LOADED)
    )


def merge_due_dates(tx: Transaction, staged: DataFrame) -> None:
    """Step: update existing instalments with the due dates from matching staged lines."""
    revisions = tx.replace_now("due_date_revisions", get_revised_due_dates(staged, tx))
    tx.update("payment_schedules", revisions.select("schedule_id", "due_date"))


def load_staged_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    import_id: str | None = None,
) -> DataFrame:
    """Load a bulk import of receipts, and return the outcome of each line.

    Pass a new ``import_id`` to reprocess unchanged lines.
    """
    staged = open_tables(spark, data_dir)["staging_payments"]
    import_id = compute_import_id(staged, import_id)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    log = warehouse.run(import_payments, staged, import_id, as_of=as_of)[
        f"{PAYMENT_IMPORT}_log"
    ]
    return log.filter(F.col("import_id") == import_id).select(*_PAYMENT_LOG_COLUMNS)


def load_staged_schedules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    import_id: str | None = None,
) -> DataFrame:
    """Load a bulk import of instalments, and return the outcome of each line and booking.

    Pass a new ``import_id`` to reprocess unchanged lines.
    """
    staged = open_tables(spark, data_dir)["staging_payment_schedules"]
    import_id = compute_import_id(staged, import_id)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    log = warehouse.run(import_schedules, staged, import_id, as_of=as_of)[
        f"{SCHEDULE_IMPORT}_log"
    ]
    return log.filter(F.col("import_id") == import_id).select(
        "line_no",
        "booking_id",
        "outcome",
        "instalment_no",
        "milestone_name",
        "due_date",
        "due_amount",
        "gst_amount",
        "status",
        "created_at",
    )


def merge_staged_due_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge revised due dates into existing instalments for use by sweeps and reminders.

    Returns every instalment with its old and new due dates.
    """
    staged = open_tables(spark, data_dir)["staging_payment_schedules"]
    updated_tables = Warehouse(spark, data_dir, warehouse_dir).run(
        merge_due_dates, staged
    )
    has_revision = F.col("line_no").isNotNull()
    old_due_date = F.when(has_revision, F.col("old_due_date")).otherwise(
        F.col("due_date")
    )
    return (
        updated_tables["payment_schedules"]
        .join(
            updated_tables["due_date_revisions"].drop("due_date"), "schedule_id", "left"
        )
        .select(
            "schedule_id",
            old_due_date.alias("old_due_date"),
            "due_date",
            "line_no",
            is_distinct_from("due_date", old_due_date).alias("changed"),
        )
    )


def staged_missing_due_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged instalments with a null due date, which sweeps and reminders would skip."""
    staged = open_tables(spark, source)["staging_payment_schedules"]
    return staged.filter(F.col("due_date").isNull()).drop("due_date")
