"""Ingestion jobs for the entry sheets: route, validate, store, log and quarantine.

Every processed entry gets a row in ``submission_log``, committed in the same transaction as its
data. Entries already in the log are skipped, so reruns are idempotent and only entries added
since the last run are ingested.
"""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF
from plinth.functions.text import format_message
from plinth.intake import entries as rules
from plinth.ledger.schedules import initialize_bookings, with_plan
from plinth.operators.joins import filter_from_batch_min, build_key_filters, union_all
from plinth.session import run_concurrently
from plinth.sources.schemas import (
    ALL_SHEET_COLUMNS,
    BOOKING_SHEET,
    CLIENT_SHEET,
    FORM_SHEETS,
    PAYLOAD_SHEET,
    PAYMENT_SHEET,
    TEMPLATE_SHEET,
    CHECKBOX_CHECKED,
    Sheet,
)
from plinth.sources.sequences import with_new_ids
from plinth.sources.snapshots import Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

SUBMISSION_LOG = "submission_log"
QUARANTINE = "submission_quarantine"

# User-facing values written to the submission log.
SUCCESS = "SUCCESS"
ERROR = "ERROR"
SUCCESS_MESSAGE = "Row inserted successfully"
UNKNOWN_SHEET = "Unknown sheet: %s"
UNTICKED = "FALSE"

_VALIDATORS_BY_SHEET = {
    CLIENT_SHEET: rules.vet_clients,
    BOOKING_SHEET: rules.vet_bookings,
    PAYMENT_SHEET: rules.vet_payments,
    PAYLOAD_SHEET: rules.vet_payloads,
    TEMPLATE_SHEET: rules.vet_template_steps,
}

# Maps each natural key column in the entries to the table it references.
_TABLE_BY_NATURAL_KEY = {
    "client_code": "buyers",
    "unit_number": "units",
    "booking_code": "bookings",
    "receipt_no": "payments",
}


def get_ready_entries(submissions: DataFrame, sheet: Sheet) -> DataFrame:
    """Return a sheet's entries, keeping only checked ones if it has a submit checkbox."""
    is_ready = F.col("sheet_name") == sheet.name
    if sheet.has_tick_box:
        is_ready &= F.col("submit") == CHECKBOX_CHECKED
    return submissions.filter(is_ready).select("seq", *sheet.cells)


def get_ticked_entries(submissions: DataFrame) -> DataFrame:
    """Union the three forms' checked entries into one schema: raw code, amount and free text."""
    null_amount = F.lit(None).cast("string")
    cols_by_sheet = {
        CLIENT_SHEET: ("client_code", null_amount, "address"),
        BOOKING_SHEET: ("booking_code", "booking_price", "remarks"),
        PAYMENT_SHEET: ("receipt_no", "amount", "remarks"),
    }
    return union_all(
        get_ready_entries(submissions, sheet)
        .select("seq", F.lit(sheet.name), *cols)
        .toDF("seq", "sheet_name", "record_code", "amount_cell", "free_text")
        for sheet, cols in cols_by_sheet.items()
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have no error."""
    return outcomes.filter(F.col("error").isNull())


def outcome_table(sheet: Sheet) -> str:
    """Return the name of the table that stores a sheet's full outcomes."""
    return f"{sheet.entity}_outcomes"


def take_sheet(tx: Transaction, submissions: DataFrame, sheet: Sheet) -> None:
    """Step: ingest the unprocessed entries of one sheet."""
    entries = _with_ids(
        tx, get_unprocessed_entries(tx, submissions, sheet.has_tick_box), sheet
    )
    _log_outcomes(tx, _label_outcomes(_store_entries(tx, entries, sheet, tx), sheet))


def take_forms(tx: Transaction, submissions: DataFrame) -> dict[Sheet, DataFrame]:
    """Step: ingest all unprocessed form submissions and return their outcomes by sheet."""
    return process_form_entries(
        tx, get_unprocessed_entries(tx, submissions, as_ticked=True)
    )[0]


def process_form_entries(
    tx: Transaction, submissions: DataFrame
) -> tuple[dict[Sheet, DataFrame], DataFrame]:
    """Step: validate, store and log checked entries as if processed sequentially by ``seq``.

    Bookings depend only on clients, and payments only on bookings, so each sheet is validated as
    one batch in dependency order. An entry sees new upstream rows only if they have a lower
    ``seq``. Returns the outcomes by sheet and the new log rows.
    """
    entries_with_ids = run_concurrently(
        tx.spark, (partial(_with_ids, tx, submissions, s) for s in FORM_SHEETS)
    )
    tables = ChainMap({}, tx)
    outcomes = {}
    for sheet, entries in zip(FORM_SHEETS, entries_with_ids):
        existing = tx[sheet.target.name]
        outcomes[sheet] = _store_entries(tx, entries, sheet, tables)
        inserted = filter_accepted(outcomes[sheet]).withColumnRenamed(
            "seq", "entered_seq"
        )
        tables[sheet.target.name] = existing.unionByName(
            inserted, allowMissingColumns=True
        )
    labelled_outcomes = [_label_outcomes(df, sheet) for sheet, df in outcomes.items()]
    return outcomes, _log_outcomes(
        tx, union_all([*labelled_outcomes, _reject_unknown_sheets(submissions)])
    )


def get_unprocessed_entries(
    tx: Transaction, submissions: DataFrame, as_ticked: bool
) -> DataFrame:
    """Return the entries that are not yet in the submission log.

    Compares against logged form submissions if ``as_ticked`` is true, otherwise against logged
    rows from sheets without a checkbox.
    """
    if SUBMISSION_LOG not in tx:
        return submissions
    log_rows = filter_from_batch_min(tx[SUBMISSION_LOG], submissions, "seq")
    log_rows = log_rows.filter(F.col("submit").isNotNull() == as_ticked)
    return (
        submissions
        if log_rows.isEmpty()
        else tx.stage(submissions.join(log_rows, "seq", "anti"))
    )


def _with_ids(tx: Transaction, submissions: DataFrame, sheet: Sheet) -> DataFrame:
    """Return a sheet's ready entries with the surrogate keys they will use if accepted."""
    entries = get_ready_entries(submissions, sheet)
    return (
        entries
        if sheet is TEMPLATE_SHEET
        else with_new_ids(tx, sheet.target, entries, "seq")
    )


def _filter_referenced_rows(tables: Tables, entries: DataFrame) -> Tables:
    """Filter ``tables`` to the rows referenced by ``entries`` when the key set is small."""
    key_cols = [key for key in _TABLE_BY_NATURAL_KEY if key in entries.columns]
    filters = build_key_filters(entries, *key_cols) if key_cols else {}
    filtered = {
        _TABLE_BY_NATURAL_KEY[key]: tables[_TABLE_BY_NATURAL_KEY[key]].filter(predicate)
        for key, predicate in filters.items()
    }
    return ChainMap(filtered, tables)


def _store_entries(
    tx: Transaction, entries: DataFrame, sheet: Sheet, tables: Tables
) -> DataFrame:
    outcomes = _VALIDATORS_BY_SHEET[sheet](
        entries, _filter_referenced_rows(tables, entries)
    )
    outcomes = tx.append_now(outcome_table(sheet), outcomes)
    tx.append(sheet.target.name, filter_accepted(outcomes))
    if sheet is BOOKING_SHEET:
        initialize_bookings(
            tx, with_plan(filter_accepted(outcomes), tx["schedule_templates"])
        )
    return outcomes


def _label_outcomes(outcomes: DataFrame, sheet: Sheet) -> DataFrame:
    """Add sheet metadata to outcomes, clearing the submit checkbox only on success."""
    submit_value = F.when(F.col("error").isNull(), UNTICKED).otherwise(CHECKBOX_CHECKED)
    return outcomes.select(
        "seq",
        F.lit(sheet.name).alias("sheet_name"),
        F.lit(sheet.entity).alias("entity"),
        (submit_value if sheet.has_tick_box else F.lit(None).cast("string")).alias(
            "submit"
        ),
        "error",
        "cells",
    )


def _reject_unknown_sheets(submissions: DataFrame) -> DataFrame:
    """Return rejected outcomes for checked entries from sheets that are not forms."""
    is_form = F.col("sheet_name").isin([sheet.name for sheet in FORM_SHEETS])
    cells = F.map_from_arrays(
        F.lit(list(ALL_SHEET_COLUMNS)), F.array(*ALL_SHEET_COLUMNS)
    )
    return submissions.filter(
        (F.col("submit") == CHECKBOX_CHECKED) & ~is_form.eqNullSafe(True)
    ).select(
        "seq",
        "sheet_name",
        F.lit(None).cast("string").alias("entity"),
        "submit",
        format_message(UNKNOWN_SHEET, "sheet_name").alias("error"),
        F.map_filter(cells, lambda _, value: value.isNotNull()).alias("cells"),
    )


def _status_and_message() -> list[Column]:
    return [
        F.when(F.col("error").isNull(), SUCCESS).otherwise(ERROR).alias("status"),
        F.coalesce("error", F.lit(SUCCESS_MESSAGE)).alias("message"),
    ]


def _log_outcomes(tx: Transaction, labelled_outcomes: DataFrame) -> DataFrame:
    df = labelled_outcomes.select(
        "*", *_status_and_message(), F.lit(tx.now).alias("logged_at")
    )
    log_rows = df.select(
        "seq", "sheet_name", "entity", "submit", "status", "message", "logged_at"
    )
    tx.append(SUBMISSION_LOG, log_rows)
    quarantine_cols = ("seq", "sheet_name", "submit", "message", "cells", "logged_at")
    tx.append(
        QUARANTINE, df.filter(F.col("error").isNotNull()).select(*quarantine_cols)
    )
    return log_rows


def get_form_log(tables: Tables) -> DataFrame:
    """Return the logged ``entity``, ``status`` and ``message`` for each form submission."""
    form_log = tables[SUBMISSION_LOG].filter(F.col("submit").isNotNull())
    return form_log.select("seq", "entity", "status", "message")


def _run_sheet(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    as_of: date,
    sheet: Sheet,
) -> DataFrame:
    submissions = open_tables(spark, data_dir)["submissions"]
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.run(take_sheet, submissions, sheet, as_of=as_of)[
        outcome_table(sheet)
    ]


def form_submit_dispatch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Route and ingest all checked entries in arrival order, and return the outcome log."""
    submissions = open_tables(spark, data_dir)["submissions"]
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return get_form_log(warehouse.run(take_forms, submissions, as_of=as_of))


def client_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate the client sheet, append the new clients and return each entry's outcome."""
    return _run_sheet(spark, data_dir, warehouse_dir, as_of, CLIENT_SHEET).select(
        "seq",
        *_status_and_message(),
        "client_id",
        "client_code",
        "client_name",
        "email",
        "dob",
    )


def booking_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate the booking sheet and store each new booking with its hold and instalments."""
    return _run_sheet(spark, data_dir, warehouse_dir, as_of, BOOKING_SHEET).select(
        "seq",
        *_status_and_message(),
        "booking_id",
        "project_id",
        "unit_id",
        "client_id",
        "booking_date",
        "booking_price",
        "agreement_threshold_amount",
    )


def payment_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate the payment sheet, append the new receipts and return each entry's outcome."""
    return _run_sheet(spark, data_dir, warehouse_dir, as_of, PAYMENT_SHEET).select(
        "seq",
        *_status_and_message(),
        "payment_id",
        "booking_id",
        "project_id",
        "receipt_no",
        "payment_date",
        "amount",
        "payment_type",
    )


def payment_json_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Parse JSON payment payloads, append the valid receipts and return each payload's outcome."""
    outcomes = _run_sheet(spark, data_dir, warehouse_dir, as_of, PAYLOAD_SHEET)
    return outcomes.select("seq", "error", *rules.PAYLOAD_FIELDS)


def template_bulk_upload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Append instalment plan steps from the import sheet, and return each row's outcome."""
    outcomes = _run_sheet(spark, data_dir, warehouse_dir, as_of, TEMPLATE_SHEET)
    return outcomes.select("seq", "error", *TEMPLATE_SHEET.cells)
