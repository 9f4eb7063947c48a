"""Retry rejected form submissions after staff have corrected them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from
from plinth.intake.sheets import (
    SUBMISSION_LOG,
    QUARANTINE,
    process_form_entries,
    outcome_table,
)
from plinth.operators.rules import any_of
from plinth.sources.schemas import ALL_SHEET_COLUMNS, FORM_SHEETS, CHECKBOX_CHECKED
from plinth.sources.snapshots import Tables, Transaction

RETRIES = "submission_retries"

_EDITABLE_COLUMNS = ("sheet_name", *ALL_SHEET_COLUMNS)


def get_rejected_entries(tables: Tables) -> DataFrame:
    """Return quarantined form entries in the ``submissions`` schema, plus ``first_message``."""
    return (
        tables[QUARANTINE]
        .filter(F.col("submit") == CHECKBOX_CHECKED)
        .select(
            "seq",
            "sheet_name",
            "submit",
            *(F.col("cells")[cell].alias(cell) for cell in ALL_SHEET_COLUMNS),
            F.col("message").alias("first_message"),
        )
    )


def with_corrections(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ``corrections`` to ``entries`` by ``seq``, flagging changed rows as ``corrected``."""
    correction_cols = [
        name for name in _EDITABLE_COLUMNS if name in corrections.columns
    ]
    edits = corrections.groupBy("seq").agg(
        F.max(F.struct("seq", *correction_cols)).alias("edit")
    )
    has_edit = F.col("edit").isNotNull()
    values = {
        name: F.when(has_edit, F.col("edit")[name]).otherwise(F.col(name))
        for name in correction_cols
    }
    has_changed = any_of(
        [
            F.lit(False),
            *(is_distinct_from(name, value) for name, value in values.items()),
        ]
    )
    joined = entries.join(edits, "seq", "left")
    return joined.withColumns(values | {"corrected": has_changed}).drop("edit")


def retry_entries(tx: Transaction, corrections: DataFrame | None = None) -> None:
    """Step: revalidate quarantined form entries under their original ``seq`` and store valid ones.

    ``corrections`` has one row per ``seq`` and any subset of the ``submissions`` columns. Entries
    without a correction are retried unchanged, since the records they reference may now exist. The
    log and quarantine tables keep only the new outcome; ``RETRIES`` records both old and new.
    """
    entries = get_rejected_entries(tx)
    corrections = entries.select("seq").limit(0) if corrections is None else corrections
    entries = tx.stage(with_corrections(entries, corrections))
    retry_keys = entries.select("seq")

    def drop_superseded_outcomes(df: DataFrame) -> DataFrame:
        # A row from a sheet without a checkbox may share its seq with a form submission.
        is_superseded = (F.col("seq") == F.col("retried")) & F.col("submit").isNotNull()
        return df.join(retry_keys.toDF("retried"), is_superseded, "left_anti")

    for name in SUBMISSION_LOG, QUARANTINE:
        tx.edit(name, retry_keys, drop_superseded_outcomes)
    for name in tx.keys() & map(outcome_table, FORM_SHEETS):
        tx.delete(name, retry_keys, "seq")

    _, log_rows = process_form_entries(tx, entries)
    report = log_rows.join(entries.select("seq", "corrected", "first_message"), "seq")
    report_cols = ("seq", "entity", "corrected", "first_message", "status", "message")
    tx.replace(RETRIES, report.select(*report_cols))
