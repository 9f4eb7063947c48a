"""Streaming jobs for sheet entries: intake only, and the live ledger that also posts receipts.

Batches must cover increasing ``seq`` ranges. Results do not depend on the batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import Instalment
from plinth.intake.sheets import (
    get_form_log,
    process_form_entries,
    get_unprocessed_entries,
    take_forms,
)
from plinth.ledger.posting import get_posted_bookings
from plinth.operators.sieve import sieve
from plinth.plans.back_office import take_and_post
from plinth.sources.csv_sheets import parse_sheet_entries, sheet_lines
from plinth.sources.schemas import CLIENT_SHEET, SUBMISSIONS, CHECKBOX_CHECKED
from plinth.sources.snapshots import Tables, Transaction
from plinth.streaming.runner import StreamJob

# The source file and raw free text of each submitted entry.
SUBMISSION_FILES = "submission_files"


def take_sheet_files(tx: Transaction, lines: DataFrame) -> None:
    """Ingest submitted entries from exported CSV sheets, parsing each file with its own header.

    A sheet may be re-exported as it grows. Each entry is processed once, in the first batch where
    its submit box is checked. If several files in that batch have it, the last by path is used.
    """
    submitted = parse_sheet_entries(tx.spark, lines).filter(
        F.col("submit") == CHECKBOX_CHECKED
    )
    entries = get_unprocessed_entries(
        tx, deduplicate_entries(tx, submitted), as_ticked=True
    )
    process_form_entries(tx, entries)
    is_client = F.col("sheet_name") == CLIENT_SHEET.name
    free_text = F.when(is_client, F.col("address")).otherwise(F.col("remarks"))
    tx.append(
        SUBMISSION_FILES, entries.select("seq", "file", free_text.alias("free_text"))
    )


def deduplicate_entries(tx: Transaction, entries: DataFrame) -> DataFrame:
    """Keep the entry from the last ``file`` per ``seq``. Most unique entries skip the shuffle."""
    duplicate_keys = tx.stage(
        entries.groupBy("seq").count().filter("count > 1").select("seq")
    )
    if duplicate_keys.isEmpty():
        return entries
    maybe_duplicate = sieve(duplicate_keys)
    latest = (
        entries.filter(maybe_duplicate)
        .groupBy("seq")
        .agg(F.max_by(F.struct("*"), "file").alias("entry"))
    )
    return tx.stage(latest.select("entry.*").union(entries.filter(~maybe_duplicate)))


def sheet_file_log(tables: Tables) -> DataFrame:
    """Return the outcome of each entry ingested from a file, with its address or remarks."""
    return get_form_log(tables).join(tables[SUBMISSION_FILES].drop("file"), "seq")


def live_bookings(tables: Tables) -> DataFrame:
    """Return each booking in the live ledger with totals, open instalment count and statuses."""
    open_instalments = tables["payment_schedules"].filter(
        F.col("status").isin(*Instalment.OPEN)
    )
    return (
        get_posted_bookings(tables)
        .join(open_instalments.groupBy("booking_id").count(), "booking_id", "left")
        .select(
            "booking_code",
            "booking_price",
            "total_paid",
            "allocated",
            F.coalesce("count", F.lit(0)).cast("int").alias("open_instalments"),
            "booking_status",
            "agreement_status",
            "unit_status",
        )
    )


INTAKE = StreamJob("submissions", SUBMISSIONS, take_forms, staged=True)
LIVE_LEDGER = StreamJob(
    "sheets_to_ledger", SUBMISSIONS, take_and_post, staged=True, updates=True
)
SHEET_FILES = StreamJob(
    "sheet_exports", SUBMISSIONS, take_sheet_files, source=sheet_lines
)
