"""Command-line interface. Run ``python -m plinth --help`` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plinth.catalog import JOBS, REPORTS, STREAMS
from plinth.domain import AS_OF
from plinth.exports.conflicts import get_open_conflicts, settle_conflicts
from plinth.intake.retry import RETRIES, retry_entries
from plinth.lifecycle.edits import diff_statuses
from plinth.maintenance.clustering import ROWS_PER_BUCKET, cluster_tables
from plinth.maintenance.deletion import (
    ROW_REPORT,
    UNIT_AND_BUYER_REPORT,
    delete_ledger_rows,
    delete_unused,
)
from plinth.maintenance.release import review_quarantine
from plinth.plans.publishing import register_live_views
from plinth.quality.allocations import audit_allocations
from plinth.session import build_session
from plinth.sources import files
from plinth.sources.csv_sheets import read_sheets
from plinth.sources.parquet import read_paths
from plinth.sources.schemas import (
    ALLOCATION_TABLE,
    BUYERS,
    PAYMENTS,
    SCHEDULES,
    SHEETS,
    UNITS,
)
from plinth.sources.snapshots import open_snapshot, open_tables
from plinth.streaming.edit_queue import merge_queued_edits, with_queued_edits
from plinth.streaming.revisions import compute_revisions
from plinth.streaming.upkeep import RETAINED_STATES, trim_histories
from plinth.warehouse import Warehouse

# ``run`` options that only some reports and jobs accept, keyed by parameter name.
_OPTIONS = {
    "warehouse_dir": (
        "--warehouse",
        str,
        "the folder that a job commits its tables to",
    ),
    "as_of": ("--as-of", date.fromisoformat, "the business day, as yyyy-mm-dd"),
    "import_id": ("--import-id", str, "the name of a bulk import"),
    "sender": ("--sender", str, "who signs the greetings"),
}

_DATA_HELP = "a folder of exported tables, or a warehouse"
_OUTPUT_HELP = (
    "a new folder for the result, as Parquet; without it, a preview is printed"
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plinth", description="A sales ledger on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every report, job and stream")

    run = commands.add_parser("run", help="run a report or a job")
    run.add_argument("name", choices=[*REPORTS, *JOBS], metavar="NAME")
    run.add_argument("--data", required=True, help=_DATA_HELP)
    run.add_argument("--output", help=_OUTPUT_HELP)
    run.add_argument(
        "--queued", action="store_true", help="let a report see the queued edits"
    )
    for parameter, (flag, parse, description) in _OPTIONS.items():
        run.add_argument(flag, dest=parameter, type=parse, help=description)
    run.set_defaults(action=_run_report_or_job)

    stream = commands.add_parser("stream", help="start or resume a stream")
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument("--data", required=True, help=_DATA_HELP)
    stream.add_argument(
        "--warehouse", required=True, help="the folder that is kept current"
    )
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    stream.set_defaults(action=_run_stream)

    sql = commands.add_parser(
        "sql", help="query the tables and the dashboard datasets in SQL"
    )
    sql.add_argument("query")
    sql.add_argument("--data", required=True, help=_DATA_HELP)
    sql.add_argument("--output", help=_OUTPUT_HELP)
    sql.set_defaults(action=_run_sql)

    sheets = commands.add_parser(
        "read-sheets", help="turn CSV sheets into a submissions table"
    )
    sheets.add_argument(
        "folder", help="holds one folder of CSV files per sheet, named after it"
    )
    sheets.add_argument("--output", help=_OUTPUT_HELP)
    sheets.set_defaults(action=_read_sheets)

    changes = commands.add_parser(
        "status-changes", help="compare the statuses of two snapshots"
    )
    changes.add_argument("old", help=_DATA_HELP)
    changes.add_argument("new", help=_DATA_HELP)
    changes.add_argument("--output", help=_OUTPUT_HELP)
    changes.set_defaults(action=_report_status_changes)

    retry = commands.add_parser(
        "retry", help="judge the quarantined sheet entries again"
    )
    retry.add_argument("--warehouse", required=True)
    retry.add_argument("--corrections", help="Parquet with seq and the corrected cells")
    retry.add_argument("--output", help=_OUTPUT_HELP)
    retry.set_defaults(action=_retry_entries)

    conflicts = commands.add_parser(
        "conflicts", help="settle and list conflicts with exports"
    )
    conflicts.add_argument("--warehouse", required=True)
    conflicts.add_argument(
        "--decisions", help="Parquet with table_name, row_key and taken"
    )
    conflicts.add_argument("--output", help=_OUTPUT_HELP)
    conflicts.set_defaults(action=_report_conflicts)

    review = commands.add_parser(
        "review-quarantine", help="release rows whose parents have come"
    )
    review.add_argument("--data", required=True, help=_DATA_HELP)
    review.add_argument("--warehouse", required=True)
    review.add_argument(
        "--as-of", type=date.fromisoformat, default=AS_OF, help="the business day"
    )
    review.add_argument("--output", help=_OUTPUT_HELP)
    review.set_defaults(action=_review_quarantine)

    delete = commands.add_parser(
        "delete-rows", help="delete single receipts and instalments"
    )
    delete.add_argument("--warehouse", required=True)
    delete.add_argument(
        "--payments", nargs="*", default=[], help="Parquet with payment_id"
    )
    delete.add_argument(
        "--instalments", nargs="*", default=[], help="Parquet with schedule_id"
    )
    delete.add_argument("--output", help=_OUTPUT_HELP)
    delete.set_defaults(action=_delete_rows)

    unused = commands.add_parser(
        "delete-unused", help="delete units and buyers that nothing names"
    )
    unused.add_argument("--warehouse", required=True)
    unused.add_argument("--units", nargs="*", default=[], help="Parquet with unit_id")
    unused.add_argument(
        "--buyers", nargs="*", default=[], help="Parquet with client_id"
    )
    unused.add_argument("--output", help=_OUTPUT_HELP)
    unused.set_defaults(action=_delete_unused)

    audit = commands.add_parser("check-allocations", help="audit an allocation table")
    audit.add_argument("--data", required=True, help=_DATA_HELP)
    audit.add_argument(
        "--allocations", nargs="*", help="Parquet to audit, if not the warehouse's"
    )
    audit.add_argument("--output", help=_OUTPUT_HELP)
    audit.set_defaults(action=_check_allocations)

    merge = commands.add_parser(
        "merge-edits", help="apply the queued edits to the stored tables"
    )
    merge.add_argument("--warehouse", required=True)
    merge.set_defaults(action=_merge_edits)

    revise = commands.add_parser(
        "revise", help="send an export's changed receipts to a stream"
    )
    revise.add_argument(
        "--old", help="the previous export; without it, all receipts are new"
    )
    revise.add_argument("--new", required=True, help=_DATA_HELP)
    revise.add_argument(
        "--revision", required=True, type=int, help="this export's own number"
    )
    revise.add_argument(
        "--inbox", required=True, help="that of the stream receipt_revisions"
    )
    revise.set_defaults(action=_write_revisions)

    compact = commands.add_parser(
        "compact", help="partition and sort tables for small batches"
    )
    compact.add_argument("tables", nargs="+")
    compact.add_argument("--warehouse", required=True)
    compact.add_argument(
        "--by-booking", action="store_true", help="instalments too, for streams"
    )
    compact.set_defaults(action=_compact_tables)

    trim = commands.add_parser(
        "trim", help="drop what the streams' histories no longer need"
    )
    trim.add_argument("--warehouse", required=True)
    trim.add_argument(
        "--keep", type=int, default=RETAINED_STATES, help="saved states per booking"
    )
    trim.set_defaults(action=_trim_histories)
    return parser


def _print_catalog() -> None:
    streams = {name: stream.step for name, stream in STREAMS.items()}
    for title, entries in (("Reports", REPORTS), ("Jobs", JOBS), ("Streams", streams)):
        print(title)
        for name, function in entries.items():
            summary = inspect.getdoc(function).splitlines()[0].removeprefix("Step: ")
            print(f"  {name:30}{summary[0].upper()}{summary[1:].replace('``', '')}")


def _get_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _OPTIONS
        if getattr(args, name) is not None
    }


def _validate_options(
    args: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    accepted_params = inspect.signature((REPORTS | JOBS)[args.name]).parameters
    for name in _get_options(args).keys() - accepted_params.keys():
        parser.error(f"{args.name} does not take {_OPTIONS[name][0]}")
    if args.name in JOBS and args.warehouse_dir is None:
        parser.error(f"{args.name} writes tables, so it needs --warehouse")
    if args.name in JOBS and args.queued:
        parser.error(
            f"{args.name} writes tables, so run merge-edits instead of passing --queued"
        )


def _run_report_or_job(spark: SparkSession, args: argparse.Namespace) -> None:
    source = (
        with_queued_edits(open_snapshot(spark, args.data)) if args.queued else args.data
    )
    _write_or_show(
        (REPORTS | JOBS)[args.name](spark, source, **_get_options(args)), args.output
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.data, args.warehouse)
    STREAMS[args.name].start(
        warehouse, args.inbox, args.every, args.max_files
    ).awaitTermination()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_live_views(spark, args.data)
    _write_or_show(spark.sql(args.query), args.output)


def _read_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    sheets = [
        sheet for sheet in SHEETS if files.exists(spark, f"{args.folder}/{sheet.name}")
    ]
    if not sheets:
        raise FileNotFoundError(
            f"{args.folder} holds no folder that is named after a sheet"
        )
    _write_or_show(read_sheets(spark, args.folder, sheets), args.output)


def _report_status_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    old_tables = open_tables(spark, args.old)
    new_tables = open_tables(spark, args.new)
    _write_or_show(diff_statuses(old_tables, new_tables), args.output)


def _retry_entries(spark: SparkSession, args: argparse.Namespace) -> None:
    corrections = spark.read.parquet(args.corrections) if args.corrections else None
    _write_or_show(
        _open_warehouse(spark, args).run(retry_entries, corrections)[RETRIES],
        args.output,
    )


def _report_conflicts(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.decisions:
        _open_warehouse(spark, args).run(
            settle_conflicts, spark.read.parquet(args.decisions)
        )
    _write_or_show(get_open_conflicts(open_tables(spark, args.warehouse)), args.output)


def _review_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        review_quarantine(spark, args.data, args.warehouse, args.as_of), args.output
    )


def _delete_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    payments = read_paths(spark, PAYMENTS.schema, args.payments)
    instalments = read_paths(spark, SCHEDULES.schema, args.instalments)
    snapshot = _open_warehouse(spark, args).run(
        delete_ledger_rows, payments, instalments
    )
    _write_or_show(snapshot[ROW_REPORT], args.output)


def _delete_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    units = read_paths(spark, UNITS.schema, args.units)
    buyers = read_paths(spark, BUYERS.schema, args.buyers)
    snapshot = _open_warehouse(spark, args).run(delete_unused, units, buyers)
    _write_or_show(snapshot[UNIT_AND_BUYER_REPORT], args.output)


def _check_allocations(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = open_tables(spark, args.data)
    if args.allocations:
        allocations = read_paths(spark, ALLOCATION_TABLE.schema, args.allocations)
    else:
        allocations = tables[ALLOCATION_TABLE.name]
    _write_or_show(audit_allocations(allocations, tables), args.output)


def _merge_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_warehouse(spark, args).run(merge_queued_edits)


def _write_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    before = open_tables(spark, args.old)[PAYMENTS.name] if args.old else None
    after = open_tables(spark, args.new)[PAYMENTS.name]
    compute_revisions(before, after, args.revision).write.mode("append").parquet(
        args.inbox
    )


def _compact_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_warehouse(spark, args).run(
        cluster_tables, args.tables, ROWS_PER_BUCKET, not args.by_booking
    )


def _trim_histories(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_warehouse(spark, args).run(trim_histories, args.keep)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.warehouse)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using ``spark`` if provided or a new session otherwise."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    if args.command == "run":
        _validate_options(args, parser)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plinth").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
