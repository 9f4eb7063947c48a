"""Partition pruning by due month in daily jobs, and data skipping in duplicate receipt checks."""

from datetime import date

from plinth import Warehouse
from plinth.intake.sheets import get_form_log, take_forms
from plinth.ledger.schedules import sweep_overdue
from plinth.maintenance.clustering import cluster_tables
from plinth.notify.outbox import due_reminders, queue_reminders
from plinth.operators.joins import make_key_pruner
from plinth.sources.schemas import PAYMENT_SHEET
from tests.builders import (
    agreement,
    booking,
    buyer,
    entry,
    instalment,
    collect_by_key,
    payment,
    write_tables,
)

SCHEDULES = "payment_schedules"


def parse_partition_months(paths) -> set[int]:
    return {int(path.split("due_month=")[1].split("/")[0]) for path in paths}


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sweep_and_reminders_rewrite_only_affected_partitions(spark, tmp_path):
    plan = [instalment(1, n, 10, due_date=date(2025, n, 3)) for n in range(1, 13)]
    seed_data = {
        "bookings": [booking(1)],
        "buyers": [buyer(1)],
        "agreements": [agreement(1, "Done")],
    }
    seed_dir = write_tables(
        tmp_path, payment_schedules=[*plan, instalment(1, 13, 10)], **seed_data
    )
    warehouse = Warehouse(spark, seed_dir)
    initial = warehouse.run(sweep_overdue, as_of=date(2025, 3, 1))
    assert parse_partition_months(initial.paths(SCHEDULES)) == {
        0,
        *range(202501, 202513),
    }

    def run_and_diff_partitions(job, as_of):
        paths_before = set(warehouse.snapshot().paths(SCHEDULES))
        return parse_partition_months(
            paths_before ^ set(warehouse.run(job, as_of=as_of).paths(SCHEDULES))
        )

    def update_due_date(tx):
        tx.update(
            SCHEDULES,
            spark.sql("SELECT 113L AS schedule_id, DATE'2025-07-02' AS due_date"),
        )

    run_date = date(2025, 6, 29)
    assert run_and_diff_partitions(sweep_overdue, date(2025, 4, 9)) == {202503, 202504}
    assert run_and_diff_partitions(sweep_overdue, date(2025, 4, 10)) == set()
    assert run_and_diff_partitions(update_due_date, run_date) == {0, 202507}
    input_files = due_reminders(spark, warehouse.root, run_date).inputFiles()
    assert parse_partition_months(
        path for path in input_files if SCHEDULES in path
    ) == {202506, 202507}
    assert run_and_diff_partitions(queue_reminders, run_date) == {202507}

    after = warehouse.snapshot()[SCHEDULES]
    after = after.selectExpr("*", "last_reminder_sent_at IS NOT NULL AS sent")
    assert collect_by_key(after, "instalment_no", "status", "sent") == {
        n: ("Overdue" if n < 5 else "Pending", n in (7, 13)) for n in range(1, 14)
    }


def test_bulk_intake_prunes_receipt_scan_and_detects_all_duplicates(spark, tmp_path):
    # New receipt numbers are interleaved with existing ones, and every 100th is a duplicate.
    receipt_nos = [f"R'{200 * n + (n % 100 > 0):06}" for n in range(1000)]
    fields = {
        "booking_code": "BK1",
        "payment_date": "1/2/2025",
        "amount": "1",
        "basic_amount": "1",
    }
    seed_dir = write_tables(
        tmp_path,
        bookings=[booking(1)],
        payments=[payment(n, 1, 1, receipt_no=f"R'{2 * n:06}") for n in range(100_000)],
        submissions=[
            entry(n, PAYMENT_SHEET, receipt_no=receipt_nos[n], **fields)
            for n in range(1000)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1000)
    warehouse = Warehouse(session, seed_dir)
    tables = warehouse.run(cluster_tables, ["payments"])
    assert (
        count_scanned_rows(
            make_key_pruner(tables["submissions"], "receipt_no")(tables["payments"])
        )
        < 15_000
    )

    log = get_form_log(warehouse.run(take_forms, tables["submissions"]))
    rejected = collect_by_key(log.filter("status = 'ERROR'"), "seq", "message")
    assert rejected == dict.fromkeys(range(0, 1000, 100), "Duplicate receipt")
