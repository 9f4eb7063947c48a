"""Test the command-line interface."""

import pytest

from plinth import open_tables
from plinth.catalog import JOBS, REPORTS, STREAMS
from plinth.cli import main
from tests.builders import (
    agreement,
    booking,
    instalment,
    payment,
    write_rows,
    write_tables,
)


def test_list_describes_all_reports_jobs_and_streams(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [line[0] for line in lines if len(line) == 2] == [*REPORTS, *JOBS, *STREAMS]


def test_report_reads_committed_job_output(spark, messy_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "due")
    sweep_args = [
        "run",
        "overdue_sweep",
        "--data",
        messy_dir,
        "--warehouse",
        warehouse_dir,
    ]
    main([*sweep_args, "--as-of", "2030-01-01"], spark)
    main(
        [
            "run",
            "current_due_schedule",
            "--data",
            warehouse_dir,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert {row.due_date for row in spark.read.parquet(output_dir).collect()} == {None}


def test_status_changes_excludes_unchanged_added_and_deleted_rows(spark, tmp_path):
    def write_snapshot(name, booking_statuses, agreement_status):
        bookings = [
            booking(n, booking_status=status) for n, status in booking_statuses.items()
        ]
        agreements = [agreement(1, agreement_status)]
        return write_tables(tmp_path / name, bookings=bookings, agreements=agreements)

    old_dir = write_snapshot(
        "old", {1: "Holding", 2: None, 3: None, 4: "Holding"}, "Pending"
    )
    new_dir = write_snapshot(
        "new", {1: "Holding", 2: None, 3: "Cancelled", 5: "Holding"}, None
    )
    main(
        ["status-changes", old_dir, new_dir, "--output", str(tmp_path / "changes")],
        spark,
    )
    assert sorted(spark.read.parquet(str(tmp_path / "changes")).collect()) == [
        ("agreement", 1, "Pending", None),
        ("booking", 3, None, "Cancelled"),
    ]


def test_stream_processes_all_available_files_and_stops(spark, messy_dir, tmp_path):
    for payment_id in (1, 2):
        write_rows(
            tmp_path / "inbox" / f"{payment_id}.parquet",
            "payments",
            [payment(payment_id, 1, 10)],
        )
    warehouse_dir = str(tmp_path / "warehouse")
    options = [
        "--data",
        messy_dir,
        "--warehouse",
        warehouse_dir,
        "--inbox",
        str(tmp_path / "inbox"),
    ]
    main(["stream", "revenue", *options, "--max-files", "1"], spark)
    assert (
        open_tables(spark, warehouse_dir)["monthly_revenue"].first().total_revenue == 20
    )


def test_ingested_csv_sheets_are_queryable_with_sql(spark, messy_dir, tmp_path, capsys):
    session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "drop"
    sheet_dir = tmp_path / "csv" / "Clients_Responses"
    sheet_dir.mkdir(parents=True)
    (sheet_dir / "monday.csv").write_text(
        "client_name,submit,client_code,seq\nAsha Rao,TRUE,NEW1,1\n"
    )

    main(
        ["run", "overdue_sweep", "--data", messy_dir, "--warehouse", warehouse_dir],
        session,
    )
    main(
        [
            "read-sheets",
            str(sheet_dir.parent),
            "--output",
            str(landing_dir / "submissions.parquet"),
        ],
        session,
    )
    main(
        [
            "run",
            "client_intake",
            "--data",
            str(landing_dir),
            "--warehouse",
            warehouse_dir,
        ],
        session,
    )
    main(["compact", "buyers", "--warehouse", warehouse_dir], session)
    assert len(open_tables(session, warehouse_dir).paths("buyers")) == 1

    capsys.readouterr()
    query = (
        "SELECT client_name FROM buyers ANTI JOIN unit_financials USING (client_name)"
    )
    main(
        ["sql", f"{query} WHERE client_code = 'NEW1'", "--data", warehouse_dir], session
    )
    assert "Asha Rao" in capsys.readouterr().out


def test_check_allocations_flags_stale_allocations_of_deleted_payment(
    spark, tmp_path, capsys
):
    rows = {"payments": [payment(1, 1, 5)], "payment_schedules": [instalment(1, 1, 9)]}
    seed_dir = write_tables(tmp_path / "seed", bookings=[booking(1)], **rows)
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        ["run", "allocate_fifo", "--data", seed_dir, "--warehouse", warehouse_dir],
        spark,
    )
    stale_paths = open_tables(spark, warehouse_dir).paths("payment_allocations")
    main(
        [
            "delete-rows",
            "--warehouse",
            warehouse_dir,
            "--payments",
            f"{seed_dir}/payments.parquet",
        ],
        spark,
    )

    main(["check-allocations", "--data", warehouse_dir], spark)
    assert "no_payment" not in capsys.readouterr().out
    main(
        ["check-allocations", "--data", warehouse_dir, "--allocations", *stale_paths],
        spark,
    )
    assert "no_payment" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["post_payments"], "needs --warehouse"),
        (["inventory_status", "--as-of", "2025-01-01"], "does not take --as-of"),
    ],
)
def test_options_are_validated_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "tables"])
    assert complaint in capsys.readouterr().err
