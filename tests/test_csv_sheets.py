"""Test that CSV exports are lossless and read by header name. Edge-case values are synthetic."""

import csv
import random

import pytest
from pyspark.errors import StreamingQueryException

from plinth import open_tables
from plinth.sources.csv_sheets import export_sheets, read_sheets
from plinth.sources.schemas import CLIENT_SHEET, PAYMENT_SHEET
from plinth.statements import load_statement
from plinth.streaming import entries
from tests.builders import entry, collect_by_key, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import StreamFeed, split_into_ranges

EDGE_CASE_CELLS = [
    'a,"b"',
    '"',
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\r",
    " x\t",
    " ",
    "#x",
    "null",
]


def write_csv(path, rows, **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=dialect.pop("encoding", "utf-8")) as file:
        csv.writer(file, **dialect).writerows(rows)


def test_export_round_trip_preserves_text(spark, tmp_path):
    text_by_seq = dict(enumerate([*EDGE_CASE_CELLS, "🎉" * 20_000, "", None]))
    rows = [
        entry(seq, PAYMENT_SHEET, amount=text, remarks=text)
        for seq, text in text_by_seq.items()
    ]
    tables = open_tables(spark, write_tables(tmp_path / "seed", submissions=rows))
    export_sheets(tables["submissions"], str(tmp_path / "csv"))
    result_df = read_sheets(spark, str(tmp_path / "csv"))
    assert result_df.dtypes == tables["submissions"].dtypes
    assert collect_by_key(result_df, "seq", "sheet_name", "amount", "remarks") == {
        seq: (PAYMENT_SHEET.name, text or None, text or None)
        for seq, text in text_by_seq.items()
    }


def test_reads_files_with_different_columns_and_line_endings(spark, tmp_path):
    sheet_dir = tmp_path / CLIENT_SHEET.name
    write_csv(
        sheet_dir / "from windows.csv",
        [["submit", "notes, private", "seq", "address"], ["TRUE", "x", 1, "a\r\nb"]],
        encoding="utf-8-sig",
    )
    write_csv(
        sheet_dir / "b.csv",
        [
            ["address", "client_code", "seq", "submit", "dob"],
            ["c", "C2", 2, "FALSE", ""],
        ],
        lineterminator="\n",
    )
    result_df = read_sheets(spark, str(tmp_path), [CLIENT_SHEET])
    assert collect_by_key(result_df, "seq", "submit", "client_code", "address") == {
        1: ("TRUE", None, "a\r\nb"),
        2: ("FALSE", "C2", "c"),
    }


def test_read_fails_if_any_file_lacks_submit_column(spark, tmp_path):
    sheet_dir = tmp_path / CLIENT_SHEET.name
    write_csv(sheet_dir / "a.csv", [["seq", "submit"], [1, "TRUE"]])
    write_csv(sheet_dir / "b.csv", [["seq", "client_code"], [2, "submit"]])
    with pytest.raises(ValueError, match="Submit column not found"):
        read_sheets(spark, str(tmp_path), [CLIENT_SHEET])


def test_all_dialects_preserve_text_across_file_splits(spark, tmp_path):
    session, text_by_seq = spark.newSession(), {}
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    for line_ending in "\n", "\r\n":
        for quoting in csv.QUOTE_MINIMAL, csv.QUOTE_NONNUMERIC, csv.QUOTE_ALL:
            file_cells = dict(
                enumerate(
                    [*EDGE_CASE_CELLS, 5, "\n\n" * 150, "\r"], start=len(text_by_seq)
                )
            )
            rows = [
                ["seq", "submit", "address"],
                *([seq, "", text] for seq, text in file_cells.items()),
                [],
            ]
            path = tmp_path / CLIENT_SHEET.name / f"{len(text_by_seq)}.csv"
            write_csv(path, rows, lineterminator=line_ending, quoting=quoting)
            text_by_seq |= file_cells
    actual = collect_by_key(
        read_sheets(session, str(tmp_path), [CLIENT_SHEET]), "seq", "address"
    )
    assert actual == {seq: str(text) for seq, text in text_by_seq.items()}


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("seq,client_code\n", "Submit column not found in row 1"),
        ("submit\nTRUE\n", "Seq column not found"),
        ("seq,submit\n1,TRUE\nx,TRUE\n", "Unreadable seq in row 3"),
        (
            'seq,submit,address\n1,TRUE,5" pipe\n2,TRUE,6" pipe\n',
            "Misplaced quote in row 2",
        ),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, content, complaint
):
    (tmp_path / CLIENT_SHEET.name).mkdir()
    (tmp_path / CLIENT_SHEET.name / "bad.csv").write_text(content)
    with pytest.raises(ValueError, match=f"{complaint}.*bad.csv"):
        read_sheets(spark, str(tmp_path), [CLIENT_SHEET])


def test_streaming_intake_log_matches_batch_intake(spark, messy, messy_dir, tmp_path):
    feed = StreamFeed(spark, messy_dir, tmp_path, entries.SHEET_FILES)
    rng = random.Random(1)
    first, second = split_into_ranges(messy["submissions"], "seq", 2)
    for batch in first, [*second, *second[:50], *first[:50]]:
        for sheet in {row["sheet_name"] for row in batch}:
            for part in 0, 1:
                rows = [row for row in batch if row["sheet_name"] == sheet][part::2]
                columns = sorted(
                    {
                        "seq",
                        "submit",
                        "my notes",
                        *(column for r in rows for column in r),
                    }
                )
                rng.shuffle(columns)
                cells = [[row.get(column) for column in columns] for row in rows]
                path = feed.inbox / f"{next(feed.numbers)}.csv"
                write_csv(
                    path, [columns, *cells], lineterminator=rng.choice(["\n", "\r\n"])
                )
        log_df = entries.sheet_file_log(feed.resume())

    assert_same_rows(
        log_df.drop("free_text"),
        run_sql(messy_dir, load_statement("form_submit_dispatch")),
    )
    free_text_columns = {CLIENT_SHEET.name: "address"}
    assert collect_by_key(log_df, "seq", "free_text") == {
        row["seq"]: row.get(free_text_columns.get(row["sheet_name"], "remarks")) or None
        for row in messy["submissions"]
        if row["submit"] == "TRUE"
    }
    write_csv(
        feed.inbox / "unticked.csv", [["seq", "sheet_name"], [1, CLIENT_SHEET.name]]
    )
    with pytest.raises(StreamingQueryException, match="Submit column not found"):
        feed.resume()
