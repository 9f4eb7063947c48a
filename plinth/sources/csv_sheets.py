"""Read and write entry sheets as CSV exports, where each file has its own header row.

Spark's CSV source applies one file's columns and line ending to all files. Instead, files are read
once as text lines (batch or streaming), and each is parsed in the JVM using its own header.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from plinth.functions.columns import first_failure, is_true
from plinth.operators.joins import union_all
from plinth.session import run_concurrently
from plinth.sources.schemas import FORM_SHEETS, SHEETS, SUBMISSIONS, Sheet
from plinth.sources.scratch import materialize

# Spreadsheet export dialect (RFC 4180): quotes are escaped by doubling and whitespace is preserved.
WRITE_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Keep files small, because a single task reassembles each file's rows on read.
    "maxRecordsPerFile": 1_000_000,
}

# Matches a quoted or unquoted cell and its trailing comma.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'


def export_sheets(
    submissions: DataFrame, folder: str, sheets: Sequence[Sheet] = FORM_SHEETS
) -> None:
    """Write the entries of each sheet as CSV to a new folder ``<folder>/<sheet name>``."""

    def export_sheet(sheet: Sheet) -> None:
        sheet_df = submissions.filter(F.col("sheet_name") == sheet.name)
        writer = sheet_df.select("seq", "submit", *sheet.cells).write.options(
            **WRITE_OPTIONS
        )
        writer.csv(f"{folder}/{sheet.name}")

    run_concurrently(
        submissions.sparkSession, (partial(export_sheet, sheet) for sheet in sheets)
    )


def read_sheets(
    spark: SparkSession, folder: str, sheets: Sequence[Sheet] = FORM_SHEETS
) -> DataFrame:
    """Read per-sheet export folders into a ``submissions`` table; see ``parse_sheet_entries``."""
    lines = union_all(
        sheet_lines(spark.read, f"{folder}/{sheet.name}", sheet.name)
        for sheet in sheets
    )
    return parse_sheet_entries(spark, lines).drop("file")


def sheet_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    sheet_name: str | None = None,
) -> DataFrame:
    """Read all files under ``folder`` as lines. Without ``sheet_name``, rows supply their own."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        F.lit(sheet_name).cast("string").alias("folder_sheet"),
    )


def parse_sheet_entries(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Parse the ``sheet_lines`` of complete files into ``submissions`` rows with a ``file`` column.

    Columns are resolved by header name, so each file may reorder them or include extra ones. Empty
    cells and missing columns become null; all other text is unchanged. Raises ``ValueError`` if a
    file lacks a required ``submit`` column, has a missing or invalid ``seq``, or is malformed CSV.
    """
    columns = SUBMISSIONS.schema.names
    cells = F.col("cells")

    def is_missing(name: str) -> Column:
        return F.col("places")[columns.index(name)] < 0

    # Loop over the cells: one expression per cell generates a method too large to JIT-compile.
    selected_cells = F.transform("places", lambda index: F.get(cells, index))
    values = F.transform(
        selected_cells, lambda cell: F.when(~cell.isin("", '""'), _unquote(cell))
    )
    has_no_checkbox = F.col("folder_sheet").isin(
        [s.name for s in SHEETS if not s.has_tick_box]
    )
    parse_error = first_failure(
        (is_missing("submit") & ~is_true(has_no_checkbox), "Submit column not found"),
        (is_missing("seq"), "Seq column not found"),
        (F.array_join(cells, ",") != F.col("text"), "Misplaced quote"),
        (F.col("is_entry") & F.col("seq").try_cast("long").isNull(), "Unreadable seq"),
    )
    parsed_df = (
        _parse_rows(lines, columns)
        .withColumn("values", values)
        .withColumns(
            {name: F.get("values", index) for index, name in enumerate(columns)}
        )
        .withColumn("is_entry", (F.col("row") > 1) & F.col("text").rlike('[^,"]'))
        .withColumn("fault", parse_error)
        .withColumn("sheet_name", F.coalesce("folder_sheet", "sheet_name"))
    )
    casts = (F.col(field.name).try_cast(field.type) for field in SUBMISSIONS.fields)
    parsed_df = materialize(
        parsed_df.select(*casts, "file", "row", "is_entry", "fault"), "entries", spark
    )
    if first_error := parsed_df.dropna(subset="fault").orderBy("file", "row").first():
        raise ValueError(
            f"{first_error.fault} in row {first_error.row} of {first_error.file}"
        )
    return parsed_df.filter("is_entry").select(*columns, "file")


def _parse_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group lines into CSV records with a ``row`` number, raw ``text`` and still-quoted ``cells``.

    ``places`` holds the zero-based index of each of ``columns`` in the file's header, or -1 if it
    is missing. A line starts a new record unless an odd number of quotes precedes it.
    """
    cumulative = Window.partitionBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line_window = cumulative.orderBy("block", "position")
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))[
        "line"
    ]
    cells = F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(_CELL_PATTERN), 1)
    header = F.transform("cells", _unquote)
    indices = F.transform(
        F.lit(columns), lambda name: F.array_position(header, name).cast("int") - 1
    )
    return (
        lines.withColumns(
            {"position": F.monotonically_increasing_id(), "quotes": quote_count}
        )
        .withColumn(
            "starts", (F.sum("quotes").over(line_window) - F.col("quotes")) % 2 == 0
        )
        .withColumn("row", F.count_if("starts").over(line_window))
        .groupBy("file", "folder_sheet", "row")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "text"
            )
        )
        .withColumn("cells", cells)
        .withColumn(
            "places",
            F.first(F.when(F.col("row") == 1, indices)).over(cumulative.orderBy("row")),
        )
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
