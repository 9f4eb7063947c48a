"""Builders for small test tables. All people, codes and amounts are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from plinth.sources.schemas import TABLES, Sheet


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to Parquet with the table's schema. Amounts may be strings or integers."""
    schema = to_arrow_schema(TABLES[table_name].schema)
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            name: Decimal(v) if name in decimal_columns and v is not None else v
            for name, v in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write an export directory. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(
    df: DataFrame, key: str | tuple[str, ...], *value_columns: str
) -> dict:
    """Collect ``value_columns`` by a unique ``key``. Single columns are not wrapped in tuples."""

    def get_values(row: dict, columns: tuple[str, ...]):
        return (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )

    rows = collect_rows(df)
    key = (key,) if isinstance(key, str) else key
    result = {
        get_values(row, key): get_values(row, value_columns) if value_columns else row
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def project(number: int, **overrides) -> dict:
    return {
        "project_id": number,
        "project_name": f"P{number}",
        "status": "Active",
        **overrides,
    }


def block(number: int, code: str, **overrides) -> dict:
    return {"block_id": number, "project_id": 1, "block_code": code, **overrides}


def unit(number: int, **overrides) -> dict:
    row = {
        "unit_id": number,
        "project_id": 1,
        "block_code": "A",
        "unit_number": f"U{number}",
    }
    return {**row, "status": "Hold", **overrides}


def buyer(number: int, **overrides) -> dict:
    row = {
        "client_id": number,
        "client_code": f"C{number}",
        "client_name": f"Buyer {number}",
    }
    return {**row, "email": f"c{number}@example.com", **overrides}


def booking(number: int, **overrides) -> dict:
    """Build a booking row with its own unit, a price of 1000 and an agreement threshold of 200."""
    return {
        "booking_id": number,
        "booking_code": f"BK{number}",
        "project_id": 1,
        "unit_id": number,
        "client_id": 1,
        "booking_price": 1000,
        "agreement_threshold_amount": 200,
        "booking_status": "Holding",
        **overrides,
    }


def agreement(booking_id: int, status: str | None, **overrides) -> dict:
    row = {"agreement_id": booking_id, "booking_id": booking_id, "client_id": 1}
    return {**row, "agreement_status": status, **overrides}


def instalment(booking_id: int, number: int, due: int | str, **overrides) -> dict:
    row = {"schedule_id": booking_id * 100 + number, "booking_id": booking_id}
    return {
        **row,
        "instalment_no": number,
        "due_amount": due,
        "status": "Pending",
        **overrides,
    }


def standard_plan(booking_id: int) -> list[dict]:
    """Build a payment plan with instalments of 100, 200, 300 and 400."""
    return [instalment(booking_id, number, 100 * number) for number in (1, 2, 3, 4)]


def payment(
    number: int, booking_id: int, amount: int | str | Decimal, **overrides
) -> dict:
    return {
        "payment_id": number,
        "project_id": 1,
        "booking_id": booking_id,
        "receipt_no": f"R{number}",
        "payment_date": date(2025, 1, 1),
        "amount": amount,
        "basic_amount": amount,
        "gst_amount": 0,
        **overrides,
    }


def template(name: str, *percentages: int | str, first: int = 1) -> list[dict]:
    return [
        {
            "template_name": name,
            "instalment_no": n,
            "milestone_name": f"M{n}",
            "percentage": percent,
        }
        for n, percent in enumerate(percentages, start=first)
    ]


def entry(seq: int, sheet: Sheet, **cells) -> dict:
    submit_flag = "TRUE" if sheet.has_tick_box else None
    return {"seq": seq, "sheet_name": sheet.name, "submit": submit_flag, **cells}


def event(seq: int, booking_id: int, kind: str, **overrides) -> dict:
    return {"seq": seq, "booking_id": booking_id, "kind": kind, **overrides}
