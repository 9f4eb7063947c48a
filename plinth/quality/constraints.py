"""Read-only checks of column constraints, keys and statuses. Each returns the violating rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Agreement, Booking, Instalment, Unit
from plinth.functions.cells import extract_leading_number, read_date, read_number
from plinth.functions.columns import is_distinct_from, explode_failures
from plinth.functions.money import TOTAL, total
from plinth.functions.text import is_blank, loose_code
from plinth.intake.entries import AMOUNTS
from plinth.intake.sheets import get_ready_entries
from plinth.ledger.totals import with_received
from plinth.operators.joins import flag_present, union_all
from plinth.operators.rules import amount_discrepancy, violation_conditions
from plinth.operators.uniqueness import with_key_ownership
from plinth.sources.schemas import (
    BOOKINGS,
    FORM_SHEETS,
    PAYMENTS,
    PROJECTS,
    SCHEDULES,
    STAGED_PAYMENTS,
    STAGED_SCHEDULES,
    STORED_TABLES,
    TEMPLATES,
    TEXT,
    Field,
    Table,
)
from plinth.sources.snapshots import Source, open_tables

NUMERIC_COLUMNS = ("booking_price", "agreement_threshold_amount", *AMOUNTS)
DATE_COLUMNS = ("dob", "booking_date", "payment_date")


def _row_identifier_columns(table: Table) -> list[Column]:
    key = (
        F.concat_ws(",", *table.natural_key) if table is TEMPLATES else F.col(table.key)
    )
    return [F.lit(table.name).alias("table_name"), key.alias("row_key")]


def find_rule_violations(
    df: DataFrame, table: Table, fields: Iterable[Field]
) -> DataFrame:
    """Validate ``df`` against the rules of ``fields`` in one scan; return one row per violation."""
    checks = {
        f"{field.name}:{rule_type}": condition
        for field in fields
        if field.name in df.columns
        for rule_type, condition in violation_conditions(field).items()
    }
    return df.select(
        *_row_identifier_columns(table), explode_failures(checks).alias("rule")
    )


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find required-value, length, range and domain violations in staged rows."""
    tables = open_tables(spark, source)
    return union_all(
        find_rule_violations(
            tables[staged.name], staged, (staged["booking_code"], *target.fields)
        )
        for staged, target in (
            (STAGED_PAYMENTS, PAYMENTS),
            (STAGED_SCHEDULES, SCHEDULES),
        )
    )


def check_stored_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find required-value, length, range and domain violations in stored rows.

    ``row_key`` is a string: the row's id, or a template step's name and number.
    """
    tables = open_tables(spark, source)
    violations = (
        find_rule_violations(tables[table.name], table, table.fields)
        for table in STORED_TABLES
    )
    return union_all(
        df.withColumn("row_key", F.col("row_key").cast(TEXT)) for df in violations
    )


def check_stored_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate natural keys in stored rows, and names and codes that make a lookup ambiguous."""
    tables = open_tables(spark, source)

    def find_duplicate_keys(table: Table, **key_exprs: Column) -> DataFrame:
        row_key = F.lit(None).cast("long") if table is TEMPLATES else F.col(table.key)
        agg_exprs = {
            "row_count": F.count("*"),
            "first_row_key": F.min(row_key),
            "last_row_key": F.max(row_key),
        }
        return (
            tables[table.name]
            .groupBy(*(expr.alias(name) for name, expr in key_exprs.items()))
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .filter("row_count > 1")
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(key_exprs)).alias("rule"),
                F.concat_ws(",", *key_exprs).alias("key_value"),
                *agg_exprs,
            )
        )

    keyed_tables = (table for table in STORED_TABLES if table.natural_key)
    return union_all(
        [
            *(
                find_duplicate_keys(
                    table, **{key: F.col(key) for key in table.natural_key}
                )
                for table in keyed_tables
            ),
            find_duplicate_keys(PROJECTS, project_name=F.col("project_name")),
            find_duplicate_keys(BOOKINGS, loose_code=loose_code("booking_code")),
        ]
    )


def check_amount_match(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged and stored receipts whose total is not exactly basic amount plus tax."""
    tables = open_tables(spark, source)
    violation_cols = [
        F.lit("amount_match").alias("rule"),
        amount_discrepancy().cast(TOTAL).alias("difference"),
    ]
    return union_all(
        tables[table.name]
        .filter(amount_discrepancy() != 0)
        .select(*_row_identifier_columns(table), *violation_cols)
        for table in (STAGED_PAYMENTS, PAYMENTS)
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming rows whose natural key is already stored, or appears earlier in the same input."""
    tables = open_tables(spark, source)

    def find_duplicates(
        table_name: str, df: DataFrame, order_col: str, target: Table
    ) -> DataFrame:
        (key,) = target.natural_key
        incoming_keys = df.filter(~is_blank(key)).select(order_col, key)
        is_stored = F.col("key_stored")
        return (
            with_key_ownership(
                incoming_keys, tables[target.name], [key], order_col, F.lit(True)
            )
            .filter(is_stored | (F.col("first_claim") < F.col(order_col)))
            .select(
                F.lit(table_name).alias("table_name"),
                F.col(order_col).alias("row_key"),
                F.when(is_stored, "stored").otherwise("repeated").alias("rule"),
                F.col(key).alias("key_value"),
                F.when(~is_stored, F.col("first_claim")).alias("first_row_key"),
            )
        )

    staged_duplicates = find_duplicates(
        STAGED_PAYMENTS.name, tables[STAGED_PAYMENTS.name], "line_no", PAYMENTS
    )
    sheet_duplicates = [
        find_duplicates(
            sheet.name,
            get_ready_entries(tables["submissions"], sheet),
            "seq",
            sheet.target,
        )
        for sheet in FORM_SHEETS
    ]
    return union_all([staged_duplicates, *sheet_duplicates])


def check_schedule_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts that reference an instalment that is missing or belongs to another booking."""
    tables = open_tables(spark, source)
    owner_id = F.col("owner_booking_id")
    schedule_owners = tables["payment_schedules"].select(
        "schedule_id", F.col("booking_id").alias("owner_booking_id")
    )
    rule = F.when(owner_id.isNull(), "no_instalment").otherwise("other_booking")
    return (
        tables["payments"]
        .filter(F.col("schedule_id").isNotNull())
        .join(schedule_owners, "schedule_id", "left")
        .filter(is_distinct_from("booking_id", owner_id))
        .select("payment_id", "booking_id", "schedule_id", rule.alias("rule"), owner_id)
    )


def check_directed_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Find unpaid instalments with payments directed at them, which posting never credits.

    If ``covered`` is true, the buyer is being asked to pay an instalment already paid in full.
    """
    tables = open_tables(spark, source)
    directed_totals = (
        tables["payments"]
        .filter(F.col("schedule_id").isNotNull())
        .groupBy("schedule_id", "booking_id")
        .agg(total("amount").alias("directed_amount"))
        .filter("directed_amount > 0")
    )
    return (
        tables["payment_schedules"]
        .filter(F.col("status").isin(*Instalment.UNPAID))
        .select("schedule_id", "booking_id", "status", "due_amount")
        .join(directed_totals, ["schedule_id", "booking_id"])
        .withColumn("covered", F.col("directed_amount") >= F.col("due_amount"))
    )


def check_status_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose status conflicts with their unit, agreement, instalments or receipts."""
    tables = open_tables(spark, source)
    active_instalments = tables["payment_schedules"].filter(
        is_distinct_from("status", Instalment.CANCELLED)
    )
    available_units = tables["units"].filter(F.col("status") == Unit.AVAILABLE)
    agreements = tables["agreements"].select(
        "booking_id", "agreement_id", "agreement_status"
    )

    df = with_received(tables["bookings"], tables["payments"])
    df = df.join(agreements, "booking_id", "left")
    df = flag_present(
        df,
        active_instalments.select("booking_id").distinct(),
        "booking_id",
        "live_instalment",
    )
    df = flag_present(df, available_units, "unit_id", "unit_available")

    status = F.col("booking_status")
    booking_cancelled = status.eqNullSafe(Booking.CANCELLED)
    has_agreement = F.col("agreement_id").isNotNull()
    agreement_cancelled = F.col("agreement_status").eqNullSafe(Agreement.CANCELLED)
    needs_agreement = status.isin(Booking.AGREEMENT_PENDING, Booking.PAYMENT_COLLECTION)
    holds_unit = needs_agreement | status.isin(Booking.HOLDING, Booking.COMPLETED)
    checks = {
        "live_instalment": booking_cancelled & F.col("live_instalment"),
        "live_agreement": booking_cancelled & has_agreement & ~agreement_cancelled,
        "cancelled_agreement": agreement_cancelled & ~booking_cancelled,
        "no_agreement": needs_agreement & ~has_agreement,
        "unit_available": holds_unit & F.col("unit_available"),
        "underpaid": (status == Booking.COMPLETED)
        & (F.col("received") < F.col("booking_price")),
    }
    return df.select(
        "booking_id", explode_failures(checks).alias("rule"), "booking_status"
    )


def type_sheet_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each numeric and date cell as parsed during ingestion, flagging parse failures."""
    map_args = [
        arg for name in (*NUMERIC_COLUMNS, *DATE_COLUMNS) for arg in (F.lit(name), name)
    ]
    cells = (
        open_tables(spark, source)["submissions"]
        .select("seq", F.explode(F.create_map(*map_args)).alias("column_name", "cell"))
        .filter(F.col("cell").isNotNull())
    )
    is_date = F.col("column_name").isin(*DATE_COLUMNS)
    number_value = F.col("number_value")
    date_value = F.col("date_value")
    parse_status = (
        F.when(is_date & date_value.isNull(), "unreadable")
        .when(~is_date & number_value.isNull(), "too_large")
        .when(
            (number_value == 0) & (extract_leading_number("cell") == ""), "unreadable"
        )
        .otherwise("ok")
    )
    return cells.withColumns(
        {
            "number_value": F.when(~is_date, read_number("cell")),
            "date_value": F.when(is_date, read_date("cell")),
        }
    ).select(
        "seq", "column_name", number_value, date_value, parse_status.alias("verdict")
    )
