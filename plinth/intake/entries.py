"""Validation rules for the entry sheets.

Each ``vet_*`` function takes one sheet's entries as string columns and returns one *outcome* per
entry: ``seq``, the first validation ``error`` or null, and either the typed row for the target
table or, if rejected, the raw ``cells``. An invalid entry does not block the rest of the batch.

Each function lists its checks in evaluation order, along with their user-facing error messages.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.domain import Booking
from plinth.functions.cells import (
    read_date,
    read_number,
    read_whole_number,
    strict_date,
    strict_id,
    strict_money,
)
from plinth.functions.columns import first_failure
from plinth.functions.money import RATE
from plinth.functions.text import blank_to_null, is_blank, format_message, trim_chars
from plinth.ledger.schedules import with_plan
from plinth.operators.joins import flag_present, lookup, filter_by_batch_keys
from plinth.operators.rules import (
    amount_discrepancy,
    any_null,
    any_of,
    violation_conditions,
    exceeds_max_length,
)
from plinth.operators.uniqueness import reject_duplicates
from plinth.sources.schemas import (
    BOOKING_SHEET,
    BOOKINGS,
    BUYERS,
    CLIENT_SHEET,
    PAYLOAD_SHEET,
    PAYMENT_SHEET,
    PAYMENTS,
    TEMPLATE_SHEET,
    TEMPLATES,
    Sheet,
)
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import Tables

TOO_LARGE = "Value too large"

AMOUNTS = ("amount", "basic_amount", "gst_amount")
PAYLOAD_FIELDS = (
    "project_id",
    "booking_id",
    "receipt_no",
    "payment_date",
    *AMOUNTS,
    "payment_mode",
    "payment_type",
    "bank_name",
    "remarks",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON string (contents in group 1) or a numeric value (group 2).
_JSON_SCALAR = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(?<=[:,\[\s])(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_RAW_PREFIX = "_raw_"


def vet_clients(entries: DataFrame, tables: Tables) -> DataFrame:
    """Validate client entries, requiring a name and a unique client code."""
    length_limited_cols = [
        cell for cell in CLIENT_SHEET.cells if BUYERS[cell].max_length
    ]
    error = first_failure(
        (is_blank("client_code"), "Client code is required"),
        (is_blank("client_name"), "Client name is required"),
        (exceeds_max_length(BUYERS, *length_limited_cols), TOO_LARGE),
    )
    df = _with_typed_values(entries, {"dob": read_date("dob")}).withColumn(
        "error", error
    )
    df = reject_duplicates(
        df, tables["buyers"], ["client_code"], "seq", "Duplicate client code"
    )
    return _outcomes(df, CLIENT_SHEET)


def vet_bookings(entries: DataFrame, tables: Tables) -> DataFrame:
    """Validate booking entries.

    Each requires a unique code, a price, an existing project, unit and client, and a valid plan.
    Unit availability is not checked here; ``double_booked_units`` reports those conflicts.
    """
    df = _with_typed_values(
        entries,
        {
            "project_name": blank_to_null("project_name"),
            "unit_number": blank_to_null("unit_number"),
            "booking_date": read_date("booking_date"),
            "booking_price": read_number("booking_price"),
            "agreement_threshold_amount": read_number("agreement_threshold_amount"),
            "schedule_template": blank_to_null("schedule_template"),
        },
    )
    buyers = filter_by_batch_keys(tables["buyers"], entries, "client_code")
    units = filter_by_batch_keys(tables["units"], entries, "unit_number")
    df = _resolve_ids(df, tables["projects"], ["project_name"], "project_id")
    df = _resolve_ids(df, units, ["project_id", "unit_number"], "unit_id")
    df = _resolve_ids(df, buyers, ["client_code"], "client_id")

    unit_not_found_message = format_message(
        "Unit %s not found for project %s", "unit_number", "project_name"
    )
    has_overflow = any_null("booking_price", "agreement_threshold_amount")
    error = first_failure(
        (is_blank("booking_code"), "Booking code is required"),
        (is_blank("client_code"), "Client code is required"),
        (F.col("booking_price") == 0, "Booking price is required"),
        (
            any_null("project_id"),
            format_message("Project %s not found", "project_name"),
        ),
        (any_null("unit_id"), unit_not_found_message),
        (any_null("client_id"), format_message("Client %s not found", "client_code")),
        (has_overflow | exceeds_max_length(BOOKINGS, "booking_code"), TOO_LARGE),
    )
    df = reject_duplicates(
        _materialize_with_error(with_plan(df, tables["schedule_templates"]), error),
        tables["bookings"],
        ["booking_code"],
        "seq",
        "Duplicate booking code",
        later_error=F.col("template_error"),
    )
    overrides = {
        "booking_status": F.lit(Booking.HOLDING),
        "remarks": F.coalesce("remarks", F.lit("")),
    }
    return _outcomes(df, BOOKING_SHEET, overrides)


def vet_payments(entries: DataFrame, tables: Tables) -> DataFrame:
    """Validate payment entries.

    Each requires a unique receipt number, a date, an existing booking and amounts that reconcile.
    The instalment number on the sheet is ignored, so every receipt starts out unallocated.
    """
    label_cols = ("payment_mode", "payment_type", "bank_name")
    df = _with_typed_values(
        entries,
        {"payment_date": read_date("payment_date")}
        | {name: read_number(name) for name in AMOUNTS}
        | {name: blank_to_null(trim_chars(name)) for name in label_cols},
    )
    bookings = filter_by_batch_keys(tables["bookings"], entries, "booking_code")
    df = _resolve_ids(df, bookings, ["booking_code"], "booking_id", "project_id")
    error = first_failure(
        (is_blank("booking_code"), "Booking code is required"),
        (is_blank("receipt_no"), "Receipt number is required"),
        (any_null("payment_date"), "Payment date is required"),
        (F.col("amount") == 0, "Amount is required"),
        (
            any_null("booking_id"),
            format_message("Booking not found for code %s", "booking_code"),
        ),
        (any_null(*AMOUNTS) | is_receipt_text_too_long(), TOO_LARGE),
        (amount_discrepancy() != 0, "Amount mismatch"),
        (is_unknown_payment_type(), "Invalid payment type"),
    )
    df = _materialize_with_error(df, error)
    df = reject_duplicates(
        df, tables["payments"], ["receipt_no"], "seq", "Duplicate receipt"
    )
    remarks = F.coalesce(trim_chars("remarks"), F.lit(""))
    overrides = {"remarks": remarks, "booking_code": F.col("booking_code")}
    return _outcomes(df, PAYMENT_SHEET, overrides)


def vet_payloads(entries: DataFrame, tables: Tables) -> DataFrame:
    """Validate machine-generated JSON receipts, which reference IDs and are not normalized."""
    parsers = {
        "project_id": strict_id,
        "booking_id": strict_id,
        "payment_date": strict_date,
    }
    parsers |= dict.fromkeys(AMOUNTS, strict_money)
    # Materialize because parsing costs far more than the checks, which read the fields three times.
    parsed = materialize(_with_payload_fields(entries), "payloads")
    df = _with_typed_values(
        parsed, {name: parse(name) for name, parse in parsers.items()}
    )

    has_parse_error = any_of(
        F.col(name).isNull() & F.col(_RAW_PREFIX + name).isNotNull() for name in parsers
    )
    error = first_failure(
        (F.col("malformed"), "bad_json"),
        (has_parse_error | is_receipt_text_too_long(), "bad_value"),
        (any_null("receipt_no", *parsers), "missing_field"),
        (amount_discrepancy() != 0, "amount_mismatch"),
        (is_unknown_payment_type(), "bad_type"),
    )
    df = df.withColumn("error", error)
    df = flag_present(df, tables["projects"], "project_id", "_project")
    df = flag_present(df, tables["bookings"], "booking_id", "_booking")
    foreign_key_error = first_failure(
        (~F.col("_project"), "unknown_project"), (~F.col("_booking"), "unknown_booking")
    )
    df = reject_duplicates(
        df,
        tables["payments"],
        ["receipt_no"],
        "seq",
        "duplicate_receipt",
        later_error=foreign_key_error,
    )
    return _outcomes(df, PAYLOAD_SHEET)


def vet_template_steps(entries: DataFrame, tables: Tables) -> DataFrame:
    """Validate plan steps against the table schema and reject duplicates.

    Complete plans are validated when they are used.
    """
    df = _with_typed_values(
        entries,
        {
            "template_name": trim_chars("template_name"),
            "instalment_no": read_whole_number("instalment_no"),
            "milestone_name": trim_chars("milestone_name"),
            "percentage": read_number("percentage", RATE),
        },
    )
    name_cols = ("template_name", "milestone_name")
    error = first_failure(
        (
            any_null("instalment_no", "percentage")
            | exceeds_max_length(TEMPLATES, *name_cols),
            "bad_value",
        ),
        (any_null(*name_cols), "missing_name"),
    )
    df = reject_duplicates(
        df.withColumn("error", error),
        tables["schedule_templates"],
        TEMPLATES.natural_key,
        "seq",
        "duplicate_step",
    )
    return _outcomes(df, TEMPLATE_SHEET)


def is_unknown_payment_type() -> Column:
    """Check whether ``payment_type`` is set to a value the payments schema does not allow."""
    return violation_conditions(PAYMENTS["payment_type"])["domain"]


def is_receipt_text_too_long() -> Column:
    """Check whether the receipt number, payment mode or bank name exceeds its maximum length."""
    return exceeds_max_length(PAYMENTS, "receipt_no", "payment_mode", "bank_name")


def _with_payload_fields(entries: DataFrame) -> DataFrame:
    """Add payload fields as strings, flagging anything but a single JSON object as ``malformed``.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with a sentinel element holding its hash, which the payload cannot forge.
    Numbers are quoted first, because the parser would round them to doubles.
    """
    digest = F.md5("payload")
    quoted = F.regexp_replace("payload", _JSON_SCALAR, '"$1$2"')
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"remarks":"'), digest, F.lit('"}]'))
    fields = ", ".join(f"{name} string" for name in PAYLOAD_FIELDS)
    body = F.when(F.get("values", 1)["remarks"] == digest, F.get("values", 0))
    return (
        entries.withColumn(
            "values", F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON)
        )
        .withColumn("body", body)
        .select(*entries.columns, F.col("body").isNull().alias("malformed"), "body.*")
    )


def _with_typed_values(entries: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace cells with their typed ``values``, keeping the raw text for the quarantine table."""
    return entries.withColumns(
        {_RAW_PREFIX + name: F.col(name) for name in values} | dict(values)
    )


def _materialize_with_error(df: DataFrame, error: Column) -> DataFrame:
    """Materialize ``df`` with its ``error``, since duplicate detection reads it three times."""
    return materialize(df.withColumn("error", error), "checked")


def _resolve_ids(
    df: DataFrame, lookup_table: DataFrame, join_keys: list[str], *id_cols: str
) -> DataFrame:
    """Look up ``id_cols`` by natural key, using the row with the lowest ID if several match.

    A lookup row with an ``entered_seq`` is visible only to entries with a higher ``seq``.
    """
    has_entered_seq = "entered_seq" in lookup_table.columns
    lookup_cols = [*id_cols, "entered_seq"] if has_entered_seq else id_cols
    deduplicated = lookup_table.groupBy(*join_keys).agg(
        *(F.min_by(name, id_cols[0]).alias(name) for name in lookup_cols)
    )
    df = lookup(df, deduplicated, *join_keys)
    if not has_entered_seq:
        return df
    is_visible = F.col("entered_seq").isNull() | (F.col("entered_seq") < F.col("seq"))
    visible_ids = {name: F.when(is_visible, F.col(name)) for name in id_cols}
    return df.withColumns(visible_ids).drop("entered_seq")


def _outcomes(
    df: DataFrame, sheet: Sheet, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build outcomes from validated rows. ``overrides`` adds or replaces accepted rows' columns."""
    input_cols = set(df.columns)
    target_cols = {
        f.name: F.col(f.name) for f in sheet.target.fields if f.name in input_cols
    }
    target_cols.update(overrides or {})
    raw_cols = [
        _RAW_PREFIX + cell if _RAW_PREFIX + cell in input_cols else cell
        for cell in sheet.cells
    ]
    cells = F.map_from_arrays(F.lit(list(sheet.cells)), F.array(*raw_cols))
    is_accepted = F.col("error").isNull()
    return df.select(
        "seq",
        "error",
        *(
            F.when(is_accepted, value).alias(name)
            for name, value in target_cols.items()
        ),
        F.when(~is_accepted, cells).alias("cells"),
    )
