"""Table definitions: column types, constraints, defaults and keys.

This module supplies schemas for reads, defaults for appends, and constraints for ingestion and
audits, so each rule is defined in one place.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from plinth.domain import (
    MAX_INSTALMENTS,
    PAYMENT_TYPES,
    Agreement,
    Booking,
    Instalment,
    Project,
    Unit,
)
from plinth.functions.money import MONEY, RATE, TOTAL

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
MEASURE = DecimalType(10, 2)


class RuntimeDefault(Enum):
    """Defaults that depend on when a job runs."""

    NOW = "now"
    TODAY = "today"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    An ``added`` column is absent from exported tables and is created by the job that needs it. A
    ``retired`` column is dropped during migration.
    """

    name: str
    type: DataType = TEXT
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    default: str | int | RuntimeDefault | None = None
    added: bool = False
    retired: bool = False


@dataclass(frozen=True)
class Table:
    """A table's columns and unique ``natural_key``. If ``has_id``, the first column is the ID."""

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    has_id: bool = True

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> str:
        """The name of the first column."""
        return self.fields[0].name

    @property
    def identity(self) -> tuple[str, ...]:
        """The primary key columns: the ID if there is one, otherwise the natural key."""
        return (self.key,) if self.has_id else self.natural_key

    @property
    def status(self) -> str | None:
        """The name of the status column, if there is one."""
        return next(
            (field.name for field in self.fields if field.name.endswith("status")), None
        )

    @property
    def schema(self) -> StructType:
        """The schema of the exported table, which excludes ``added`` columns."""
        return StructType(
            [StructField(f.name, f.type) for f in self.fields if not f.added]
        )


_CREATED_AT = Field("created_at", INSTANT, default=RuntimeDefault.NOW)

PROJECTS = Table(
    "projects",
    (
        Field("project_id", ID, required=True),
        Field("project_name", required=True, max_length=150),
        Field("total_blocks", INT),
        Field("location", max_length=200),
        Field("status", max_length=30, allowed=Project.ALL, default=Project.ACTIVE),
        Field("start_date", DATE),
        _CREATED_AT,
    ),
)

TEMPLATES = Table(
    "schedule_templates",
    (
        Field("template_name", required=True, max_length=100),
        Field("instalment_no", INT, required=True),
        Field("milestone_name", required=True, max_length=150),
        Field("percentage", RATE, required=True),
    ),
    natural_key=("template_name", "instalment_no"),
    has_id=False,
)

BLOCKS = Table(
    "blocks",
    (
        Field("block_id", ID, required=True),
        Field("project_id", ID, required=True),
        Field("block_code", required=True, max_length=10),
        Field("total_floors", INT),
        _CREATED_AT,
    ),
    natural_key=("project_id", "block_code"),
)

UNITS = Table(
    "units",
    (
        Field("unit_id", ID, required=True),
        Field("project_id", ID, required=True),
        Field("block_code", required=True, max_length=10),
        Field("unit_number", required=True, max_length=20),
        Field("floor_number", INT),
        Field("unit_type", max_length=20),
        Field("carpet_area_in_sqft", MEASURE),
        Field("builtup_area_in_sqft", MEASURE),
        Field("super_builtup_area_in_sqft", MEASURE),
        Field("parking_code", max_length=20),
        Field("parking_type", max_length=30),
        Field("parking_area_in_sqft", MEASURE),
        Field("electricity_load", DecimalType(6, 2)),
        Field("terrace_area_in_sqft", MEASURE),
        Field("balcony_area_in_sqft", MEASURE),
        Field("rate_per_sqft", MEASURE),
        Field("total_price", MONEY),
        Field("status", max_length=20, allowed=Unit.ALL, default=Unit.AVAILABLE),
        _CREATED_AT,
    ),
    natural_key=("project_id", "unit_number"),
)

BUYERS = Table(
    "buyers",
    (
        Field("client_id", ID, required=True),
        Field("client_code", required=True, max_length=30),
        Field("client_name", required=True, max_length=150),
        Field("phone", max_length=20),
        Field("dob", DATE),
        Field("email", max_length=150),
        Field("profession", max_length=100),
        Field("address"),
        Field("id_type", max_length=50),
        Field("id_number", max_length=50),
        _CREATED_AT,
    ),
    natural_key=("client_code",),
)

BOOKINGS = Table(
    "bookings",
    (
        Field("booking_id", ID, required=True),
        Field("booking_code", required=True, max_length=50),
        Field("project_id", ID, required=True),
        Field("unit_id", ID, required=True),
        Field("client_id", ID, required=True),
        Field("booking_date", DATE, default=RuntimeDefault.TODAY),
        Field("booking_price", MONEY, required=True),
        Field("agreement_threshold_percent", RATE, default=20),
        Field("agreement_threshold_amount", MONEY),
        Field(
            "booking_status", max_length=20, allowed=Booking.ALL, default=Booking.BOOKED
        ),
        Field("booked_by"),
        Field("remarks"),
        Field("schedule_template", max_length=100),
        _CREATED_AT,
        Field("advance_amount", MONEY, minimum=0, default=0, added=True),
        Field("total_paid", TOTAL, default=0, added=True),
        Field("posted_amount", TOTAL, added=True),
    ),
    natural_key=("booking_code",),
)

AGREEMENTS = Table(
    "agreements",
    (
        Field("agreement_id", ID, required=True),
        Field("booking_id", ID, required=True),
        Field("client_id", ID, required=True),
        Field("pan_number", max_length=20),
        Field("agreement_date", DATE),
        Field(
            "agreement_status",
            max_length=20,
            allowed=Agreement.ALL,
            default=Agreement.PENDING,
        ),
        Field("unit_number", required=True, max_length=50),
        _CREATED_AT,
    ),
    natural_key=("booking_id",),
)

SCHEDULES = Table(
    "payment_schedules",
    (
        Field("schedule_id", ID, required=True),
        Field("booking_id", ID, required=True),
        Field("instalment_no", INT, required=True, minimum=1, maximum=MAX_INSTALMENTS),
        Field("milestone_name", max_length=100),
        Field("due_date", DATE),
        Field("due_amount", MONEY, required=True),
        Field("gst_amount", MONEY, default=0, retired=True),
        Field(
            "status", max_length=20, allowed=Instalment.ALL, default=Instalment.PENDING
        ),
        Field("last_reminder_sent_at", INSTANT),
        Field("remarks"),
        _CREATED_AT,
    ),
    natural_key=("booking_id", "instalment_no"),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", ID, required=True),
        Field("project_id", ID, required=True),
        Field("booking_id", ID, required=True),
        Field("schedule_id", ID),
        Field("receipt_no", required=True, max_length=50),
        Field("payment_date", DATE, required=True),
        Field("amount", MONEY, required=True),
        Field("basic_amount", MONEY, required=True),
        Field("gst_amount", MONEY, required=True, default=0),
        Field("payment_mode", max_length=50),
        Field("payment_type", max_length=30, allowed=PAYMENT_TYPES),
        Field("bank_name", max_length=100),
        Field("remarks"),
        _CREATED_AT,
    ),
    natural_key=("receipt_no",),
)

# Jobs write this table; it is never exported.
ALLOCATION_TABLE = Table(
    "payment_allocations",
    (
        Field("payment_id", ID, required=True),
        Field("schedule_id", ID, required=True),
        Field("booking_id", ID, required=True),
        Field("instalment_no", INT),
        Field("open_before", MONEY),
        Field("status_before", allowed=Instalment.OPEN),
        Field("allocated_amount", MONEY, required=True),
        Field("schedule_status", allowed=(Instalment.PARTIALLY_PAID, Instalment.PAID)),
        _CREATED_AT,
    ),
    natural_key=("payment_id", "schedule_id"),
    has_id=False,
)

STAGED_PAYMENTS = Table(
    "staging_payments",
    (
        Field("line_no", ID, required=True),
        Field("project_name"),
        Field("booking_code", required=True),
        Field("instalment_no", INT),
        Field("receipt_no"),
        Field("payment_date", DATE),
        Field("amount", MONEY),
        Field("basic_amount", MONEY),
        Field("gst_amount", MONEY),
        Field("payment_mode"),
        Field("payment_type"),
        Field("bank_name"),
        _CREATED_AT,
    ),
)

STAGED_SCHEDULES = Table(
    "staging_payment_schedules",
    (
        Field("line_no", ID, required=True),
        Field("booking_code", required=True),
        Field("instalment_no", INT),
        Field("milestone_name"),
        Field("due_date", DATE),
        Field("due_amount", MONEY),
        Field("gst_amount", MONEY),
        Field("status"),
        Field("last_reminder_sent_at", INSTANT),
        Field("remarks"),
        _CREATED_AT,
    ),
)

JOURNAL = Table(
    "ledger_events",
    (
        Field("seq", ID, required=True),
        Field("booking_id", ID, required=True),
        Field("kind", required=True),
        Field("event_at", INSTANT),
        Field("unit_id", ID),
        Field("client_id", ID),
        Field("booking_price", MONEY),
        Field("threshold_amount", MONEY),
        Field("schedule_template"),
        Field("amount", MONEY),
        Field("instalment_no", INT),
        Field("on_date", DATE),
        Field("status"),
    ),
)

DELIVERIES = Table(
    "ledger_deliveries",
    (
        Field("delivery_no", ID, required=True),
        Field("batch_no", INT, required=True),
        Field("seq", ID, required=True),
    ),
)

# Maps agreement columns to their prefixed names in the denormalized booking export.
AGREEMENT_COLUMNS = {
    name: f"agreement_{name.removeprefix('agreement_')}"
    for name in AGREEMENTS.schema.names
    if name != "booking_id"
}

NEWER_BOOKINGS = Table(
    "newer_bookings",
    BOOKINGS.fields
    + tuple(
        Field(alias, AGREEMENTS[name].type) for name, alias in AGREEMENT_COLUMNS.items()
    ),
)

NEWER_PAYMENTS = Table("newer_payments", PAYMENTS.fields)


@dataclass(frozen=True)
class Sheet:
    """A data entry sheet: its entity type, target table and string column headers."""

    name: str
    entity: str
    target: Table
    cells: tuple[str, ...]
    has_tick_box: bool = True


# The value of a checked ``submit`` checkbox.
CHECKBOX_CHECKED = "TRUE"

CLIENT_SHEET = Sheet(
    "Clients_Responses",
    "client",
    BUYERS,
    (
        "client_code",
        "client_name",
        "phone",
        "dob",
        "email",
        "profession",
        "address",
        "id_type",
        "id_number",
    ),
)

BOOKING_SHEET = Sheet(
    "Bookings_Responses",
    "booking",
    BOOKINGS,
    (
        "booking_code",
        "project_name",
        "unit_number",
        "client_code",
        "booking_date",
        "booking_price",
        "agreement_threshold_amount",
        "schedule_template",
        "booked_by",
        "remarks",
    ),
)

PAYMENT_SHEET = Sheet(
    "Payments_Responses",
    "payment",
    PAYMENTS,
    (
        "booking_code",
        "instalment_no",
        "receipt_no",
        "payment_date",
        "amount",
        "basic_amount",
        "gst_amount",
        "payment_mode",
        "payment_type",
        "bank_name",
        "remarks",
    ),
)

TEMPLATE_SHEET = Sheet(
    "Schedule_Templates_Import",
    "template_step",
    TEMPLATES,
    ("template_name", "instalment_no", "milestone_name", "percentage"),
    has_tick_box=False,
)

PAYLOAD_SHEET = Sheet(
    "Payments_Json", "payload", PAYMENTS, ("payload",), has_tick_box=False
)

FORM_SHEETS = (CLIENT_SHEET, BOOKING_SHEET, PAYMENT_SHEET)
SHEETS = (*FORM_SHEETS, TEMPLATE_SHEET, PAYLOAD_SHEET)
ALL_SHEET_COLUMNS = tuple(
    dict.fromkeys(column for sheet in SHEETS for column in sheet.cells)
)

SUBMISSIONS = Table(
    "submissions",
    (
        Field("seq", ID, required=True),
        Field("sheet_name"),
        Field("submit"),
        Field("entered_at", INSTANT),
        *(Field(column) for column in ALL_SHEET_COLUMNS),
    ),
)

STORED_TABLES = (
    PROJECTS,
    BLOCKS,
    TEMPLATES,
    UNITS,
    BUYERS,
    BOOKINGS,
    AGREEMENTS,
    SCHEDULES,
    PAYMENTS,
)
RAW_INPUTS = (
    STAGED_PAYMENTS,
    STAGED_SCHEDULES,
    SUBMISSIONS,
    JOURNAL,
    DELIVERIES,
    NEWER_BOOKINGS,
    NEWER_PAYMENTS,
)
TABLES = {table.name: table for table in (*STORED_TABLES, *RAW_INPUTS)}

# The unique key column of each table, used to check new entries for duplicates.
UNIQUE_KEY_COLUMNS = {
    sheet.target.name: sheet.target.natural_key[0] for sheet in FORM_SHEETS
}

_LOOKUP_COLUMNS = {
    BUYERS.name: "client_code",
    AGREEMENTS.name: "booking_id",
    SCHEDULES.name: "booking_id",
    PAYMENTS.name: "receipt_no",
    ALLOCATION_TABLE.name: "booking_id",
}


def sort_key(name: str, df: DataFrame) -> str:
    """Return the lookup column of the table ``name``, by which its files are sorted."""
    return _LOOKUP_COLUMNS.get(name, df.columns[0])
