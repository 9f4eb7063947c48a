"""Instalment plans: template validation, schedule generation and the overdue sweep."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, Booking, Instalment, Unit
from plinth.functions.columns import first_failure, is_true
from plinth.functions.money import MONEY, TOTAL, coalesce_zero
from plinth.functions.text import is_blank, format_message
from plinth.operators.joins import flag_present, lookup
from plinth.operators.rules import violates_any_rule
from plinth.sources.parquet import BY_DUE_MONTH
from plinth.sources.schemas import SCHEDULES
from plinth.sources.sequences import with_new_ids
from plinth.sources.snapshots import Source, Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

# Template validation errors, in the order they are checked.
NO_TEMPLATE = "No schedule template"
TEMPLATE_MISSING = "Schedule template %s does not exist"
TEMPLATE_INCOMPLETE = "Total percentage for template %s is not 100"
TEMPLATE_STEP_INVALID = "Invalid step in template %s"
INSTALMENT_TOO_LARGE = "Instalment too large for template %s"


def with_plan(bookings: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``template_error`` and ``plan`` to rows with a price and a ``schedule_template``.

    ``plan`` is an array of the booking's instalments, or null if it has no valid template.
    Each instalment is a percentage of the price, rounded to paise. The last takes the remainder
    instead, so the plan sums exactly to the price. A blank template name is not an error.
    """
    is_invalid = violates_any_rule(SCHEDULES, "instalment_no", "milestone_name")
    fraction = (F.col("percentage") / 100).cast("decimal(5,4)").alias("fraction")
    # Collect only valid steps, which limits each array to one element per instalment number.
    valid_step = F.when(
        ~is_invalid, F.struct("instalment_no", "milestone_name", fraction)
    )
    template_summary = (
        templates.filter(~is_blank("template_name"))
        .groupBy(F.col("template_name").alias("schedule_template"))
        .agg(
            F.sum("percentage").alias("_total"),
            F.bool_or(is_invalid).alias("_invalid"),
            F.bool_or(F.col("percentage") < 0).alias("_rebate"),
            F.sort_array(F.collect_list(valid_step)).alias("_steps"),
        )
    )
    steps = _split_price(F.col("booking_price"), F.col("_steps"))
    # A step can exceed the price, and so overflow MONEY, only if another step is negative.
    overflows = F.col("_rebate") & F.exists(
        steps, lambda step: step["due_amount"].isNull()
    )
    error = first_failure(
        (is_blank("schedule_template"), F.lit(None)),
        (
            F.col("_total").isNull(),
            format_message(TEMPLATE_MISSING, "schedule_template"),
        ),
        (
            F.col("_total") != 100,
            format_message(TEMPLATE_INCOMPLETE, "schedule_template"),
        ),
        (F.col("_invalid"), format_message(TEMPLATE_STEP_INVALID, "schedule_template")),
        (overflows, format_message(INSTALMENT_TOO_LARGE, "schedule_template")),
    )
    plan = F.when((F.col("_total") == 100) & ~F.col("_invalid") & ~overflows, steps)
    return (
        lookup(bookings, template_summary, "schedule_template")
        .withColumns({"template_error": error, "plan": plan})
        .drop("_total", "_invalid", "_rebate", "_steps")
    )


def _split_price(price: Column, steps: Column) -> Column:
    def compute_step_amount(step: Column) -> Column:
        return F.round(price * step["fraction"], 2)

    last_index = F.size(steps) - 1
    remainder = F.aggregate(
        F.slice(steps, 1, last_index),
        price.cast(TOTAL),
        lambda remaining, step: (remaining - compute_step_amount(step)).cast(TOTAL),
    )

    def build_instalment(step: Column, index: Column) -> Column:
        due_amount = F.when(index < last_index, compute_step_amount(step)).otherwise(
            remainder
        )
        return F.struct(
            step["instalment_no"].alias("instalment_no"),
            step["milestone_name"].alias("milestone_name"),
            due_amount.try_cast(MONEY).alias("due_amount"),
        )

    return F.transform(steps, build_instalment)


def explode_planned_instalments(bookings: DataFrame) -> DataFrame:
    """Explode each booking's ``plan`` into one Pending instalment per step, with no due date."""
    # With plain ``inline``, Spark would infer a filter that evaluates each plan two more times.
    steps = bookings.select("booking_id", F.inline_outer("plan"))
    return steps.filter(F.col("instalment_no").isNotNull()).select(
        "booking_id",
        "instalment_no",
        "milestone_name",
        F.lit(None).cast("date").alias("due_date"),
        "due_amount",
        F.lit(Instalment.PENDING).alias("status"),
    )


def append_instalments(tx: Transaction, instalments: DataFrame) -> None:
    """Step: append instalments with new ids, assigned in order of booking and instalment number."""
    tx.append(
        SCHEDULES.name, with_new_ids(tx, SCHEDULES, instalments, *SCHEDULES.natural_key)
    )


def _is_overdue(as_of: date) -> Column:
    return F.col("status").isin(*Instalment.OPEN) & (F.col("due_date") < as_of)


def mark_overdue(schedules: DataFrame, as_of: date) -> DataFrame:
    """Mark open instalments due before ``as_of`` as Overdue, and flag them as ``changed``."""
    status = F.when(_is_overdue(as_of), Instalment.OVERDUE).otherwise(F.col("status"))
    return schedules.withColumns(
        {"status": status, "changed": is_true(_is_overdue(as_of))}
    )


def initialize_bookings(tx: Transaction, bookings: DataFrame) -> None:
    """Step: put the units of newly opened bookings on hold and append their planned instalments."""
    tx.update(
        "units", bookings.select("unit_id", F.lit(Unit.HOLD).alias("status")).distinct()
    )
    append_instalments(tx, explode_planned_instalments(bookings))


def open_loaded_bookings(tx: Transaction) -> None:
    """Step: open each Booked booking that passes template validation; record errors for the rest.

    Instalments loaded with a booking take precedence over its template.
    """
    loaded = tx["bookings"].filter(F.col("booking_status") == Booking.BOOKED)
    scheduled_ids = tx["payment_schedules"].select("booking_id").distinct()
    validated = flag_present(
        with_plan(loaded, tx["schedule_templates"]),
        scheduled_ids,
        "booking_id",
        "has_instalments",
    )
    openings = tx.replace_now(
        "booking_openings",
        validated.select(
            "booking_id",
            "unit_id",
            F.col("template_error").alias("error"),
            F.when(~F.col("has_instalments"), F.col("plan")).alias("plan"),
        ),
    )
    opened = openings.filter(F.col("error").isNull())
    holding_status = F.lit(Booking.HOLDING).alias("booking_status")
    tx.update("bookings", opened.select("booking_id", holding_status))
    initialize_bookings(tx, opened)


def sweep_overdue(tx: Transaction) -> None:
    """Step: mark past-due instalments as Overdue, rewriting only their due-month partitions."""
    today = tx.now.date()
    tx.partition(SCHEDULES.name, BY_DUE_MONTH)
    tx.edit(
        SCHEDULES.name,
        _is_overdue(today),
        lambda df: mark_overdue(df, today).drop("changed"),
    )


def validate_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each booking's template, if set, exists, totals 100% and meets the table rules."""
    tables = open_tables(spark, source)
    templated_bookings = tables["bookings"].filter(~is_blank("schedule_template"))
    return with_plan(templated_bookings, tables["schedule_templates"]).select(
        "booking_id", "schedule_template", F.col("template_error").alias("error")
    )


def _get_unscheduled_bookings(tables: Tables) -> DataFrame:
    return tables["bookings"].join(
        tables["payment_schedules"], "booking_id", "left_anti"
    )


def generate_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Generate instalments from the template of every booking that has none yet.

    Each such booking either gets its instalments here, or is listed by ``unplanned_bookings``.
    """
    tables = open_tables(spark, source)
    templated_bookings = _get_unscheduled_bookings(tables).filter(
        ~is_blank("schedule_template")
    )
    return explode_planned_instalments(
        with_plan(templated_bookings, tables["schedule_templates"])
    )


def unplanned_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """List the bookings that have no instalments and no valid template, with the reason."""
    tables = open_tables(spark, source)
    reason = F.when(is_blank("schedule_template"), NO_TEMPLATE).otherwise(
        F.col("template_error")
    )
    columns = ("booking_id", "booking_status", "booking_price", "schedule_template")
    bookings = with_plan(
        _get_unscheduled_bookings(tables), tables["schedule_templates"]
    )
    return bookings.select(*columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def open_new_bookings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Open bulk-loaded bookings: validate the plan, hold the unit and create the instalments.

    Returns the outcome for each booking that was waiting to be opened.
    """
    snapshot = Warehouse(spark, data_dir, warehouse_dir).run(
        open_loaded_bookings, as_of=as_of
    )
    units = snapshot["units"].select("unit_id", F.col("status").alias("unit_status"))
    status = F.when(F.col("error").isNull(), Booking.HOLDING).otherwise(Booking.BOOKED)
    scheduled_amount = F.aggregate(
        "plan.due_amount",
        F.lit(0).cast(TOTAL),
        lambda acc, amount: (acc + amount).cast(TOTAL),
    )
    return (
        snapshot["booking_openings"]
        .join(units, "unit_id", "left")
        .select(
            "booking_id",
            "unit_id",
            "error",
            status.alias("booking_status"),
            "unit_status",
            F.coalesce(F.array_size("plan"), F.lit(0)).alias("instalments"),
            coalesce_zero(scheduled_amount).alias("scheduled_amount"),
        )
    )


def overdue_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the daily sweep that marks open instalments past their due date as Overdue.

    Returns every instalment with its status, and whether the sweep changed it.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    previous_snapshot = warehouse.snapshot()
    warehouse.run(sweep_overdue, as_of=as_of)
    return mark_overdue(previous_snapshot["payment_schedules"], as_of).select(
        "schedule_id", "booking_id", "instalment_no", "due_date", "status", "changed"
    )
