"""Backfill the denormalized unit number on agreements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from
from plinth.sources.snapshots import Tables, Transaction
from plinth.warehouse import Warehouse

AGREEMENTS_WITHOUT_UNIT = "agreements_without_unit"


def with_unit_numbers(tables: Tables) -> DataFrame:
    """Return agreements with their booking's unit number, flagged ``changed`` where it differs.

    The stored value is preserved if the booking or unit is missing.
    """
    units = tables["units"].select("unit_id", F.col("unit_number").alias("actual"))
    booking_units = (
        tables["bookings"].join(units, "unit_id").select("booking_id", "actual")
    )
    agreements = tables["agreements"]
    unit_number = F.coalesce("actual", "unit_number")
    return (
        agreements.join(booking_units, "booking_id", "left")
        .withColumns(
            {
                "unit_number": unit_number,
                "changed": is_distinct_from("unit_number", unit_number),
            }
        )
        .select(*agreements.columns, "changed")
    )


def backfill_units(tx: Transaction) -> None:
    """Step: write the backfilled agreements and report those still missing a unit number."""
    backfilled = tx.stage(with_unit_numbers(tx))
    report = backfilled.select("agreement_id", "booking_id", "unit_number", "changed")
    tx.replace("agreements", backfilled.drop("changed"))
    tx.replace("unit_backfill", report)
    tx.replace(
        AGREEMENTS_WITHOUT_UNIT,
        report.filter("unit_number IS NULL").drop("unit_number", "changed"),
    )


def backfill_agreement_units(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill each agreement's unit number from its booking and report which rows changed."""
    return Warehouse(spark, data_dir, warehouse_dir).run(backfill_units)[
        "unit_backfill"
    ]
