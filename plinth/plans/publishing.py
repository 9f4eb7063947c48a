"""Pipelines that publish the dashboard datasets."""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF
from plinth.functions.money import coalesce_zero, total
from plinth.intake.sheets import filter_accepted, outcome_table, take_forms
from plinth.ledger.totals import CURRENT_TOTAL, with_cached_total, with_received
from plinth.operators.joins import flag_present, union_all
from plinth.reports import financials, inventory, kpis, trends
from plinth.sources.schemas import BOOKING_SHEET, PAYMENT_SHEET
from plinth.sources.snapshots import Source, Tables, Transaction, open_tables
from plinth.warehouse import Warehouse

ENTRY_FINANCIALS = "entry_financials"

# Maps each published dataset to the column summed for its control total.
DATASETS = {
    financials.unit_financials: "total_received",
    financials.current_due_schedule: "due_amount",
    financials.unit_dashboard: "due_amount",
    financials.unit_financial_summary: "total_received",
    financials.dashboard_master: "balance_amount_raw",
    financials.agreement_dashboard: "total_paid",
    kpis.agreement_summary: "total_count",
    inventory.unit_live_status: "booking_price",
    trends.revenue_summary: "total_revenue",
    financials.outstanding_balances: "balance",
    inventory.inventory_status: "unit_count",
}


def refresh_datasets(tx: Transaction, tables: Tables) -> None:
    """Step: recompute every dataset from ``tables`` and overwrite it."""
    # Five datasets need the paid totals, so compute them once.
    bookings = tx.stage(with_cached_total(tables["bookings"].drop("remarks"), tables))
    inputs = ChainMap(
        {"bookings": bookings.withColumnRenamed("total_paid", CURRENT_TOTAL)}, tables
    )
    for dataset in DATASETS:
        tx.replace(dataset.__name__, dataset(tx.spark, inputs))


def register_views(published: Tables) -> None:
    """Register each published dataset as a temporary view of the same name."""
    for dataset in DATASETS:
        published[dataset.__name__].createOrReplaceTempView(dataset.__name__)


def register_live_views(spark: SparkSession, source: Source) -> None:
    """Register all tables and datasets as temporary views; datasets are recomputed on each read."""
    tables = open_tables(spark, source)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_views({dataset.__name__: dataset(spark, tables) for dataset in DATASETS})


def control_totals(published: Tables) -> DataFrame:
    """Return the row count and control total of each dataset, as written."""
    return union_all(
        published[dataset.__name__].agg(
            F.lit(dataset.__name__).alias("dataset"),
            F.count("*").alias("row_count"),
            total(control_col).alias("control_total"),
        )
        for dataset, control_col in DATASETS.items()
    )


def entry_financials(tables: Tables) -> DataFrame:
    """Return the live financial summary, identifying bookings and amounts from the entry sheets."""
    entered_payments = (
        filter_accepted(tables[outcome_table(PAYMENT_SHEET)])
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("entered"))
    )
    bookings = flag_present(
        with_received(tables["bookings"], tables["payments"]),
        filter_accepted(tables[outcome_table(BOOKING_SHEET)]),
        "booking_id",
        "is_new",
    ).join(entered_payments, "booking_id", "left")
    demand, received, *balance_cols = financials.demand_columns(
        "booking_price", "received"
    )
    return financials.with_project_and_unit(bookings, tables).select(
        "booking_code",
        "is_new",
        "project_name",
        "unit_number",
        demand,
        received,
        coalesce_zero("entered").alias("newly_received"),
        *balance_cols,
    )


def take_forms_and_report(tx: Transaction, submissions: DataFrame) -> None:
    """Step: ingest the entry sheets, then report on existing and new rows together."""
    take_forms(tx, submissions)
    tx.replace(ENTRY_FINANCIALS, entry_financials(tx))


def publish_dashboard_datasets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh all dashboard datasets from one snapshot, and return their control totals.

    ``data_dir`` is reread on every run, and may be the warehouse itself. The datasets are
    replaced atomically: until the commit, readers see the last complete set.
    """
    tables = open_tables(spark, data_dir)
    published = Warehouse(spark, data_dir, warehouse_dir).run(refresh_datasets, tables)
    register_views(published)
    return control_totals(published)


def sheets_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest the entry sheets, then build and return the financial dataset."""
    submissions = open_tables(spark, data_dir)["submissions"]
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.run(take_forms_and_report, submissions, as_of=as_of)[
        ENTRY_FINANCIALS
    ]
