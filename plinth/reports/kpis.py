"""Portfolio-level and per-agent KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Agreement, Booking, Unit
from plinth.functions.columns import is_distinct_from
from plinth.functions.money import (
    RATE,
    TOTAL,
    subtract_amount,
    coalesce_zero,
    percent,
    percent_of_positive,
    total,
)
from plinth.functions.text import normalize_label
from plinth.ledger.totals import with_received
from plinth.sources.snapshots import Source, Tables, open_tables


def _portfolio_totals(tables: Tables, price: Column) -> DataFrame:
    demand = F.sum(price).cast(TOTAL)
    received = total("received")
    return with_received(tables["bookings"], tables["payments"]).agg(
        demand.alias("total_demand"),
        received.alias("total_received"),
        subtract_amount(demand, received).alias("total_balance"),
        coalesce_zero(percent_of_positive(received, demand)).alias("received_percent"),
    )


def portfolio_kpis_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute portfolio demand, receipts, balance and percent paid, counting each booking once."""
    return _portfolio_totals(open_tables(spark, source), F.col("booking_price"))


def portfolio_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute portfolio totals with each price counted once per receipt, as legacy dashboards do.

    This overstates demand. Use it to reconcile with those dashboards; otherwise use
    ``portfolio_kpis_exact``.
    """
    fan_out = F.greatest("receipt_count", F.lit(1))
    return _portfolio_totals(
        open_tables(spark, source), F.col("booking_price") * fan_out
    )


def agreement_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the agreements in each status."""
    agreements = open_tables(spark, source)["agreements"]
    return agreements.groupBy("agreement_status").agg(F.count("*").alias("total_count"))


def dashboard_kpi_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue, units sold, and booking conversion and agreement completion rates."""
    tables = open_tables(spark, source)
    facts = (
        tables["payments"]
        .select("amount")
        .unionByName(tables["units"].select("unit_id", "status"), True)
        .unionByName(
            tables["agreements"].select("agreement_id", "agreement_status"), True
        )
    )
    unit_count = F.count("unit_id")
    agreement_count = F.count("agreement_id")
    booked_count = F.count_if(F.col("status") != Unit.AVAILABLE)
    signed_count = F.count_if(F.col("agreement_status").isin(*Agreement.SIGNED))
    return facts.agg(
        total("amount").alias("total_revenue"),
        unit_count.alias("total_units"),
        F.count_if(F.col("status") == Unit.SOLD).alias("sold_units"),
        booked_count.alias("booked_units"),
        percent(booked_count, unit_count).cast(RATE).alias("booking_conversion_rate"),
        agreement_count.alias("total_agreements"),
        signed_count.alias("completed_agreements"),
        percent(signed_count, agreement_count)
        .cast(RATE)
        .alias("agreement_completion_rate"),
    )


def agent_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agent's collections and funnel: total, paying, signed and cancelled bookings."""
    tables = open_tables(spark, source)
    not_cancelled = is_distinct_from("booking_status", Booking.CANCELLED)
    return (
        with_received(tables["bookings"], tables["payments"])
        .join(
            tables["agreements"].select("booking_id", "agreement_status"),
            "booking_id",
            "left",
        )
        .groupBy(normalize_label("booked_by").alias("agent"))
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(F.col("received") > 0).alias("paying_count"),
            F.count_if(F.col("agreement_status").isin(*Agreement.SIGNED)).alias(
                "signed_count"
            ),
            F.count_if(~not_cancelled).alias("cancelled_count"),
            total("booking_price", not_cancelled).alias("booked_value"),
            total("received", not_cancelled).alias("collected"),
        )
        .withColumn(
            "collected_percent", percent_of_positive("collected", "booked_value")
        )
    )
