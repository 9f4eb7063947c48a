"""Approximate aggregates for fast dashboards, computed from fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.money import MONEY
from plinth.sources.snapshots import Source, open_tables

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# With a KLL sketch of this size, the rank error rarely exceeds 1 in 5,000.
QUANTILE_SKETCH_SIZE = 16_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_paying_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct paying buyers per project and year, with subtotals and a grand total."""
    tables = open_tables(spark, source)
    return (
        tables["payments"]
        .filter("amount > 0")
        .groupBy("booking_id", F.year("payment_date").alias("year"))
        .agg(F.count("*").alias("receipts"))
        .join(tables["bookings"], "booking_id")
        .groupBy("project_id", "year")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.hll_sketch_agg("client_id", SKETCH_BITS).alias("buyers"),
        )
        .cube("project_id", "year")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("paying_buyers"),
        )
    )


def approx_receipt_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of receipt amounts, per project and overall."""
    amount_paise = (F.col("amount") * 100).cast("long")

    def estimate_quantile(rank: float) -> Column:
        quantile_paise = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (quantile_paise.cast("decimal(14)") / 100).cast(MONEY)

    # The grand total row merges one sketch per project rather than one per scan task.
    return (
        open_tables(spark, source)["payments"]
        .filter("amount > 0")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("receipts"),
            F.min("amount").alias("least"),
            F.max("amount").alias("most"),
            F.kll_sketch_agg_bigint(amount_paise, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("project_id")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            F.min("least").alias("min_amount"),
            F.max("most").alias("max_amount"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "project_id",
            "receipt_count",
            "min_amount",
            *(estimate_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
            "max_amount",
        )
    )
