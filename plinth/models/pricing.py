"""Predict a unit's selling price as a multiple of its list price.

List prices are set once, while selling prices drift with the market. A ridge regression on their
log ratio learns that drift, along with any project or unit type premium.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import ColumnOrName
from plinth.functions.text import normalize_label
from plinth.models.training import (
    Bounds,
    clamp,
    fit_and_score,
    is_held_out,
    ledger_years,
)
from plinth.sources.snapshots import Tables, Transaction
from plinth.warehouse import Warehouse

NAME = "booking_prices"
QUALITY_TABLE = f"{NAME}_quality"

_REG_PARAM = 0.001


def _clamp_log_ratio(log_ratio: ColumnOrName, bounds: Bounds) -> Column:
    return clamp(log_ratio, *map(math.log, bounds.price_ratio))


def _build_features(bounds: Bounds) -> dict[str, Column]:
    return {
        "ledger_years": ledger_years("booking_date", bounds),
        "project": F.col("project_id").cast("string"),
        "locality": normalize_label("location"),
        "unit_kind": normalize_label("unit_type"),
        "parking": normalize_label("parking_type"),
        "height": clamp("floor_number", *bounds.floor_number) / 10,
    }


def _build_examples(
    tables: Tables, features: dict[str, Column], bounds: Bounds
) -> DataFrame:
    sales = tables["bookings"].filter("booking_price > 0 AND booking_date IS NOT NULL")
    log_ratio = F.log("booking_price") - F.log("total_price")
    return (
        sales.select("booking_id", "unit_id", "booking_date", "booking_price")
        .join(tables["units"].filter("total_price > 0"), "unit_id")
        .join(tables["projects"].select("project_id", "location"), "project_id", "left")
        .select(
            "booking_id",
            is_held_out().alias("held_out"),
            "booking_price",
            F.col("total_price").alias("list_price"),
            _clamp_log_ratio(log_ratio, bounds).alias("label"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: the median relative error of predicted and list prices."""

    def median_relative_error(estimate_col: str) -> Column:
        ratio = F.col(estimate_col) / F.col("booking_price").cast("double")
        return F.percentile_approx(F.abs(ratio - 1), 0.5)

    return predictions.filter("held_out").agg(
        F.count("*").alias("bookings"),
        median_relative_error("predicted_price").alias("model_error"),
        median_relative_error("list_price").alias("list_price_error"),
    )


def predict_prices(tx: Transaction, bounds: Bounds = Bounds()) -> None:
    """Step: fit and save the model, then write each sale's prediction and the holdout metrics."""
    features = _build_features(bounds)
    examples = tx.stage(_build_examples(tx, features, bounds))
    # A featureless sale at list price with negligible weight keeps the fit defined on empty input.
    prior_df = tx.spark.range(1, numPartitions=1).select(
        F.lit(0.0).alias("label"), F.lit(1e-6).alias("weight")
    )
    train_df = examples.filter(~F.col("held_out")).withColumn("weight", F.lit(1.0))
    train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    regression = LinearRegression(weightCol="weight", regParam=_REG_PARAM, tol=1e-4)

    scored_df = fit_and_score(tx, NAME, regression, features, train_df, examples)
    # Round off floating-point noise caused by the order of distributed sums during fitting.
    ratio = F.round(F.exp(_clamp_log_ratio("prediction", bounds)), 5)
    predictions = scored_df.select(
        "booking_id",
        "held_out",
        "booking_price",
        "list_price",
        (F.col("list_price") * ratio).alias("predicted_price"),
    )
    tx.replace(QUALITY_TABLE, evaluate_holdout(tx.replace_now(NAME, predictions)))


def booking_price_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Train the selling price model and return predictions, to help detect mispriced bookings."""
    return Warehouse(spark, data_dir, warehouse_dir).run(predict_prices, bounds)[NAME]
