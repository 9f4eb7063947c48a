"""Logistic regression model of booking cancellation risk."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import Booking
from plinth.functions.text import normalize_label, is_blank
from plinth.models.training import (
    Bounds,
    clamp,
    fit_and_score,
    is_held_out,
    ledger_years,
)
from plinth.sources.snapshots import Tables, Transaction
from plinth.warehouse import Warehouse

NAME = "cancellation_risk"
QUALITY_TABLE = f"{NAME}_quality"

# Mild L2 regularisation avoids overfitting to a rare profession with a single cancellation.
_REG_PARAM = 0.02


def _build_features(bounds: Bounds) -> dict[str, Column]:
    """Return feature expressions for a booking and its project, unit and buyer.

    Booking and unit status are excluded to avoid target leakage.
    """
    return {
        "project_state": F.col("project_status"),
        "unit_kind": normalize_label("unit_type"),
        "occupation": normalize_label("profession"),
        "no_email": is_blank("email").cast("double"),
        "no_phone": is_blank("phone").cast("double"),
        "negotiated_plan": is_blank("schedule_template").cast("double"),
        "undated": F.col("booking_date").isNull().cast("double"),
        "ledger_years": ledger_years("booking_date", bounds),
        "premium": clamp(
            F.try_divide("booking_price", "total_price") - 1, *bounds.premium
        ),
    }


def _build_examples(tables: Tables, features: dict[str, Column]) -> DataFrame:
    projects = tables["projects"].select(
        "project_id", F.col("status").alias("project_status")
    )
    units = tables["units"].select("unit_id", "unit_type", "total_price")
    buyers = tables["buyers"].select("client_id", "profession", "email", "phone")
    return (
        tables["bookings"]
        .filter(F.col("booking_status").isNotNull())
        .join(projects, "project_id", "left")
        .join(units, "unit_id", "left")
        .join(buyers, "client_id", "left")
        .select(
            "booking_id",
            is_held_out().alias("held_out"),
            (F.col("booking_status") == Booking.CANCELLED)
            .cast("double")
            .alias("label"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row of ranking (ROC AUC) and calibration metrics for the holdout set."""
    holdout_df = scores.filter("held_out").withColumn(
        "label", F.col("cancelled").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout_df)
    return holdout_df.agg(
        F.count("*").alias("bookings"),
        F.when(F.count_distinct("label") == 2, auc).alias("area_under_roc"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("cancelled_share"),
    )


def score_cancellations(tx: Transaction, bounds: Bounds = Bounds()) -> None:
    """Step: fit and save the model, then write each booking's risk and the holdout metrics."""
    features = _build_features(bounds)
    examples = tx.stage(_build_examples(tx, features))
    # One featureless example per class keeps the fit defined on small or single-class datasets.
    prior_df = tx.spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    train_df = examples.filter(~F.col("held_out")).unionByName(
        prior_df, allowMissingColumns=True
    )
    regression = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-5)

    scored_df = fit_and_score(tx, NAME, regression, features, train_df, examples)
    # Round off floating-point noise caused by the order of distributed sums during fitting.
    risk = F.round(vector_to_array("probability")[1], 6)
    scores = scored_df.select(
        "booking_id",
        "held_out",
        (F.col("label") == 1).alias("cancelled"),
        risk.alias("risk"),
    )
    tx.replace(QUALITY_TABLE, evaluate_holdout(tx.replace_now(NAME, scores)))


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Train the cancellation model on past bookings and score every booking."""
    return Warehouse(spark, data_dir, warehouse_dir).run(score_cancellations, bounds)[
        NAME
    ]
