"""Shared utilities for the booking models: holdout split, feature encoding and persistence."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.domain import LEDGER_START
from plinth.functions.columns import ColumnOrName, column
from plinth.sources.snapshots import Snapshot, Transaction

HOLDOUT_MODULUS = 5

# Feature hashing needs no vocabulary, so the model supports any number of projects or professions.
NUM_HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class Bounds:
    """Lower and upper bounds for model inputs. Out-of-range values are clamped."""

    ledger_years: tuple[float, float] = (-5, 30)
    floor_number: tuple[float, float] = (-5, 150)
    premium: tuple[float, float] = (-0.5, 1)
    price_ratio: tuple[float, float] = (1 / 3, 3)


def is_held_out() -> Column:
    """Return whether a booking is held out from training for model evaluation."""
    return F.col("booking_id") % HOLDOUT_MODULUS == 0


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so an outlier cannot distort the fit. Preserves nulls."""
    number = column(value).cast("double")
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def ledger_years(date_col: ColumnOrName, bounds: Bounds) -> Column:
    """Return the years from the ledger start to ``date_col``, clamped to ``bounds``."""
    return clamp(
        F.datediff(date_col, F.lit(LEDGER_START)) / 365.25, *bounds.ledger_years
    )


def saved_model(tables: Snapshot, name: str) -> PipelineModel:
    """Load the latest model saved under ``name`` in the warehouse."""
    return PipelineModel.load(tables.marks[f"model/{name}"])


def fit_and_score(
    tx: Transaction,
    name: str,
    estimator: Estimator,
    features: Iterable[str],
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    """Step: fit on ``train_df``, save the model with the commit, and score with the saved copy."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    path = tx.marks[f"model/{name}"] = tx.new_path(f"{name}_model")
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)
    return saved_model(tx, name).transform(scoring_df)
