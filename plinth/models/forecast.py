"""Forecast each project's monthly collections.

A single project's history is too short and noisy to estimate a trend. The level (an exponentially
weighted average) is therefore estimated per project, and growth across the whole portfolio.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, LEDGER_START
from plinth.functions.dates import month_index, date_to_month_index, month_start
from plinth.functions.money import coalesce_zero, total
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import Source, open_tables

HORIZON_MONTHS = 6


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the half-life for the level and the lookback window for the trend.

    ``growth`` bounds the trend multiplier, since a short history can be very volatile.
    """

    half_life_months: float = 9
    trend_months: int = 24
    growth: tuple[float, float] = (0.5, 2.0)


def forecast_months(
    monthly: DataFrame, start_month: int, origin: int, smoothing: Smoothing
) -> DataFrame:
    """Forecast ``(project_id, month, collected)`` rows, starting at month index ``origin``.

    Fits only on months from ``start_month`` (inclusive) to ``origin`` (exclusive).
    """
    train_df = monthly.filter(F.col("month").between(start_month, origin - 1))
    weights = 0.5 ** (
        np.arange(origin - start_month)[::-1] / smoothing.half_life_months
    )
    weights /= weights.sum()

    # Safe to collect: one row per training month, regardless of project and receipt counts.
    totals = dict(train_df.groupBy("month").agg(F.sum("collected")).collect())
    portfolio = np.array(
        [float(totals.get(month, 0)) for month in range(start_month, origin)]
    )
    growth = _compute_growth_factors(portfolio, weights, smoothing)

    # Decimal weights keep the sum exact, so the forecast is deterministic across runs.
    weight = F.get(F.lit(weights.tolist()), F.col("month") - start_month).cast(
        "decimal(13,12)"
    )
    return (
        train_df.groupBy("project_id")
        .agg(F.sum(F.col("collected") * weight).cast("double").alias("level"))
        .select("*", F.posexplode(F.lit(growth)).alias("ahead", "growth"))
        .select(
            "project_id",
            (F.col("ahead") + origin).alias("month"),
            F.round(F.col("level") * F.col("growth"), 2).alias("forecast"),
        )
    )


def _compute_growth_factors(
    portfolio: np.ndarray, weights: np.ndarray, smoothing: Smoothing
) -> list[float]:
    """Return the ratio of the portfolio's linear trend to its weighted level per forecast month."""
    level = portfolio @ weights
    recent = portfolio[-smoothing.trend_months :]
    if level <= 0 or len(recent) < 2:
        return [1.0] * HORIZON_MONTHS
    trend = np.polyfit(np.arange(-len(recent), 0), recent, 1)
    return np.clip(
        np.polyval(trend, np.arange(HORIZON_MONTHS)) / level, *smoothing.growth
    ).tolist()


def collections_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Backtest the forecast on each project's last six months, returning forecasts and actuals.

    ``baseline`` is the simple average of the preceding twelve months. To forecast future months,
    pass an ``as_of`` six months ahead.
    """
    tables = open_tables(spark, source)
    origin = date_to_month_index(as_of) - HORIZON_MONTHS
    monthly = materialize(
        tables["payments"]
        .groupBy("project_id", month_index("payment_date").alias("month"))
        .agg(total("amount").alias("collected")),
        "monthly",
    )
    baselines = (
        monthly.filter(F.col("month").between(origin - 12, origin - 1))
        .groupBy("project_id")
        .agg(F.round(total("collected") / 12, 2).alias("baseline"))
    )
    horizon = F.sequence(F.lit(origin), F.lit(origin + HORIZON_MONTHS - 1))
    join_keys = ["project_id", "month"]
    forecasts = forecast_months(
        monthly, date_to_month_index(LEDGER_START), origin, smoothing
    )
    return (
        tables["projects"]
        .select("project_id", F.explode(horizon).alias("month"))
        .join(monthly, join_keys, "left")
        .join(forecasts, join_keys, "left")
        .join(baselines, "project_id", "left")
        .select(
            "project_id",
            month_start("month").alias("month"),
            coalesce_zero("collected").alias("actual"),
            coalesce_zero("baseline").alias("baseline"),
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )
