"""Unique key enforcement: stored rows take precedence, then the earliest incoming row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.joins import lookup, filter_by_batch_keys
from plinth.operators.rules import any_null


def with_key_ownership(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    is_eligible: Column,
) -> DataFrame:
    """Add ``key_stored`` (whether the row's key exists in ``stored_df``) and ``first_claim``.

    ``first_claim`` is the minimum ``order_col`` among the key's rows that satisfy ``is_eligible``.
    It uses an aggregate rather than a window, so a heavily duplicated key is reduced map-side.
    """
    eligible_order = F.when(is_eligible, F.col(order_col)).alias(order_col)
    incoming_keys = df.select(
        *key_cols, eligible_order, F.lit(False).alias("key_stored")
    )
    stored_keys = filter_by_batch_keys(stored_df, df, *key_cols).select(
        *key_cols, F.lit(True).alias("key_stored")
    )
    owners = (
        incoming_keys.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("key_stored").alias("key_stored"),
            F.min(order_col).alias("first_claim"),
        )
    )
    # Null keys never match, so salt them with the order column to avoid a skewed partition.
    salt = F.when(any_null(*key_cols), F.col(order_col)).otherwise(0).cast("long")
    df = df.withColumn("_spread", salt)
    owners = owners.selectExpr("*", "0L AS _spread")
    return lookup(df, owners, *key_cols, "_spread").drop("_spread")


def reject_duplicates(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    message: str,
    later_error: Column | None = None,
) -> DataFrame:
    """Set a null ``error`` to ``message`` if the key is stored or was accepted in an earlier row.

    ``later_error`` is a lower-priority check. A row that fails it may be reported as a duplicate,
    but never causes a later row to be rejected as one.
    """
    later_error = F.lit(None).cast("string") if later_error is None else later_error
    df = with_key_ownership(
        df, stored_df, key_cols, order_col, F.coalesce("error", later_error).isNull()
    )
    is_duplicate = F.col("key_stored") | (F.col("first_claim") < F.col(order_col))
    error = F.coalesce("error", F.when(is_duplicate, message), later_error)
    return df.withColumn("error", error).drop("key_stored", "first_claim")
