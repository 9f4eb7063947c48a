"""Join helpers that tolerate skewed keys.

None of them uses a broadcast hint. Spark broadcasts a side once it has measured it as small, and
shuffles it otherwise.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.sieve import sieve

# For batches of up to this many rows, the keys are pushed down to the Parquet reader as a filter.
# The reader traverses each IN list recursively, so the keys are split into several short lists.
MAX_PUSHED_KEYS = 1024
KEYS_PER_LIST = 64


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null if ``fill_missing`` is set."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the input.

    Broadcasts pass through the driver. Spark estimates size from compressed bytes, so it would
    otherwise broadcast millions of keys, once for each of a job's many query plans.
    """
    return df.hint("merge")


def prefilter_for_join(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows of ``df`` that have no matching join key in the materialized ``batch``.

    Returns ``df`` unchanged for a small batch, which Spark broadcasts.
    """
    count = batch.count()
    return (
        df.filter(sieve(batch.select(*keys), count)) if count > MAX_PUSHED_KEYS else df
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that was aggregated by ``keys``.

    Adaptive query execution splits a skewed join partition across tasks only if both sides come
    directly from a shuffle, and an aggregate already partitioned by the keys does not. Adding the
    key hash to the join keys forces that shuffle. The key columns must have the same types on both
    sides.
    """
    key_hash = F.hash(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``batch``. Assumes ``df`` has few rows per key.

    For a small batch this is a filter on the scan, so the large table is never shuffled.
    """
    return df.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def build_key_filters(batch: DataFrame, *keys: str) -> dict[str, Column]:
    """Map each key to an IN predicate on its values in ``batch``. Empty if the batch is large."""
    rows = batch.select(*keys).take(MAX_PUSHED_KEYS + 1)
    if len(rows) > MAX_PUSHED_KEYS:
        return {}
    return {
        key: _build_in_predicate(key, sorted({row[key] for row in rows} - {None}))
        for key in keys
    }


def build_scan_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate on the ``key`` values in ``batch``, with false positives if it is large."""
    filters = build_key_filters(batch, key)
    return filters[key] if filters else sieve(batch.select(key))


def _build_in_predicate(key: str, values: list[int] | list[str]) -> Column:
    """Build an ``isin`` equivalent in one JVM call. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"{v}L" if isinstance(v, int) else f"string(X'{v.encode().hex()}')"
        for v in values
    ]
    chunks = (
        literals[i : i + KEYS_PER_LIST] for i in range(0, len(literals), KEYS_PER_LIST)
    )
    return F.expr(
        " OR ".join(f"{key} IN ({', '.join(chunk)})" for chunk in chunks) or "false"
    )


def make_key_pruner(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to the rows whose ``key`` occurs in ``batch``.

    A small batch uses predicate pushdown, which lets Parquet skip most of a table that is sorted by
    the key or has a Bloom filter on it. A large batch uses a bitmap prefilter followed by a semi
    join, which returns the same rows.
    """
    if filters := build_key_filters(batch, key):
        return lambda df: df.filter(filters[key])
    prefilter = sieve(batch.select(key))
    keys_df = force_shuffle_join(batch.select(key).distinct())
    return lambda df: lookup(
        df.filter(prefilter), keys_df, key, how="left_semi"
    ).select(df.columns)


def filter_from_batch_min(df: DataFrame, batch: DataFrame, order_col: str) -> DataFrame:
    """Keep rows whose ``order_col`` is at least its minimum in ``batch``, skipping older files."""
    return df.filter(F.col(order_col) >= batch.agg(F.min(order_col)).first()[0])


def flag_present(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``parent``, which must be unique by ``key``."""
    parent_keys = parent.select(key, F.lit(True).alias(flag_col))
    return df.join(parent_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
