"""Deterministic, size-limited sampling for model training, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sample_candidate(key_hash: Column, size: int, total: Column) -> Column:
    """Check if a hash may be among the ``size`` lowest of ``total``, with few false positives."""
    return (key_hash / 2.0**64 + 0.5) * total <= 1.25 * size + 100


def hash_sample(df: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """Return the ``size`` rows out of ``total`` with the lowest ``key`` hashes, sorted by hash."""
    key_hash = F.xxhash64(key)
    return (
        df.filter(is_sample_candidate(key_hash, size, F.lit(total)))
        .orderBy(key_hash)
        .limit(size)
    )
