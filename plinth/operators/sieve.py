"""Prefilter rows at scan time to avoid shuffling rows that have no match in a join.

``sieve`` builds a bitmap of hashed keys (a single-hash Bloom filter). It has no false negatives,
and the exact join that follows drops false positives. Its size is bounded for any number of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.sources.scratch import materialize

# The false positive rate is about 1 in 16. It rises once the bitmap is capped at MAX_WORDS (8 MB).
_KEYS_PER_WORD = 4
MAX_WORDS = 2**20

# Below this row count, shuffling the table is faster than building a prefilter for it.
MIN_PREFILTER_ROWS = 100_000


def sieve(keys_df: DataFrame, num_keys: int | None = None) -> Column:
    """Build a non-null Bloom filter predicate that is true for every key in ``keys_df``.

    Key columns must have the same names and types on both sides, and matching is null-safe. Rows
    with equal keys always get the same result. Pass ``num_keys``, if known, to avoid a count.
    """
    num_keys = keys_df.count() if num_keys is None else num_keys
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), num_words).cast("int")
    bit_index = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = (
        keys_df.sparkSession.range(num_words, numPartitions=1)
        .selectExpr("int(id) AS word", "0L AS bits")
        .union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    # Unlike a join, a scalar subquery predicate is pushed down below a table's pending changes.
    return (
        F.bit_get(F.get(materialize(bitmap, "sieve").scalar(), word_index), bit_index)
        == 1
    )
