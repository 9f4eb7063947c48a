"""Quality rules based on text statistics and a likelihood ratio against trusted documents.

The ratio compares two multinomials over hashed word unigrams and bigrams (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Documents are filtered by a fixed
threshold instead of resampled. No Python runs on the executors, and evaluation takes a single scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.expressions import (
    WORD,
    large_literal,
    let,
    pair_hashes,
    select_texts,
    drop_first,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Each bitmap of trusted ids covers 64 consecutive ids. Above this count, use a shuffle join.
MAX_BROADCAST_BITMAPS = 2_000_000


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 20.0,
) -> list[float]:
    """Return log(probability in trusted documents / probability in all ``docs``) per hash bucket.

    ``trusted_ids`` lists the ``doc_id`` of the target documents; null, duplicate and unknown ids
    have no effect. Both multinomials are counted in one scan, and each task emits at most
    ``buckets`` rows. Raw counts are scaled to the target total before ``smoothing`` is added to
    both, so low-count buckets get a weight near 0. With no trusted words, all weights are 0.
    """
    next_words = drop_first(F.col("word")).alias("follower")
    unigram = F.xxhash64("word")
    bigram = F.when(
        F.col("follower").isNotNull(), F.xxhash64(unigram, F.xxhash64("follower"))
    )
    counts = (
        _mark_trusted(select_texts(docs), trusted_ids)
        .select("trusted", split_words(F.col("text")).alias("word"))
        .select("trusted", F.inline(F.arrays_zip("word", next_words)))
        .select("trusted", F.explode(F.array(unigram, bigram)).alias("ngram"))
        .dropna(subset="ngram")
        .groupBy(F.pmod("ngram", F.lit(buckets)).alias("bucket"))
        .agg(F.count_if("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    weights = [0.0] * buckets
    for bucket, target, raw in counts:
        weights[bucket] = round(
            math.log((target + smoothing) / (raw * scale + smoothing)), 6
        )
    return weights


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.08,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute text statistics and quality flags for each row of ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and symbols.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes the base rules and ``log_ratio`` is at least ``min_log_ratio``.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none.

    Duplicate rows and null ids are preserved, and other columns are ignored. Null text is treated
    as empty and fails the base rules. Runs in O(n log n) for a text of n words.
    """
    text = F.col("text")
    words = F.col("words")
    unigrams = F.col("unigrams")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(F.col("neighbours")),
    }
    weight_sum = _sum_ngram_weights(F.concat(unigrams, "bigrams"), log_ratios)
    statistics = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (weight_sum / F.greatest(F.size(unigrams) + F.size("bigrams"), F.lit(1))).alias(
            "log_ratio"
        ),
    )
    trigrams = pair_hashes(unigrams, drop_first(F.col("bigrams"))).alias("hash")
    positions = F.sequence(F.lit(0), F.greatest(F.size(unigrams) - 3, F.lit(0))).alias(
        "at"
    )
    next_trigrams = drop_first(F.col("window")).alias("next")
    # The final generator stops predicate pushdown on the flags from recomputing the earlier steps.
    doc_stats = (
        select_texts(docs)
        .withColumn("words", split_words(text))
        .withColumn("unigrams", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("bigrams", pair_hashes(unigrams, drop_first(unigrams)))
        .withColumn("window", F.sort_array(F.arrays_zip(trigrams, positions)))
        .withColumn("neighbours", F.arrays_zip("window", next_trigrams))
        .select("doc_id", statistics.alias("statistics"))
        .select("doc_id", F.inline(F.array("statistics")))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return doc_stats.select(
        *doc_stats.drop("log_ratio").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def _mark_trusted(texts: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    block = F.shiftright(doc_id, 6)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    bitmaps = trusted_ids.groupBy(block.alias("block")).agg(
        F.bit_or(bit).alias("bitmap")
    )
    if bitmaps.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = F.broadcast(bitmaps)
    return (
        texts.withColumn("block", block)
        .join(bitmaps, "block", "left")
        .select("text", (F.col("bitmap").bitwiseAND(bit) != 0).alias("trusted"))
    )


def _sum_ngram_weights(ngrams: Column, weights: Sequence[float]) -> Column:
    lookup = large_literal(list(weights), "array<double>")
    buckets = F.lit(len(weights))
    return F.aggregate(
        ngrams, F.lit(0.0), lambda acc, ngram: acc + lookup[F.pmod(ngram, buckets)]
    )


def _count_repeated_words(adjacent_pairs: Column) -> Column:
    """Count words in repeated trigrams, found by comparing adjacent sorted 64-bit hashes."""
    matches = F.filter(
        adjacent_pairs, lambda pair: pair["window"]["hash"] == pair["next"]["hash"]
    )
    starts = F.transform(
        matches, lambda pair: F.array(pair["window"]["at"], pair["next"]["at"])
    )
    spans = F.transform(
        F.array_distinct(F.flatten(starts)), lambda pos: F.sequence(pos, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(spans)))
