"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) and perplexity scoring.

Spark counts every n-gram in the corpus without pruning. Each order is stored as sorted hash arrays
in a shared folder that the workers memory-map, so scoring is a single scan with no shuffle.

Texts are tokenised into words, with ASCII letters lowercased, followed by an end token. Null texts
are treated as empty. Rows are not deduplicated, null ids are kept, and other columns are ignored.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.expressions import select_utf8_bytes
from plinth.llm.hash_arrays import ShardedHashCounts
from plinth.llm.hashing import hash_words
from plinth.llm.ngram_counts import NgramCounter
from plinth.llm.tasks import Batches, map_batches, slice_batches
from plinth.sources import files
from plinth.sources.scratch import new_scratch_folder

# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0
# Each lower-order n-gram stores its own count plus four statistics of the n-grams that extend it:
# their total count, and how many of them have a count of 1, 2, and 3 or more.
_LOWER_ORDER_COUNTS = 5
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SLICES_PER_WORD_COUNT = 8
_MANIFEST = "model.json"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and global statistics of a language model."""

    folder: str
    order: int
    shard_bits: int
    text_per_shard: int
    tokens: int = 0
    distinct_tokens: int = 0
    discounts: list[list[float]] = field(default_factory=list)
    empty_context: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that ``train_language_model`` wrote to ``folder``."""
        manifest = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}"))
        return cls(**manifest | {"folder": files.qualify_path(spark, folder)})

    @property
    def vocabulary(self) -> NgramCounter:
        """Lookup table from token hash to token count and id."""
        return NgramCounter(
            ShardedHashCounts(f"{self.folder}/vocabulary", self.shard_bits, 2), 1, 1
        )

    def ngrams(self, n: int) -> NgramCounter:
        """Return the n-gram table: raw counts at the highest order, else continuation counts."""
        width = 1 if n == self.order else _LOWER_ORDER_COUNTS
        arrays = ShardedHashCounts(f"{self.folder}/{n}-grams", self.shard_bits, width)
        return NgramCounter(arrays, n, width)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_per_shard: int = 4 << 20,
) -> LanguageModel:
    """Train on ``docs`` and write to a new ``folder``, by default under the checkpoint folder.

    Each task processes ``text_per_shard`` bytes of text, or the corresponding n-grams, at a time
    and needs about 60 times that in memory. Counting takes one extra shuffle per thousandfold
    increase in shards. Each slice is looked up in every shard, so limit the shard count to a few
    thousand: use 4 MB per shard for 30 GB of text, and 128 MB for 1 TB.

    Orders with too few n-grams to estimate discounts fall back to 0.5, 1 and 1.5. A model trained
    on an empty corpus assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts = select_utf8_bytes(docs).select("text")
    folder = files.qualify_path(
        spark, folder or new_scratch_folder(spark, "language-model").path
    )
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shard_bits = max((total_bytes // text_per_shard).bit_length(), 1)
    model = LanguageModel(folder, order, shard_bits, text_per_shard)

    # Run both plans only for their side effect: the tasks write the count arrays.
    for plan in _count_vocabulary(texts, model), _count_ngrams(texts, model):
        plan.write.format("noop").mode("append").save()
    model = _with_totals(spark, model)
    files.write_text_atomically(
        spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(model))
    )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` with ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a unigram
    baseline with add-one smoothing. Out-of-vocabulary words share one extra vocabulary entry.
    """

    def score_batches(batches: Batches) -> Iterator[tuple]:
        for batch, tokens, lengths in _tokenise_batches(batches, model):
            counts, ids = model.vocabulary.lookup([tokens])
            token_metrics = (
                np.sign(counts),
                np.log10((counts + 1) / (model.tokens + model.distinct_tokens + 1)),
                np.log10(_compute_token_probabilities(model, ids, lengths)),
            )
            starts = np.cumsum(lengths) - lengths
            yield batch["doc_id"], lengths, *(
                np.add.reduceat(row, starts) for row in token_metrics
            )

    scores = map_batches(select_utf8_bytes(docs), score_batches, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenise_batches(batches: Batches, model: LanguageModel) -> Iterator[tuple]:
    """Yield each batch slice with its flattened token hashes and the token count per text."""
    for batch in slice_batches(batches, "text", model.text_per_shard):
        hashes, counts = hash_words(
            [text.lower() for text in batch["text"].to_pylist()]
        )
        yield batch, np.insert(
            hashes.view(np.int64), np.cumsum(counts), _END_HASH
        ), counts + 1


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text; return the padded ids and the original tokens' indices."""
    indices = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * (order - 1), lengths
    )
    padded = np.full(indices[-1] + 1, _START_ID, np.int64)
    padded[indices] = ids
    return padded, indices


def _count_vocabulary(texts: DataFrame, model: LanguageModel) -> DataFrame:
    counter = model.vocabulary

    def count_tokens(batches: Batches) -> Iterator[np.ndarray]:
        counts = (
            np.unique_counts(tokens)
            for _, tokens, _ in _tokenise_batches(batches, model)
        )
        while chunk := list(islice(counts, _SLICES_PER_WORD_COUNT)):
            yield np.hstack(chunk)

    def assign_ids_and_write(
        shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple:
        # Assign small ids to frequent words so that n-gram blocks compress well.
        ranks = np.argsort(np.argsort(-counts[1], kind="stable"))
        ids = _FIRST_WORD_ID + (ranks << model.shard_bits) + shard
        counter.arrays.write(shard, hashes, np.vstack([counts[1], ids]))
        return ()

    return counter.reduce(counter.route(texts, count_tokens), assign_ids_and_write)


def _count_ngrams(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Count the highest-order n-grams, then derive each lower order from the one above it."""

    def extract_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for _, tokens, lengths in _tokenise_batches(batches, model):
            _, ids = model.vocabulary.lookup([tokens])
            padded, indices = _pad_with_start_tokens(ids, lengths, model.order)
            word_ids = [padded[indices - lag] for lag in reversed(range(model.order))]
            yield np.vstack([*word_ids, np.ones_like(ids)])

    blocks = model.ngrams(model.order).route(texts, extract_ngrams)
    for n in range(model.order, 0, -1):
        blocks = _write_ngram_order(blocks, model, n)
    return blocks


def _write_ngram_order(blocks: DataFrame, model: LanguageModel, n: int) -> DataFrame:
    """Write the n-grams in ``blocks`` and return the blocks for order ``n - 1``."""

    def write_shard(
        shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        model.ngrams(n).arrays.write(shard, hashes, counts[n:])
        if n > 1:
            suffixes, contexts = np.zeros(
                (2, n - 1 + _LOWER_ORDER_COUNTS, len(hashes)), np.int64
            )
            suffixes[: n - 1], suffixes[n - 1] = counts[1:n], np.sign(counts[n])
            contexts[: n - 1], contexts[n:] = counts[: n - 1], _to_context_counts(
                counts[n]
            )
            for lower_order in suffixes, contexts:
                yield from model.ngrams(n - 1).blocks(lower_order)

    return model.ngrams(n).reduce(blocks, write_shard)


def _to_context_counts(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's contribution to the four statistics of its context."""
    return np.vstack([counts, counts == 1, counts == 2, counts > 2])


def _with_totals(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    tables = [model.vocabulary, *map(model.ngrams, range(1, model.order + 1))]

    def summarise_shards(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                rows = []
                for n, table in enumerate(tables):
                    counts = table.arrays.read(shard).first_counts()
                    count_freqs = np.bincount(counts.clip(max=5), minlength=6)
                    rows.append((n, counts.sum(), *count_freqs[1:]))
                yield tuple(np.array(rows).T)

    cols = ["total", "once", "twice", "three_times", "four_times", "more_often"]
    schema = ", ".join(f"{name} long" for name in ["n", *cols])
    stats = map_batches(spark.range(1 << model.shard_bits), summarise_shards, schema)
    vocab_stats, *ngram_stats = (
        row[1:] for row in sorted(stats.groupBy("n").sum(*cols).collect())
    )
    return replace(
        model,
        tokens=vocab_stats[0],
        distinct_tokens=sum(vocab_stats[1:]),
        discounts=[_estimate_discounts(summary[1:5]) for summary in ngram_stats],
        empty_context=[*ngram_stats[0][:3], sum(ngram_stats[0][3:])],
    )


def _estimate_discounts(count_freqs: tuple[int, ...]) -> list[float]:
    """Estimate discounts D1, D2 and D3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        c - (c + 1) * scale * count_freqs[c] / count_freqs[c - 1] for c in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _compute_token_probabilities(
    model: LanguageModel, ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute token probabilities by interpolating each order, starting from a uniform model."""
    padded, indices = _pad_with_start_tokens(ids, lengths, model.order)
    probability = np.full(len(ids), 1 / (model.distinct_tokens + 1))
    context = np.array(model.empty_context)[:, None]
    for n, discounts in enumerate(model.discounts, start=1):
        ngram_stats = model.ngrams(n).lookup(
            [np.roll(padded, lag) for lag in reversed(range(n))]
        )
        counts = ngram_stats[0, indices]
        total = context[0]
        discounted_counts = counts - np.array([0, *discounts])[counts.clip(max=3)]
        backoff_mass = sum(
            discount * ngrams for discount, ngrams in zip(discounts, context[1:])
        )
        interpolated = (discounted_counts + backoff_mass * probability) / np.maximum(
            total, 1
        )
        probability = np.where(total > 0, interpolated, probability)
        context = ngram_stats[1:].take(indices - 1, axis=1)
    return probability
