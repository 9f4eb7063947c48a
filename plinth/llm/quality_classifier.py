"""A quality classifier: logistic regression on hashed word unigrams and bigrams.

Trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
In each epoch, one task per shard of examples updates a local copy of the optimizer state, and the
copies are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.expressions import select_utf8_bytes
from plinth.llm.hashing import hash_sequences, hash_words
from plinth.llm.sampling import hash_sample
from plinth.llm.tasks import Batches, groups, map_batches, map_texts, slice_batches

THRESHOLD = 0.5
_INTERCEPT_VALUE = 0.2


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The state array has two rows, z and n, and one column per feature."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far. L1 zeroes weak features."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one sparse example."""
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 24_000,
    buckets: int = 1 << 18,
    epochs: int = 4,
    optimizer: Ftrl = Ftrl(),
    shard_examples: int = 4_000,
) -> np.ndarray:
    """Fit a model that predicts ``label`` from ``text`` and return its weights, intercept last.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored, and conflicting labels resolve to 0. At most ``max_examples`` labelled documents are
    sampled by id hash. Rows are deduplicated by id, keeping the text that sorts last. If there are
    no examples, all weights are 0. Each task trains on about ``shard_examples`` examples, and the
    task states are averaged after each epoch.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(F.col("label").cast("int")).alias("label"))
    )
    n_labelled = valid_labels.count()
    sampled_labels = hash_sample(valid_labels, "doc_id", max_examples, n_labelled)
    n_shards = max(math.ceil(min(n_labelled, max_examples) / shard_examples), 1)

    def vectorize(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            vectors = _vectorize_texts(batch["text"].to_pylist(), buckets)
            yield batch["turn"], batch["label"], *zip(*vectors)

    labelled_docs = (
        select_utf8_bytes(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(F.xxhash64("doc_id", "text").alias("turn"), "label", "text")
    )
    schema = "turn long, label int, indices array<int>, values array<float>"
    examples = (
        map_batches(labelled_docs, vectorize, schema)
        .withColumn("shard", F.pmod("turn", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "turn")
        .persist()
    )
    try:
        state = np.zeros((2, buckets + 1))
        for _ in range(epochs):
            state = _train_epoch(examples, optimizer, state)
    finally:
        examples.unpersist()
    return optimizer.weights(state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for each row.

    A score of exactly 0.5 predicts 1. Texts are scored in full; null or empty text is scored on the
    intercept alone. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    scored = docs.select(
        F.col("doc_id").cast("long"), _score(docs, weights).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Filter ``docs`` to rows predicted as 1, keeping all columns. Does not shuffle."""
    return docs.filter(_score(docs, weights) >= THRESHOLD)


def _score(docs: DataFrame, weights: np.ndarray) -> Column:
    def score(texts: list[bytes]) -> list[float]:
        vectors = _vectorize_texts(texts, len(weights) - 1)
        return [_sigmoid(weights[indices] @ values) for indices, values in vectors]

    return map_texts(docs, score, "double")


def _vectorize_texts(
    texts: list[bytes], buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    hashes, counts = hash_words(texts)
    return [
        _extract_features(words, buckets)
        for words in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def _extract_features(
    unigrams: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return square roots of relative n-gram frequencies (unit L2 norm), then the intercept."""
    bigrams = hash_sequences([unigrams[:-1], unigrams[1:]])
    # Map all repeated-word bigrams to a single feature so that it generalises to unseen words.
    bigrams[unigrams[:-1] == unigrams[1:]] = 0
    ngrams = (np.concatenate([unigrams, bigrams]) % np.uint64(buckets)).astype(np.int32)
    indices, counts = np.unique(ngrams, return_counts=True)
    values = np.append(np.sqrt(counts / max(len(ngrams), 1)), _INTERCEPT_VALUE)
    return np.append(indices, np.int32(buckets)), values.astype(np.float32)


def _train_epoch(examples: DataFrame, optimizer: Ftrl, state: np.ndarray) -> np.ndarray:
    def train(batches: Batches) -> Iterator[tuple]:
        for shard, shard_batches in groups(batches, "shard"):
            local_state = state.copy()
            for batch in shard_batches:
                for indices, values, label in zip(
                    batch["indices"], batch["values"], batch["label"]
                ):
                    optimizer.update(
                        local_state,
                        _list_scalar_to_numpy(indices),
                        _list_scalar_to_numpy(values),
                        label.as_py(),
                    )
            yield [shard], [local_state.astype(np.float32).tobytes()]

    shard_rows = sorted(
        map_batches(examples, train, "shard int, state binary").collect()
    )
    shard_states = [
        np.frombuffer(row.state, np.float32).reshape(state.shape) for row in shard_rows
    ]
    return np.mean(shard_states, axis=0, dtype=np.float64) if shard_states else state


def _list_scalar_to_numpy(scalar: pa.ListScalar) -> np.ndarray:
    return scalar.values.to_numpy()


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
