"""Tests for the n-gram language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from plinth.llm import hash_arrays, ngram_counts
from plinth.llm.hashing import sort_with_indices, hash_words
from plinth.llm.language_model import LanguageModel, score_texts, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
    with_edge_case_rows,
)

START, END = "start", "end"


class ReferenceKneserNey:
    """Reference n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs, self.discounts[n] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[n] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(next_counts.values()),
                sum(self.discount(context, c) for c in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_words(text, lower=True), END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference(spark, tmp_path, order):
    train_rows = with_edge_case_rows(
        generate_prose(n, 20 * n, vocabulary=900) for n in range(30)
    )
    held_out_rows = [
        (100, generate_prose(77, 20_000, vocabulary=1200).upper()),
        (101, "wholly unknown"),
    ]
    model_dir = str(tmp_path / "a model")
    train_language_model(
        documents(spark, train_rows), order, model_dir, text_per_shard=2000
    )
    model = LanguageModel.load(spark, model_dir)

    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    texts = dict(train_rows + held_out_rows)
    assert (model.tokens, model.distinct_tokens) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    actual = score_texts(documents(spark, train_rows + held_out_rows), model).collect()
    assert len(actual) == len(train_rows + held_out_rows)
    for doc_id, *scores in actual:
        assert scores == pytest.approx(reference.scores(texts[doc_id]), rel=1e-9)

    context = reference.ngrams(texts[5])[4][:-1]
    next_tokens = [*reference.tokens, b"any unknown word"]
    assert sum(
        reference.probability((*context, token)) for token in next_tokens
    ) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, train_rows), order, model_dir)


def test_multi_stage_shuffle_produces_identical_model(spark, tmp_path, monkeypatch):
    docs = documents(
        spark,
        with_edge_case_rows(
            generate_prose(n, 10 * n, vocabulary=900) for n in range(30)
        ),
    )

    def train_and_read_shards(name: str) -> dict:
        model_dir = tmp_path / name
        assert (
            train_language_model(
                docs, 2, str(model_dir), text_per_shard=1500
            ).shard_bits
            == 5
        )
        return {
            path.relative_to(model_dir): path.read_bytes()
            for path in model_dir.glob("*/shard-*")
        }

    single_stage_shards = train_and_read_shards("direct")
    monkeypatch.setattr(ngram_counts, "_BITS_PER_HOP", 2)
    assert (
        len(single_stage_shards) == 3 * 2**5
        and train_and_read_shards("relayed") == single_stage_shards
    )


def test_routing_merges_partial_counts_into_one_block_per_shard(spark):
    counter = ngram_counts.NgramCounter(
        hash_arrays.ShardedHashCounts("unused", 12, 1), 1, 1
    )
    all_shard_counts = np.vstack([np.arange(2**12), np.ones(2**12, np.int64)])
    blocks = counter.route(
        spark.range(2, numPartitions=2), lambda _: [all_shard_counts] * 50
    )
    assert blocks.selectExpr("count(*)", "count(DISTINCT shard)").first() == (
        2**12,
        2**12,
    )


def test_empty_model_has_perplexity_one(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_texts(documents(spark, []), model).isEmpty()


def test_word_hashes_match_only_for_identical_words():
    similar_words = [
        b"a" * size + suffix for size in range(26) for suffix in (b"b", b"b\0", b"c")
    ]
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
        b" ".join(similar_words)
    ] * 2
    texts.append(b"12345678abcdefgh abcdefgh12345678")
    hashes, counts = hash_words(texts)
    words = b" ".join(texts).split()
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sorts_keys_that_differ_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 0], np.uint64)
    sorted_keys, indices = sort_with_indices(keys)
    assert sorted_keys.tolist() == keys[indices].tolist() == sorted(keys.tolist())


def test_lookup_fetches_arrays_from_remote_filesystem(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "_locate", lambda path: (remote_fs, path.removeprefix("far://"))
    )
    arrays = hash_arrays.ShardedHashCounts(
        f"far://{tmp_path.name}", shard_bits=1, width=1
    )
    hashes = np.array([1 << 40, 1 << 50, 1 << 60], np.uint64)
    arrays.write(0, hashes[:2], np.array([[7, 9]]))
    assert arrays.lookup(hashes[::-1]).tolist() == [[0, 9, 7]]
