"""Tests for the model-based and packing operators against plain Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
import zstandard
from xxhash import xxh64_intdigest

from plinth.llm.language_id import fit_dictionaries, identify_languages
from plinth.llm.quality_classifier import Ftrl, fit_classifier, score_quality
from plinth.llm.quality_rules import fit_log_ratios, evaluate_quality
from tests.builders import collect_by_key
from tests.llm.corpus import documents, generate_prose, split_words
from tests.llm.test_language_id import LETTERS
from tests.llm.test_packing import make_docs_with_lengths, pack, sequences_of
from tests.llm.test_quality_classifier import generate_text


def spark_hash(*values: int | bytes) -> int:
    state = 42
    for value in values:
        content = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxh64_intdigest(content, state)
    return (state + 2**63) % 2**64 - 2**63


def test_likelihood_ratio_matches_multinomial_reference(spark):
    rows = [
        (n, generate_prose(n, 60 + n, "etaoinshr" if n % 3 else "zqxjkv"))
        for n in range(60)
    ]
    buckets_by_doc = {}
    for doc_id, text in rows:
        unigrams = list(map(spark_hash, split_words(text)))
        bigrams = [spark_hash(*pair) for pair in pairwise(unigrams)]
        buckets_by_doc[doc_id] = [ngram % 512 for ngram in unigrams + bigrams]
    raw_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket
        for doc_id, buckets in buckets_by_doc.items()
        if doc_id % 3 == 1
        for bucket in buckets
    )
    scale = target_counts.total() / raw_counts.total()
    expected = {
        doc_id: sum(
            math.log((target_counts[b] + 20) / (raw_counts[b] * scale + 20))
            for b in buckets
        )
        / len(buckets)
        for doc_id, buckets in buckets_by_doc.items()
    }

    docs = documents(spark, rows)
    actual = evaluate_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id % 3 = 1"), buckets=512)
    )
    assert collect_by_key(actual, "doc_id", "log_ratio") == pytest.approx(
        expected, abs=1e-6
    )
    assert collect_by_key(actual, "doc_id", "kept") == {
        doc_id: doc_id % 3 > 0 for doc_id in expected
    }


def test_packing_matches_best_fit_reference(spark):
    lengths = random.Random(1).choices([*range(1, 40), 50, 130], k=400)
    open_windows, emitted = [], []

    def free_space(window):
        return 50 - sum(length for _, length in window)

    for doc_id, remaining in enumerate(lengths):
        while remaining:
            candidates = [
                window for window in open_windows if free_space(window) >= remaining
            ]
            window = min(candidates or open_windows, key=free_space, default=None)
            if candidates or (remaining < 50 and len(open_windows) == 4):
                open_windows.remove(window)
                if not candidates and free_space(window) <= 2:
                    emitted.append(window)
                    window = []
            else:
                window = []
            window.append((doc_id, min(remaining, free_space(window))))
            remaining -= window[-1][1]
            (open_windows if free_space(window) else emitted).append(window)

    packed = pack(
        spark,
        make_docs_with_lengths(*lengths),
        capacity=50,
        open_windows=4,
        max_padding=2,
    )
    actual = [
        [(piece.doc_id, piece.length) for piece in sequence]
        for sequence in sequences_of(packed)
    ]
    merged = [window for window in actual if window not in emitted]
    assert sorted(actual) == sorted(emitted + merged) and len(merged) <= len(
        open_windows
    )


def test_predicts_language_with_smallest_compressed_size(spark):
    train_rows = [
        (n, generate_prose(n, 150, LETTERS[lang]), lang)
        for n in range(10)
        for lang in LETTERS
    ]
    dictionaries = fit_dictionaries(documents(spark, train_rows))
    texts = [
        generate_prose(100 + n, 30 * n, letters)
        for n in range(1, 25)
        for letters in LETTERS.values()
    ]

    def compressed_size(text, lang):
        dictionary = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(5, dictionary).compress
        utf8 = text.encode()
        chunks = [utf8[start : start + 2048] for start in range(0, len(utf8), 2048)]
        return sum(len(compress(chunk)) - len(compress(b"")) for chunk in chunks)

    actual = identify_languages(documents(spark, list(enumerate(texts))), dictionaries)
    for row in actual.collect():
        sizes = ((compressed_size(texts[row.doc_id], lang), lang) for lang in LETTERS)
        (best_size, lang), (second_best_size, _), _ = sorted(sizes)
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - best_size / second_best_size, abs=0.08),
        )


def test_classifier_matches_ftrl_reference_on_unigrams_and_bigrams(spark):
    rows = [(n, generate_text(n)) for n in range(24)]
    learner = Ftrl()
    z, n = defaultdict(float), defaultdict(float)

    def extract_features(text):
        words = split_words(text)
        ngrams = Counter(
            words + ["twice" if a == b else (a, b) for a, b in pairwise(words)]
        )
        features = {
            ngram: math.sqrt(count / ngrams.total()) for ngram, count in ngrams.items()
        }
        return features | {"intercept": 0.2}

    def compute_weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - learner.l1, 0), z[i])
        return -soft_thresholded / (
            (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        )

    def predict_proba(text):
        return 1 / (
            1
            + math.exp(
                -sum(compute_weight(i) * x for i, x in extract_features(text).items())
            )
        )

    for doc_id, text in (
        sorted(rows[:16], key=lambda row: spark_hash(row[0], row[1].encode())) * 2
    ):
        error = predict_proba(text) - (doc_id % 4 > 0)
        for i, x in extract_features(text).items():
            updated_n = n[i] + (error * x) ** 2
            z[i] += error * x - (
                math.sqrt(updated_n) - math.sqrt(n[i])
            ) / learner.alpha * compute_weight(i)
            n[i] = updated_n

    docs = documents(spark, rows)
    labels = spark.range(16).toDF("doc_id")
    labels = labels.selectExpr("doc_id", "sign(doc_id % 4) AS label")
    scores = score_quality(
        docs, fit_classifier(docs, labels, buckets=1 << 21, epochs=2)
    )
    expected = {doc_id: predict_proba(text) for doc_id, text in rows}
    assert collect_by_key(scores, "doc_id", "score") == pytest.approx(
        expected, abs=1e-3
    )
