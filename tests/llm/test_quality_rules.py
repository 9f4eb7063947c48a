"""Tests for quality statistics against a Python reference, and for likelihood ratio filtering."""

import math
import re
from collections import Counter

import pytest

from plinth.llm import quality_rules
from plinth.llm.quality_rules import fit_log_ratios, evaluate_quality
from tests.builders import collect_by_key
from tests.llm.corpus import (
    documents,
    sorted_rows,
    get_physical_plan,
    generate_prose,
    split_words,
    with_edge_case_rows,
)


def reference_quality_result(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        map((text or "").count, "#*$%&|<>")
    )
    counts = (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed, not failed, 0.0


def test_statistics_match_reference(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = with_edge_case_rows(
        [
            *(
                generate_prose(seed, 200, vocabulary=size)
                for seed, size in enumerate([3, 12, 300])
            ),
            generate_prose(4, 60_000, vocabulary=3000),
            "a a a a",
            "x y z\n \nx y z\n \nx y z \nX Y Z",
            " ".join(distinct_words[:49]),
            " ".join(distinct_words[:25] + ["a"] * 25),
            " ".join(distinct_words[:24] + ["a"] * 26),
        ]
    )
    actual = evaluate_quality(documents(spark, rows), [0.0])
    assert sorted_rows(actual.collect()) == sorted_rows(
        reference_quality_result(*row) for row in rows
    )
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(actual.filter("kept"))
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = documents(spark, [(1, "a b"), (2, "a c d"), (3, None)])
    weights = fit_log_ratios(
        docs, documents(spark, [(1,), (1,), (None,), (9,)]), 997, smoothing=1
    )

    def log_ratio(target_count, raw_count):
        return math.log((target_count + 1) / (raw_count * 3 / 8 + 1))

    expected = {
        1: (log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3,
        2: (log_ratio(1, 2) + 4 * log_ratio(0, 1)) / 5,
    }
    actual = collect_by_key(evaluate_quality(docs, weights), "doc_id", "log_ratio")
    assert actual == pytest.approx(expected | {3: 0}, abs=1e-5)


def test_trusted_id_lookup_is_exact_with_and_without_broadcast(spark, monkeypatch):
    def fit_weights(ids: list[int]) -> list[float]:
        rows = [(doc_id, f"word{n}") for n, doc_id in enumerate(ids)]
        return fit_log_ratios(documents(spark, rows), documents(spark, rows[::2]), 997)

    edge_case_ids = [
        -(2**63),
        -65,
        -64,
        -2,
        -1,
        0,
        1,
        33,
        63,
        64,
        127,
        2**63 - 2,
        2**63 - 1,
    ]
    expected = fit_weights([1000 * n for n in range(len(edge_case_ids))])
    assert sum(weight > 0 for weight in expected) == len(edge_case_ids[::2])
    assert fit_weights(edge_case_ids) == expected
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_BITMAPS", 0)
    assert fit_weights(edge_case_ids) == expected


def test_rejects_low_quality_text_that_passes_base_rules(spark):
    rows = [
        (n, generate_prose(n, 150).upper() if n % 7 == 0 else generate_prose(n, 150))
        for n in range(140)
    ]
    docs = documents(spark, rows)
    weights = fit_log_ratios(docs, docs.filter("doc_id % 7 IN (1, 2)"))
    actual = collect_by_key(
        evaluate_quality(docs, weights), "doc_id", "base_failed", "kept"
    )
    assert actual == {n: (False, n % 7 != 0) for n in range(140)}


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_docs = documents(spark, [])
    assert fit_log_ratios(documents(spark, [(1, "a b")]), empty_docs, 4) == [0] * 4
    assert evaluate_quality(
        empty_docs, fit_log_ratios(empty_docs, empty_docs, 4)
    ).isEmpty()
