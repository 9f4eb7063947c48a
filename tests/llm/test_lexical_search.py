"""Tests for ranked search against brute-force BM25 scoring, and for norm bucket pruning rates."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plinth.llm import lexical_search, norm_buckets
from plinth.llm.lexical_search import search_documents
from plinth.llm.norm_buckets import SparseVectors, TopKInnerProducts
from tests.llm.corpus import documents, sorted_rows, generate_prose, with_edge_case_rows


def count_terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_search(docs, queries, k=20, saturation=12, length_norm_percent=25):
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in docs
        if (terms := count_terms(text))
    ]
    num_docs = len(doc_stats)
    total_length = sum(n for _, _, n in doc_stats)
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    terms_by_item = defaultdict(Counter)
    for item_id, text in set(queries):
        terms_by_item[item_id] += count_terms(text)

    def score(query_terms, doc_terms, doc_length):
        length_norm = (
            100
            - length_norm_percent
            + length_norm_percent * doc_length * num_docs // total_length
        )
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + saturation * length_norm)
            )
            for term in query_terms.keys() & doc_terms.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        scores = sorted(
            (-score(query_terms, *stats), doc_id)
            for doc_id, *stats in doc_stats
            if doc_id is not None
        )
        for rank, (neg_score, doc_id) in enumerate(scores[:k], start=1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def run_search(spark, docs, queries, *args, **kwargs):
    items = documents(spark, queries).withColumnRenamed("doc_id", "item_id")
    results = search_documents(documents(spark, docs, 3), items, *args, **kwargs)
    return sorted_rows(results.collect())


def to_sparse_vectors(dense, ids):
    indices = np.argsort(-dense, axis=1)
    values = np.take_along_axis(dense, indices, axis=1)
    offsets = np.concatenate([[0], np.cumsum((values > 0).sum(axis=1))])
    return SparseVectors(ids, offsets, indices[values > 0], values[values > 0])


def test_top_k_documents_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        generate_prose(n, rng.choice([3, 20, 80, 400]), vocabulary=2000)
        for n in range(1500)
    ]
    docs = with_edge_case_rows(
        [*texts, *[texts[7]] * 60, generate_prose(0, 900_000, vocabulary=2000)]
    )
    query_texts = [
        generate_prose(-n, rng.randint(1, 30), vocabulary=2000).title()
        for n in range(1, 40)
    ]
    long_query = generate_prose(5, 30_000, vocabulary=2000)
    queries = [
        *with_edge_case_rows([*query_texts, texts[7], long_query, "unheard of"]),
        (1, "one ÉCOLE"),
    ]
    assert run_search(spark, docs, queries) == sorted_rows(
        reference_search(docs, queries)
    )


def test_batched_queries_with_custom_parameters_match_brute_force(spark):
    docs = [(n, f"everywhere {generate_prose(n, 5 + n % 40)}") for n in range(300)]
    queries = [(n, generate_prose(-n, 6)) for n in range(1, 12)] + [(0, "Everywhere")]
    assert run_search(spark, docs, queries, 3, 20, 75, block_terms=25) == sorted_rows(
        reference_search(docs, queries, 3, 20, 75)
    )


@pytest.mark.parametrize(("k", "at_once"), [(1, 1 << 21), (10, 3000), (300, 1 << 21)])
def test_pruning_skips_buckets_and_vectors_without_changing_top_k(
    monkeypatch, k, at_once
):
    monkeypatch.setattr(norm_buckets, "_ENTRIES_AT_ONCE", at_once)
    rng = np.random.default_rng(k)
    scales = rng.choice([1, 3, 10, 100], (6000, 1))
    vectors = rng.integers(1, 9, (6000, 60)) * (rng.random((6000, 60)) < 0.15) * scales
    queries = rng.integers(1, 6, (25, 60)) ** 3 * (rng.random((25, 60)) < 0.2)
    ids = rng.permutation(6000)

    top_k = TopKInnerProducts(to_sparse_vectors(queries, np.arange(25)), k)
    for batch in slice(0, 4000), slice(4000, None):
        top_k.search(to_sparse_vectors(vectors[batch], ids[batch]))
    assert list(zip(*top_k.best)) == [
        (query_id, vec_id, -neg_score)
        for query_id, scores in enumerate(queries @ vectors.T)
        for neg_score, vec_id in sorted(zip(-scores, ids))[:k]
        if neg_score
    ]
    assert top_k.pairs["opened"] < 0.6 * top_k.pairs["shown"]
    assert top_k.pairs["scored"] < 0.5 * top_k.pairs["opened"]


def test_first_pass_thresholds_reduce_shuffle_and_preserve_ties(spark, monkeypatch):
    duplicate_text = generate_prose(-1, 30)
    docs = [
        (n, generate_prose(n, 40) if n % 3 else duplicate_text) for n in range(1200)
    ] + [(1200, "solitary")]
    queries = [
        (None, duplicate_text),
        (0, "solitary"),
        *((n, generate_prose(-n, 8)) for n in range(2, 20)),
    ]
    items = documents(spark, queries).withColumnRenamed("doc_id", "item_id")
    original_merge = lexical_search._merged
    shuffle_counts = []

    def count_and_merge(matches, k):
        shuffle_counts.append(matches.count())
        return original_merge(matches, k)

    monkeypatch.setattr(lexical_search, "_merged", count_and_merge)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 16)
    actual = search_documents(documents(session, docs, 16), items, 5)
    assert sorted_rows(actual.collect()) == sorted_rows(
        reference_search(docs, queries, 5)
    )
    assert len(shuffle_counts) == 2 and sum(shuffle_counts) < 0.7 * 16 * 5 * (
        len(queries) - 1
    )
    assert search_documents(documents(session, docs, 16), items.limit(0)).isEmpty()


def test_score_thresholds_prune_more_and_keep_qualifying_matches():
    rng = np.random.default_rng(5)
    scales = rng.choice([1, 3, 10, 100], (8000, 1))
    vectors = rng.integers(1, 9, (8000, 60)) * (rng.random((8000, 60)) < 0.15) * scales
    queries = rng.integers(1, 6, (25, 60)) ** 3 * (rng.random((25, 60)) < 0.2)
    inner_products = queries @ vectors.T
    thresholds = np.sort(inner_products)[:, -10]

    baseline, thresholded = (
        TopKInnerProducts(to_sparse_vectors(queries, np.arange(25)), 10, min_score)
        for min_score in (1, thresholds)
    )
    for top_k in baseline, thresholded:
        top_k.search(to_sparse_vectors(vectors[:1000], np.arange(1000)))
    expected = [
        match for match in zip(*baseline.best) if match[2] >= thresholds[match[0]]
    ]
    assert expected and list(zip(*thresholded.best)) == expected
    assert len(expected) < 0.25 * len(baseline.best[0])
    assert thresholded.pairs["scored"] < baseline.pairs["scored"]


def test_empty_tables_and_texts_without_terms_return_no_matches(spark):
    assert run_search(spark, [], [(1, "word")]) == []
    assert run_search(spark, [(1, "word")], []) == []
    assert run_search(spark, [(1, None), (2, " ...")], [(1, "word"), (2, None)]) == []
