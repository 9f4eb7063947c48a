"""Tests for the FTRL update formulas and for quality classification of held-out documents."""

import numpy as np
import pytest

from plinth.llm.quality_classifier import (
    Ftrl,
    drop_low_quality,
    fit_classifier,
    score_quality,
)
from tests.builders import collect_by_key
from tests.llm.corpus import documents, sorted_rows, generate_prose, with_edge_case_rows


def generate_text(seed: int) -> str:
    """Generate clean prose, or low-quality text (uppercase or repetitive) for every fourth seed."""
    if seed % 4:
        return generate_prose(seed, 80)
    return generate_prose(seed, 80).upper() if seed % 8 else f"word{seed} " * 40


def make_labels(spark, count: int):
    labels = spark.range(count, numPartitions=1).selectExpr(
        "id AS doc_id", "sign(id % 4) AS label"
    )
    return labels.union(
        spark.sql("VALUES (1, NULL), (NULL, 1), (2, 7), (4, 1), (999, 0)")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, generate_text(n)) for n in range(300)])


@pytest.fixture(scope="module")
def weights(spark, docs) -> np.ndarray:
    return fit_classifier(docs, make_labels(spark, 200))


def test_single_update_matches_ftrl_formulas():
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    learner.update(state, np.array([0, 2]), np.array([2.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-1, 0, -0.05], [1, 0, 0.0025]]))
    assert learner.weights(state) == pytest.approx([0.9 / 2.5, 0, 0])


def test_classifies_held_out_documents(docs, weights):
    predicted = collect_by_key(
        score_quality(docs.filter("doc_id >= 200"), weights), "doc_id", "predicted"
    )
    assert predicted == {n: int(n % 4 > 0) for n in range(200, 300)}
    filtered_docs = drop_low_quality(docs, weights)
    assert sorted_rows(filtered_docs.collect()) == sorted_rows(
        docs.filter("doc_id % 4 > 0").collect()
    )


def test_sharded_training_is_independent_of_input_partitioning(spark, docs):
    options = {"max_examples": 120, "buckets": 4096, "epochs": 2, "shard_examples": 40}
    baseline_weights = fit_classifier(docs, make_labels(spark, 200), **options)
    assert (
        fit_classifier(docs.repartition(3), make_labels(spark, 200), **options)
        == baseline_weights
    ).all()
    assert (
        score_quality(docs, baseline_weights)
        .filter("predicted != sign(doc_id % 4)")
        .isEmpty()
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, weights):
    rows = with_edge_case_rows(
        [generate_prose(1, 500) + " " + generate_prose(2, 80_000).upper()]
    )
    actual = score_quality(documents(spark, rows), weights).collect()
    assert len(actual) == len(rows) and all(0 < row.score < 1 for row in actual)
    assert {row.predicted for row in actual if row.doc_id == 0} == {0}
    assert len({row.score for row in actual if row.doc_id in (1, 2, 3)}) == 1


def test_empty_training_set_gives_neutral_score_and_positive_prediction(spark, docs):
    empty_docs = documents(spark, [])
    weights = fit_classifier(empty_docs, make_labels(spark, 3), buckets=16, epochs=1)
    assert score_quality(docs, weights).first() == (0, 0.5, 1)
    assert score_quality(empty_docs, weights).isEmpty()


def test_training_deduplicates_examples_by_doc_id(spark):
    rows = [
        (n, generate_prose(n, 30).upper() if n % 2 else generate_prose(n, 30))
        for n in range(20)
    ]
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(20)], "doc_id long, label int"
    )
    baseline_weights, weights_with_duplicates = (
        fit_classifier(documents(spark, train_rows), labels, buckets=1 << 10, epochs=1)
        for train_rows in (rows, [*rows, *[rows[3]] * 2000, (4, None)])
    )
    assert (
        baseline_weights.any()
        and baseline_weights.tolist() == weights_with_duplicates.tolist()
    )
