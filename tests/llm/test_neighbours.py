"""Tests for nearest neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    find_similar_vectors,
)
from tests.builders import collect_by_key
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows, dtype=pa.float32()):
    ids, values = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(values, pa.list_(dtype)),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(2)
    )


def recall_at_five(index, vectors_df, points):
    actual = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 16 = 0")
    ).collect()
    normalized = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    ground_truth = {
        query_id: np.argsort(-(normalized @ normalized[query_id]))[1:6]
        for query_id in range(0, len(normalized), 16)
    }
    return sum(row.vec_id in ground_truth[row.query_id] for row in actual) / (
        5 * len(ground_truth)
    )


@pytest.mark.parametrize("spread", [0.3, 100])
def test_recall_when_one_third_of_vectors_are_identical(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 32))[rng.integers(40, size=6000)]
    points = (points + spread * rng.normal(size=points.shape)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = vectors(spark, list(enumerate(points)))
    index = build_index(vectors_df)
    queries = vectors_df.filter("vec_id % 20 = 0")
    actual = collect_by_key(
        find_nearest_neighbours(index, queries, block_size=60), ("query_id", "rank")
    )

    normalized = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    hits = []
    for query_id in range(0, 6000, 20):
        cosines = (normalized * normalized[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        neighbours = [actual[query_id, rank] for rank in range(1, 6)]
        ids = [row["vec_id"] for row in neighbours]
        assert [row["score"] for row in neighbours] == pytest.approx(
            sorted(cosines[ids])[::-1], abs=1e-14
        )
        if query_id % 3:
            hits += [vec_id in ground_truth for vec_id in ids]
        else:
            assert ids == ground_truth
    assert len(actual) == 5 * 300 and np.mean(hits) >= 0.93
    replicated_index = build_index(vectors_df, boundary_ratios=[1.25])
    assert index.vectors.count() == 6000 < replicated_index.list_sizes.sum()
    assert index.compared <= replicated_index.compared


def test_recall_on_near_duplicates_with_small_training_sample(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(2000, 64)), 16, axis=0)
    points = (points + 0.3 * rng.normal(size=points.shape)).astype(np.float32)
    vectors_df = vectors(spark, list(enumerate(points)))
    index = build_index(vectors_df, max_sample_components=64 * 400)
    assert len(index.list_sizes) == 400 // 4
    assert recall_at_five(index, vectors_df, points) >= 0.96


def test_recall_on_uniform_vectors_used_to_fit_centroids(spark):
    points = np.random.default_rng(3).normal(size=(8000, 64)).astype(np.float32)
    vectors_df = vectors(spark, list(enumerate(points)))
    index = build_index(vectors_df)
    assert (
        recall_at_five(index, vectors_df, points) >= 0.97
        and index.compared < 0.9 * 8000
    )


def test_skips_invalid_rows_and_returns_all_valid_candidates(spark):
    valid_rows = [
        (1, [1e200, 0]),
        (2, [0, 1e-200]),
        (3, [-3, 0]),
        (4, [0, 5]),
        (4, [0, 5]),
    ]
    valid_rows += [(5, [1, 2, 3]), (6, [0, 0, 3, 4]), (7, [0, 0, 0, 1])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    vectors_df = vectors(
        spark,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, start=10)],
        pa.float64(),
    )
    with pytest.raises(ValueError, match="2 and 4 dimensions"):
        build_index(vectors_df)
    actual = find_similar_vectors(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id % 9 < 8")
    )
    assert collect_by_key(actual, ("query_id", "rank"), "vec_id", "score") == {
        (query_id, rank): match
        for query_id, matches in {
            1: [(2, 0), (4, 0), (3, -1)],
            2: [(4, 1), (1, 0), (3, 0)],
            3: [(2, 0), (4, 0), (1, -1)],
            4: [(2, 1), (1, 0), (3, 0)],
            6: [(7, 0.8)],
            7: [(6, 0.8)],
        }.items()
        for rank, match in enumerate(matches, start=1)
    }


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    query = vectors(spark, [(1, [1, 2])])
    assert find_nearest_neighbours(build_index(vectors(spark, rows)), query).isEmpty()
