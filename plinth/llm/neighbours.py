"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Based on Chen et al., "SPANN" (2021): vectors near a cluster boundary are replicated to several
posting lists. A query finds its nearest centroids by graph search, and probes the lists whose
centroids are within a given ratio of that distance.

Vectors and queries are rows of ``vec_id`` and ``embedding``; other columns are ignored. A row is
skipped if its id is null, or if its vector is null, zero or has a null or non-finite component.
Rows are deduplicated by id, keeping the smallest vector. Empty input produces no matches.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.centroids import CentroidGraph
from plinth.llm.expressions import large_literal
from plinth.llm.sampling import hash_sample
from plinth.llm.tasks import (
    Batches,
    groups,
    map_batches,
    positions_within,
    find_run_starts,
    slice_batches,
)
from plinth.operators.joins import union_all
from plinth.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_COMPONENTS_PER_BATCH = 1 << 19
_SCORES_PER_BATCH = 1 << 20
_MATCHES_PER_BATCH = 1 << 20
_ROUNDING_ERROR = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their assigned posting ``lists``, plus the metadata used to route queries.

    ``compared`` is the measured average number of postings scanned per query.
    """

    vectors: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    boundary_ratio: float
    probe_ratio: float
    compared: float


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Vectors":
        values = (
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two is exact, and keeps the norm from overflowing or underflowing.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["vec_id"].to_numpy(), values, np.sqrt(np.square(values).sum(axis=1))
        )

    def directions(self) -> np.ndarray:
        return (self.values / self.norms[:, None]).astype(np.float32)


def find_similar_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Run ``find_nearest_neighbours`` for each query against ``vectors`` of the same dimension."""
    size = F.size("embedding")
    dimensions = [
        row[0]
        for row in _filter_valid_vectors(queries).select(size).distinct().collect()
    ] or [1]
    vectors, queries = _deduplicate_vectors(vectors), _deduplicate_vectors(queries)
    return union_all(
        find_nearest_neighbours(
            build_index(vectors.filter(size == dim)), queries.filter(size == dim), k
        )
        for dim in dimensions
    )


def build_index(
    vectors: DataFrame,
    list_size: int = 32,
    replicas: int = 8,
    boundary_ratios: Sequence[float] = (1.01, 1.03, 1.06, 1.12, 1.25),
    target_recall: float = 0.98,
    max_sample_components: int = 1 << 23,
    num_trial_queries: int = 256,
) -> VectorIndex:
    """Index all valid rows of ``vectors``. Raises ``ValueError`` if their dimensions differ.

    One centroid per ``list_size`` vectors is fitted on a hash-based sample, which has at most
    ``max_sample_components`` components in total and at least four vectors per centroid.

    More replicas let a query probe fewer lists, but make each list longer. The required probe ratio
    is therefore calibrated for each of the ``boundary_ratios``, and the pair that compares the
    fewest vectors is selected. The probe ratio is the smallest distance ratio at which recall@10
    over all rows reaches ``target_recall`` for both ``num_trial_queries`` training vectors and as
    many held-out vectors. Both sets are needed because training vectors bias the centroids, and
    which set needs the larger ratio depends on the data. At most half of a small table is held out.
    """
    vectors = materialize(_deduplicate_vectors(vectors), "vectors")
    size = F.size("embedding")
    num_vectors, dimension, max_dimension = vectors.agg(
        F.count("*"), F.min(size), F.max(size)
    ).first()
    if dimension != max_dimension:
        raise ValueError(
            f"One index cannot hold vectors of {dimension} and {max_dimension} dimensions"
        )
    holdout = _sample_trial_queries(vectors, num_trial_queries, num_vectors)
    training_vectors = vectors.filter(
        ~F.col("vec_id").isin(holdout["vec_id"].to_pylist())
    )
    sample_size = max_sample_components // (dimension or 1)
    sample = hash_sample(training_vectors, "vec_id", sample_size, num_vectors).toArrow()
    unit_vectors = [
        _Vectors.of(batch).directions()
        for batch in slice_batches(
            sample.to_batches(), "embedding", _COMPONENTS_PER_BATCH
        )
    ]
    num_centroids = max(min(math.ceil(num_vectors / list_size), len(sample) // 4), 1)
    graph = CentroidGraph.fit(
        np.concatenate(unit_vectors or [np.ones((1, 1), np.float32)]), num_centroids
    )

    def assign(batch_vectors: np.ndarray) -> tuple[list, list]:
        return graph.assign(batch_vectors, replicas, max(boundary_ratios))

    assignments = _assign_posting_lists(
        vectors, assign, "lists array<int>, ratios array<float>"
    )
    query_sets = [
        query_set
        for query_set in (holdout, sample[:num_trial_queries])
        if len(query_set)
    ]
    candidates = _calibrate_indexes(
        assignments, graph, boundary_ratios, query_sets, target_recall
    )
    return min(candidates, key=lambda index: index.compared)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_size: int = 4096
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller id. A query never matches its own id, and returns all other vectors if there are
    fewer than ``k``. Queries must have the same dimension as the index.

    Adjacent posting lists are grouped into *shards*. A query is sent once to each shard it probes,
    along with the lists to probe there. Vectors and queries are compared in blocks of up to roughly
    ``block_size`` of each, so skew on either side cannot overload a task.
    """
    graph = index.graph
    list_sizes = index.list_sizes
    probe_ratio = index.probe_ratio

    def select_probe_lists(query: np.ndarray) -> np.ndarray:
        for max_ratio in probe_ratio, math.inf:
            lists, ratios = graph.search(query, max_ratio)
            # Probing up to the first list with more than k vectors guarantees k results.
            large_list_indices = np.flatnonzero(list_sizes[lists] > k)
            if len(large_list_indices):
                return lists[
                    ratios <= max(probe_ratio, ratios[large_list_indices[0]])
                ].astype(np.int32)
        return lists.astype(np.int32)

    def search_partition(batches: Batches) -> Iterator[tuple]:
        for _, block_batches in groups(batches, "block"):
            sides = [
                pa.concat_batches(list(rows))
                for _, rows in groups(block_batches, "side")
            ]
            if len(sides) == 2:
                (block_queries, queries_by_list), (block_vectors, vectors_by_list) = (
                    map(_group_by_posting_list, sides)
                )
                lists = (
                    (queries_by_list[i], vectors_by_list[i])
                    for i in queries_by_list.keys() & vectors_by_list.keys()
                )
                yield from _search_posting_lists(block_queries, block_vectors, lists, k)

    queries = _deduplicate_vectors(queries if list_sizes.any() else queries.limit(0))
    probes = _assign_posting_lists(
        queries,
        lambda batch: [list(map(select_probe_lists, batch))],
        "lists array<int>",
    )
    shard_by_list = _assign_shards(list_sizes, block_size)
    probes, vectors = (
        _explode_by_shard(rows, shard_by_list) for rows in (probes, index.vectors)
    )
    query_counts = _collect_counts(
        probes.groupBy("shard").count(), shard_by_list[-1] + 1
    )[0]
    split_counts = [
        _split_count(sizes, block_size)
        for sizes in (query_counts, np.bincount(shard_by_list, list_sizes))
    ]
    colocated = (
        _replicate_to_blocks(probes, 0, split_counts)
        .union(_replicate_to_blocks(vectors, 1, split_counts))
        .repartition("block")
        .sortWithinPartitions("block", "side")
    )
    return _rank_matches(
        map_batches(
            colocated,
            lambda rows: _prune_partition_matches(search_partition(rows), k),
            _MATCH_SCHEMA,
        ),
        k,
    )


def _assign_posting_lists(
    vectors: DataFrame, assign_fn: Callable[[np.ndarray], Sequence], extra_schema: str
) -> DataFrame:
    """Add the ``extra_schema`` columns by applying ``assign_fn`` to unit vectors, and materialize."""

    def add_lists(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "embedding", _COMPONENTS_PER_BATCH):
            yield batch["vec_id"], batch["embedding"], *assign_fn(
                _Vectors.of(batch).directions()
            )

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, {extra_schema}"
    )
    return materialize(map_batches(vectors, add_lists, schema), "vector-lists")


def _collect_counts(rows: DataFrame, size: int) -> np.ndarray:
    """Collect each count column into an array indexed by the first column (list or shard id)."""
    counts = np.zeros((len(rows.columns) - 1, size), np.int64)
    for key, *values in rows.collect():
        counts[:, key] = values
    return counts


def _assign_shards(list_sizes: np.ndarray, block_size: int) -> np.ndarray:
    """Return each posting list's shard id. Only single-list shards can exceed ``block_size``."""
    shards, shard, shard_size = [], 0, 0
    for size in list_sizes:
        if shard_size and shard_size + size > block_size:
            shard, shard_size = shard + 1, 0
        shards.append(shard)
        shard_size += size
    return np.array(shards)


def _explode_by_shard(rows: DataFrame, shard_by_list: np.ndarray) -> DataFrame:
    shard_lookup = large_literal(shard_by_list.tolist(), "array<int>")
    exploded_shards = F.explode(
        F.array_distinct(F.transform("lists", lambda list_id: shard_lookup[list_id]))
    )
    lists_in_shard = F.filter(
        "lists", lambda list_id: shard_lookup[list_id] == F.col("shard")
    )
    return rows.withColumn("shard", exploded_shards).withColumn("lists", lists_in_shard)


def _split_count(sizes: np.ndarray, block_size: int) -> Column:
    """Return the number of splits for one side (queries or vectors) of each row's ``shard``."""
    counts = np.maximum(-(-sizes // block_size), 1).astype(np.int64)
    return large_literal(counts.tolist(), "array<long>")[F.col("shard")]


def _replicate_to_blocks(
    rows: DataFrame, side: int, split_counts: list[Column]
) -> DataFrame:
    """Replicate each row once per split of the opposite side of its shard."""
    split = F.pmod(F.xxhash64("vec_id"), split_counts[side])
    other_split = F.col("other")
    block = F.xxhash64(
        "shard", *((other_split, split) if side else (split, other_split))
    )
    replicated = rows.withColumn(
        "other", F.explode(F.sequence(F.lit(0), split_counts[1 - side] - 1))
    )
    key_columns = block.alias("block"), F.lit(side).alias("side")
    return replicated.select(*key_columns, "vec_id", "embedding", "lists")


def _group_by_posting_list(
    rows: pa.RecordBatch,
) -> tuple[_Vectors, dict[int, np.ndarray]]:
    """Return the vectors in ``rows`` and a mapping from posting list id to row indices."""
    list_ids = rows["lists"].flatten().to_numpy()
    order = np.argsort(list_ids)
    row_indices = np.repeat(
        np.arange(len(rows)), rows["lists"].value_lengths().to_numpy()
    )[order]
    starts = find_run_starts(list_ids[order])
    return _Vectors.of(rows), dict(
        zip(list_ids[order][starts].tolist(), np.split(row_indices, starts[1:]))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.select(F.col("vec_id").cast("long"), vector).filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_trial_queries(
    vectors: DataFrame, num_queries: int, num_vectors: int
) -> pa.Table:
    """Sample ``num_queries`` of roughly ``num_vectors`` vectors, capped at half of the input.

    The hash is independent of the one used for the training sample.
    """
    keyed = vectors.withColumn("trial", F.xxhash64("vec_id", F.lit("trial")))
    sample = (
        hash_sample(keyed, "trial", 2 * num_queries, num_vectors)
        .drop("trial")
        .toArrow()
    )
    return sample[: len(sample) // 2]


def _calibrate_indexes(
    assignments: DataFrame,
    graph: CentroidGraph,
    boundary_ratios: Sequence[float],
    query_sets: list[pa.Table],
    target_recall: float,
) -> Iterator[VectorIndex]:
    """Yield one index per boundary ratio, tuned so every query set reaches ``target_recall``."""
    postings = assignments.select(F.inline(F.arrays_zip("lists", "ratios"))).groupBy(
        "lists"
    )
    count_exprs = (
        F.count_if(F.col("ratios") <= boundary) for boundary in boundary_ratios
    )
    sizes_by_boundary = _collect_counts(
        postings.agg(*count_exprs), len(graph.centroids)
    )
    ratios_by_query, neighbour_postings = (
        _compute_ground_truth(assignments, graph, query_sets)
        if query_sets
        else ({}, {})
    )

    for boundary, sizes in zip(boundary_ratios, sizes_by_boundary):
        required_ratios = {
            query: [
                ratios[lists[posting_ratios <= boundary]].min()
                for lists, posting_ratios in neighbour_postings.get(query, ())
            ]
            for query, ratios in ratios_by_query.items()
        }
        ratios_by_set = (
            chain([1.0], *map(required_ratios.get, query_set["vec_id"].to_pylist()))
            for query_set in query_sets
        )
        quantiles = (
            float(np.quantile(list(set_ratios), target_recall, method="higher"))
            for set_ratios in ratios_by_set
        )
        probe_ratio = max(quantiles, default=1.0)
        avg_comparisons = np.mean(
            [sizes[ratios <= probe_ratio].sum() for ratios in ratios_by_query.values()]
            or 0
        )
        pruned_lists = F.slice(
            "lists", 1, F.expr(f"size(filter(ratios, ratio -> ratio <= {boundary}D))")
        )
        vectors = assignments.select("vec_id", "embedding", pruned_lists.alias("lists"))
        yield VectorIndex(
            vectors, graph, sizes, boundary, probe_ratio, float(avg_comparisons)
        )


def _compute_ground_truth(
    assignments: DataFrame,
    graph: CentroidGraph,
    query_sets: list[pa.Table],
    k: int = 10,
) -> tuple[dict, dict]:
    """Find the exact neighbours of each trial query by brute force.

    Returns two dicts keyed by query id: the query's distance ratio to every posting list, and the
    posting list assignments of its neighbours.
    """
    queries = _Vectors.of(pa.concat_batches(pa.concat_tables(query_sets).to_batches()))

    def search_partition(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "embedding", _COMPONENTS_PER_BATCH):
            all_indices = np.arange(len(queries.ids)), np.arange(len(batch))
            yield from _search_posting_lists(
                queries, _Vectors.of(batch), [all_indices], k
            )

    exact_matches = _rank_matches(
        map_batches(
            assignments,
            lambda rows: _prune_partition_matches(search_partition(rows), k),
            _MATCH_SCHEMA,
        ),
        k,
    )
    grouped_matches = assignments.join(F.broadcast(exact_matches), "vec_id").groupBy(
        "query_id"
    )
    neighbour_postings = {
        query: [(np.array(lists), np.array(ratios)) for lists, ratios in neighbours]
        for query, neighbours in grouped_matches.agg(
            F.collect_list(F.struct("lists", "ratios"))
        ).collect()
    }
    return (
        dict(zip(queries.ids.tolist(), map(graph.ratios, queries.directions()))),
        neighbour_postings,
    )


def _search_posting_lists(
    queries: _Vectors,
    vectors: _Vectors,
    lists: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Iterator[tuple]:
    """Yield the top matches for each ``(query indices, vector indices)`` pair in ``lists``.

    A matrix product selects the candidates that meet each query's running score threshold across
    lists. Candidates are then rescored so that identical vectors get identical scores.
    """
    thresholds = np.full(len(queries.ids), -np.inf)
    for query_indices, vector_indices in lists:
        vector_matrix = vectors.values[vector_indices].T
        batch_size = max(_SCORES_PER_BATCH // len(vector_indices), 1)
        for batch in np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        ):
            approx_scores = (
                queries.values[batch] @ vector_matrix / vectors.norms[vector_indices]
            )
            if len(vector_indices) > k:
                thresholds[batch] = np.maximum(
                    thresholds[batch], np.partition(approx_scores, -k - 1)[:, -k - 1]
                )
            query_pos, vector_pos = np.nonzero(
                approx_scores >= thresholds[batch, None] - _ROUNDING_ERROR
            )
            query_pos, vector_pos = batch[query_pos], vector_indices[vector_pos]
            is_not_self = queries.ids[query_pos] != vectors.ids[vector_pos]
            query_pos, vector_pos = query_pos[is_not_self], vector_pos[is_not_self]
            dot_products = sum(
                a[query_pos] * b[vector_pos]
                for a, b in zip(queries.values.T, vectors.values.T)
            )
            scores = dot_products / (
                queries.norms[query_pos] * vectors.norms[vector_pos]
            )
            yield _select_top_k(
                queries.ids[query_pos], vectors.ids[vector_pos], scores, k
            )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[find_run_starts(query_ids[order], vec_ids[order])]
    order = order[
        positions_within(np.diff(find_run_starts(query_ids[order]), append=len(order)))
        < k
    ]
    return query_ids[order], vec_ids[order], scores[order]


def _prune_partition_matches(matches: Iterable[tuple], k: int) -> Iterator[tuple]:
    """Buffer a partition's matches and keep each query's top ``k`` per buffer before the shuffle."""
    buffer, num_buffered = [], 0
    for batch in matches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= _MATCHES_PER_BATCH:
            yield _select_top_k(*map(np.concatenate, zip(*buffer)), k)
            buffer, num_buffered = [], 0
    if buffer:
        yield _select_top_k(*map(np.concatenate, zip(*buffer)), k)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` matches, deduplicating vectors found in several posting lists."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
