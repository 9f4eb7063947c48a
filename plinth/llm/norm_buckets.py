"""Top-k inner product search on sparse vectors, based on Teflioudi et al., "LEMP" (SIGMOD 2015).

Runs within a single task on its partition of the documents. Vectors are sorted by norm and split
into buckets. By the Cauchy-Schwarz inequality, a query can skip any bucket whose largest norm
cannot reach the query's current k-th best score. Within a bucket, only the query's highest-weight
coordinates are scanned and the contribution of the rest is bounded. Floating point is used only for
these bounds: the remaining candidates are scored with integer arithmetic.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from plinth.llm.tasks import positions_within, find_run_starts

# A bucket ends when norms fall below this fraction of its largest norm, subject to the size limits.
_NORM_RATIO = 0.9
_BUCKET_SIZES = 128, 2048
# A query's unscanned coordinates may contribute at most this fraction of its threshold.
_UNSCANNED_FRACTION = 0.5
_ENTRIES_AT_ONCE = 1 << 21
_ROUNDING_ERROR = 1e-9


@dataclass(frozen=True)
class SparseVectors:
    """CSR layout: vector ``i``'s ``terms`` and positive int ``values`` start at ``bounds[i]``."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of entries in each vector."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the vector that each entry belongs to."""
        return np.repeat(np.arange(len(self.ids)), self.sizes)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt(
            np.bincount(self.owners, np.square(self.values, dtype=float), len(self.ids))
        )

    def take(self, indices: np.ndarray) -> "SparseVectors":
        """Return the vectors at ``indices``, in that order."""
        entries = _concat_ranges(self.bounds[indices], self.sizes[indices])
        bounds = np.concatenate([[0], np.cumsum(self.sizes[indices])])
        return SparseVectors(
            self.ids[indices], bounds, self.terms[entries], self.values[entries]
        )


class _Bucket:
    """An inverted index over vectors of similar norm, with entries sorted by coordinate."""

    def __init__(self, vectors: SparseVectors):
        self.ids = vectors.ids
        self.norms = vectors.norms
        self.size = len(vectors.ids)
        keys = vectors.terms.astype(np.int64) * self.size + vectors.owners
        order = np.argsort(keys)
        # Append a sentinel so that binary searches always return a valid index.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.owners = vectors.owners[order]
        self.values = np.append(vectors.values[order], 0)
        starts = find_run_starts(self._keys // self.size)
        self._highest = np.zeros_like(self.values)
        self._highest[starts] = np.maximum.reduceat(self.values, starts)

    def coordinates(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, entry count and maximum value for each of ``terms``."""
        keys = terms.astype(np.int64) * self.size
        starts, stops = np.searchsorted(self._keys, [keys, keys + self.size])
        return (
            starts,
            stops - starts,
            np.where(starts < stops, self._highest[starts], 0),
        )

    def values_at(self, terms: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        """Return the value for each (term, vector index) pair, or 0 if there is no such entry."""
        keys = terms.astype(np.int64) * self.size + vector_idx
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self.values[positions], 0)


class TopKInnerProducts:
    """Tracks each query's ``k`` largest positive inner products over all vectors searched so far.

    Each query's entries must be sorted by descending weight. ``best`` holds the query index, vector
    id and score; ties go to the smaller id. ``pairs`` counts query-vector pairs: in total
    (``shown``), in scanned buckets (``opened``), and scored exactly (``scored``).

    ``floors`` are known lower bounds on each query's k-th best score, possibly from vectors
    searched elsewhere. They are the initial pruning thresholds, and lower scores are discarded.
    """

    def __init__(self, queries: SparseVectors, k: int, floors: np.ndarray | int = 1):
        self.best = (np.zeros(0, np.int64),) * 3
        self.pairs = Counter()
        self._queries, self._k = queries, k
        self._floors = np.full(len(queries.ids), floors, np.int64)
        self._thresholds = self._floors.astype(float)

    def search(self, vectors: SparseVectors) -> None:
        """Update the top-k results with ``vectors``. Thresholds carry over to later calls."""
        self.pairs["shown"] += len(self._queries.ids) * len(vectors.ids)
        for members in _bucket_by_norm(vectors.norms):
            upper_bounds = self._queries.norms * vectors.norms[members[0]]
            active_idx = np.flatnonzero(
                _may_reach_threshold(upper_bounds, self._thresholds)
            )
            if not len(active_idx):
                return
            bucket = _Bucket(vectors.take(members))
            self.pairs["opened"] += len(active_idx) * bucket.size
            results = [
                scored
                for batch in _split_by_cost(
                    self._queries.sizes[active_idx] * bucket.size
                )
                for scored in self._score(
                    bucket, *self._survivors(bucket, active_idx[batch])
                )
            ]
            self._keep(results)

    def _survivors(
        self, bucket: _Bucket, active_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, vector) pairs in ``bucket`` after coordinate pruning."""
        queries = self._queries.take(active_idx)
        thresholds = self._thresholds[active_idx]
        starts, counts, max_values = bucket.coordinates(queries.terms)
        weights = queries.values.astype(float)

        # Bound the contribution of each query entry plus all lower-weight entries in this bucket.
        max_products = queries.values * max_values
        prefix_sums = np.concatenate([[0], np.cumsum(max_products)])
        suffix_bounds = (
            prefix_sums[queries.bounds[1:]][queries.owners] - prefix_sums[:-1]
        )
        is_unscanned = suffix_bounds < _UNSCANNED_FRACTION * thresholds[queries.owners]

        scan_idx = np.flatnonzero(~is_unscanned)
        entries = _concat_ranges(starts[scan_idx], counts[scan_idx])
        query_entries = np.repeat(scan_idx, counts[scan_idx])
        pair_idx = queries.owners[query_entries] * bucket.size + bucket.owners[entries]
        values = bucket.values[entries].astype(float)
        partial_scores, scanned_sq_norms = (
            np.bincount(pair_idx, products, len(active_idx) * bucket.size).reshape(
                len(active_idx), -1
            )
            for products in (weights[query_entries] * values, values * values)
        )

        residual_bound, query_residual_sq = (
            np.bincount(queries.owners, products * is_unscanned, len(active_idx))[
                :, None
            ]
            for products in (max_products, weights * weights)
        )
        vector_residual_sq = (
            np.square(bucket.norms) * (1 + _ROUNDING_ERROR) - scanned_sq_norms
        )
        bound = partial_scores + np.minimum(
            residual_bound, np.sqrt(query_residual_sq * vector_residual_sq)
        )
        if bucket.size >= self._k:
            thresholds = np.maximum(
                thresholds, np.partition(partial_scores, -self._k)[:, -self._k]
            )
        query, vector = np.nonzero(
            (partial_scores > 0) & _may_reach_threshold(bound, thresholds[:, None])
        )
        return active_idx[query], vector

    def _score(
        self, bucket: _Bucket, query: np.ndarray, vector: np.ndarray
    ) -> Iterator[tuple]:
        self.pairs["scored"] += len(query)
        for batch in _split_by_cost(self._queries.sizes[query]):
            queries = self._queries.take(query[batch])
            products = queries.values * bucket.values_at(
                queries.terms, vector[batch][queries.owners]
            )
            scores = np.add.reduceat(products, queries.bounds[:-1])
            meets_floor = scores >= self._floors[query[batch]]
            yield _select_top_k(
                query[batch][meets_floor],
                bucket.ids[vector[batch][meets_floor]],
                scores[meets_floor],
                self._k,
            )

    def _keep(self, results: list[tuple]) -> None:
        self.best = query, _, scores = _select_top_k(
            *map(np.concatenate, zip(self.best, *results)), self._k
        )
        is_kth = _ranks(query) == self._k - 1
        self._thresholds[query[is_kth]] = scores[is_kth]


def _bucket_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the vector indices of each bucket, in descending order of norm."""
    order = np.argsort(-norms)
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(negated_norms, _NORM_RATIO * negated_norms[start]) - start
        )
        stop = start + np.clip(n_similar, *_BUCKET_SIZES)
        yield order[start:stop]
        start = stop


def _may_reach_threshold(bound: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return bound * (1 + _ROUNDING_ERROR) >= threshold


def _split_by_cost(costs: np.ndarray) -> list[slice]:
    """Return consecutive slices that each cost at most ``_ENTRIES_AT_ONCE``, plus one item."""
    starts = find_run_starts((np.cumsum(costs) - costs) // _ENTRIES_AT_ONCE)
    return [slice(*bounds) for bounds in pairwise([*starts, len(costs)])]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + positions_within(lengths)


def _ranks(sorted_keys: np.ndarray) -> np.ndarray:
    return positions_within(
        np.diff(find_run_starts(sorted_keys), append=len(sorted_keys))
    )


def _select_top_k(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    order = np.lexsort((ids, -scores, query))
    order = order[_ranks(query[order]) < k]
    return query[order], ids[order], scores[order]
