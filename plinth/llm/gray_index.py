"""A hierarchical index for Hamming distance search over fingerprints in Gray code order.

Adjacent fingerprints in Gray order share many bits. Each node stores the masked pattern common to
a few consecutive children, which store only their remaining bits. A search accumulates Hamming
distance as it descends and prunes a subtree once that exceeds the threshold (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plinth.llm.tasks import positions_within, find_run_starts

_FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 15


class _Level(NamedTuple):
    """One tree level: each parent's child range, and each child's residual bits and last leaf."""

    first_child: np.ndarray
    children: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray


def find_close_pairs(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each same-group index pair within ``max_distance`` once, in batches of bounded size.

    The unsigned ``fingerprints`` must be sorted by group, and ideally by Gray rank within a group.
    """
    levels = _build_levels(groups, fingerprints)
    leaves = np.arange(len(groups))
    roots = np.searchsorted(find_run_starts(groups), leaves, side="right") - 1
    stack = (
        [(len(levels), leaves, roots, np.zeros(len(groups), np.uint8))]
        if levels
        else []
    )
    while stack:
        height, query, node, distance = stack.pop()
        if height == 0:
            yield query, node
            continue
        level = levels[height - 1]
        child_counts = level.children[node]
        node = np.repeat(level.first_child[node], child_counts) + positions_within(
            child_counts
        )
        query = np.repeat(query, child_counts)
        differing_bits = (fingerprints[query] ^ level.pattern[node]) & level.mask[node]
        distance = np.repeat(distance, child_counts) + np.bitwise_count(differing_bits)
        candidates = np.flatnonzero(
            (distance <= max_distance) & (level.last_leaf[node] > query)
        )
        for start in range(0, len(candidates), _VISITS_PER_BATCH):
            batch = candidates[start : start + _VISITS_PER_BATCH]
            stack.append((height - 1, query[batch], node[batch], distance[batch]))


def find_component_roots(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each position's connected component of same-group close pairs."""
    roots = np.arange(len(groups))
    for left, right in find_close_pairs(groups, fingerprints, max_distance):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def _build_levels(groups: np.ndarray, patterns: np.ndarray) -> list[_Level]:
    """Build the tree levels bottom-up until each group has a single root."""
    masks = ~np.zeros_like(patterns)
    last_leaf = np.arange(len(groups))
    levels = []
    while len(starts := find_run_starts(groups)) < len(groups):
        index_in_group = positions_within(np.diff(starts, append=len(groups)))
        first_child = np.flatnonzero(index_in_group % _FAN_OUT == 0)
        child_counts = np.diff(first_child, append=len(groups))
        differing_bits = np.bitwise_or.reduceat(
            patterns, first_child
        ) ^ np.bitwise_and.reduceat(patterns, first_child)
        shared_masks = np.bitwise_and.reduceat(masks, first_child) & ~differing_bits
        residual_masks = masks & ~np.repeat(shared_masks, child_counts)
        levels.append(
            _Level(first_child, child_counts, residual_masks, patterns, last_leaf)
        )
        groups = groups[first_child]
        masks = shared_masks
        patterns = patterns[first_child]
        last_leaf = last_leaf[first_child + child_counts - 1]
    return levels
