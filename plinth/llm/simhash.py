"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated, then assigned to size-limited candidate groups so that every
near-duplicate pair shares a group. A Gray-order index searches each group and returns a spanning
forest rather than all pairs. The forests are then merged into connected components.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plinth.llm.gray_index import find_component_roots
from plinth.llm.tasks import Batches, map_batches, map_texts, find_run_starts
from plinth.operators.components import connected_components
from plinth.operators.joins import union_all
from plinth.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` (as a long) for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, so ties
    give 0. Only ASCII letters are lowercased. Text shorter than ``shingle_words`` forms a single
    shingle, and text with no words has fingerprint 0.
    """
    fingerprint = map_texts(
        docs, lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )
    return docs.select(F.col("doc_id").cast("long"), fingerprint.alias("fingerprint"))


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 4, max_group: int = 8_000
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id) per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``max_group``
    limits the size of each index and does not affect the result; above the default, splitting a
    group again is cheaper than searching it. A row with a null id adds no edges: it gets the
    component of an identical fingerprint, or null if there is none.
    """
    if max_group < 2**max_distance:
        raise ValueError("A group must be able to hold 2 ** max_distance fingerprints")
    df = materialize(df.select("doc_id", "fingerprint"), "fingerprints")
    deduplicated = df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    nodes = materialize(deduplicated, "distinct-fingerprints")

    def find_edges(batches: Batches) -> Iterator[tuple]:
        for batch in _align_batches_to_groups(batches):
            group, node, fingerprint = (column.to_numpy() for column in batch.columns)
            root = node[
                find_component_roots(group, fingerprint.view(np.uint64), max_distance)
            ]
            yield node[node != root], root[node != root]

    sorted_groups = (
        _build_candidate_groups(nodes, max_distance, max_group)
        .repartition("group")
        .sortWithinPartitions("group", _gray_rank(F.col("fingerprint")))
    )
    components = connected_components(
        map_batches(sorted_groups, find_edges, "a long, b long")
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return df.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Fingerprint each full text and group near duplicates with ``cluster_fingerprints``.

    Null and empty texts are treated as duplicates of each other. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each component. Rows with a null id are dropped.

    Rows that share an id are deduplicated by keeping the longest text. Ties are broken by a hash of
    the whole row, so the result does not depend on row order or task retries.
    """
    representatives = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    other_fields = F.col("doc").dropFields("text").cast("string")
    sort_key = F.struct(
        F.octet_length("doc.text"), F.xxhash64("doc.text", other_fields)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(representatives.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("doc", sort_key).alias("doc"))
        .select("doc.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_candidate_groups(
    nodes: DataFrame, max_distance: int, max_group: int
) -> DataFrame:
    """Assign nodes to overlapping groups of at most ``max_group`` so near duplicates share one.

    With the bits split into ``max_distance + 1`` blocks, any pair within ``max_distance`` matches
    on at least one block. A group contains the nodes whose masked fingerprints are equal. Oversized
    groups are split the same way on the bits outside their mask, which terminates because the
    fingerprints are distinct.
    """
    group_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    final_groups = []
    members = nodes.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    while masks:
        extended_mask = F.explode(_extend_masks(masks, max_distance + 1)[F.col("mask")])
        members = members.withColumn("mask", extended_mask).withColumn(
            "group", group_key
        )
        if final_groups:
            # Deduplicate, since different sequences of splits can produce the same mask.
            members = materialize(members.distinct(), "group-members")
        sizes = members.groupBy("mask", "group").count()
        oversized = materialize(
            sizes.filter(F.col("count") > max_group), "crowded-groups"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        final_groups.append(
            members.join(oversized, "group", "left_anti") if masks else members
        )
        members = members.join(oversized, "group", "left_semi")
    return union_all(final_groups).select("group", "node", "fingerprint")


def _extend_masks(masks: Iterable[int], n_blocks: int) -> Column:
    """Build a map from each mask to its extensions, each adding one block of its unset bits."""

    def to_long_literal(bits: int) -> Column:
        return F.lit((bits + 2**63) % 2**64 - 2**63).cast("long")

    entries = []
    for mask in masks:
        unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        extended_masks = (
            to_long_literal(mask | sum(unset_bits[block::n_blocks]))
            for block in range(n_blocks)
        )
        entries += to_long_literal(mask), F.array(*extended_masks)
    return F.create_map(*entries)


def _gray_rank(code: Column) -> Column:
    """Return the rank of ``code`` in reflected Gray code order, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def _align_batches_to_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(rows["group"].to_numpy())[-1]
        pending = [rows[last_group_start:]]
        yield rows[:last_group_start]
    yield from pending
