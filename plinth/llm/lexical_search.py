"""Exact top-k lexical search using BM25 with integer scores.

Documents are vectors of per-term *impacts* and queries are vectors of term weights, so a score is
an inner product. Spark computes term counts and statistics over the whole corpus. Each task then
searches its own partition using ``norm_buckets``, and only its top k per query are shuffled.

A pilot run first searches about sqrt(T) of the T partitions. Its k-th best score is a lower bound
on the final k-th best score. All tasks can therefore prune from their first bucket, and together
they shuffle about k * sqrt(T) matches per query instead of k * T.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.expressions import ascii_lower, text_or_empty, select_utf8_bytes
from plinth.llm.norm_buckets import SparseVectors, TopKInnerProducts
from plinth.llm.tasks import Batches, get_bytes_and_offsets, map_batches, slice_batches
from plinth.operators.joins import union_all
from plinth.sources.scratch import materialize

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# BM25's k1 in tenths and its b in hundredths. Weights are in thousandths, impacts in millionths.
TF_SATURATION = 12
LENGTH_NORM_PERCENT = 25

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_TERM_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_ENTRIES_PER_SEARCH = 1 << 21
_MERGE_SPLITS = 64


class _CorpusStats(NamedTuple):
    """Corpus statistics for BM25 scoring.

    ``documents`` is the number of documents with at least one term, ``terms`` their total term
    count, ``holders`` the document frequency of each query term, and ``tasks`` the number of tasks
    that read the term counts.
    """

    documents: int
    terms: int
    holders: np.ndarray
    tasks: int


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    saturation: int = TF_SATURATION,
    length_percent: int = LENGTH_NORM_PERCENT,
    block_terms: int = 1 << 18,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has columns ``item_id`` and ``text``. For N documents with L terms in total, a term
    with document frequency df has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With term
    frequency tf in a document of n terms, its impact is
    ``10**9 * tf // (1000 * tf + saturation * m)``, where
    ``m = 100 - length_percent + length_percent * n * N // L``. The score is the sum of weight times
    impact over the query's terms, including repeats. Only positive scores are returned, and ties
    are broken by ascending ``doc_id``.

    Texts are never truncated, and only ASCII letters are lowercased. Null or empty texts have no
    terms: such queries match nothing, and such documents are excluded from the statistics. ``docs``
    is not deduplicated; rows with a null id count towards the statistics but are never returned.
    Distinct texts with the same ``item_id``, including a null id, form a single query. Other
    columns are ignored. The result is empty if either input is empty.

    Queries are broadcast in blocks of up to roughly ``block_terms`` terms. Each block costs one
    scan of the texts, and the block size does not affect the result.
    """
    terms = materialize(_query_terms(queries), "query-terms")
    num_blocks = max(math.ceil(terms.count() / block_terms), 1)
    matches = union_all(
        _search_block(
            docs,
            terms.filter(
                F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
            ).toArrow(),
            k,
            saturation,
            length_percent,
        )
        for block_id in range(num_blocks)
    )
    return _merged(matches, k)


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return the term frequencies of each query as ``item_id``, ``term`` and ``count``."""
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = queries.select(F.col("item_id").cast("long"), text).distinct()
    term = F.explode(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM_PATTERN), 0)
    )
    return (
        texts.select("item_id", term.alias("term")).groupBy("item_id", "term").count()
    )


def _search_block(
    docs: DataFrame, block: pa.Table, k: int, saturation: int, length_percent: int
) -> DataFrame:
    """Return candidate matches that include the top ``k`` for each query in ``block``."""
    terms = block["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    items = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    term_counts = materialize(_count_terms(docs, terms.dictionary), "term-counts")
    stats = _compute_corpus_stats(term_counts, len(terms.dictionary))
    vectors = _build_query_vectors(
        items.indices.to_numpy(),
        terms.indices.to_numpy(),
        block["count"].to_numpy(),
        stats,
    )
    item_ids = items.dictionary.take(vectors.ids)

    # Use DECIMAL because document length times corpus size can overflow 64 bits.
    scaled_length = f"CAST(n AS DECIMAL(18)) * {length_percent * stats.documents}"
    m = F.expr(
        f"{100 - length_percent} + {scaled_length} DIV {max(stats.terms, 1)}"
    ).alias("m")
    candidates = term_counts.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", m, "terms", "counts"
    )

    min_scores = np.ones(len(item_ids), np.int64)
    if (stride := math.isqrt(stats.tasks)) > 1:
        pilot = candidates.filter(F.spark_partition_id() % stride == 0)
        positions = pa.array(np.arange(len(item_ids)))
        top_k = _merged(
            _search_partitions(pilot, positions, vectors, min_scores, k, saturation), k
        )
        kth_matches = top_k.filter(F.col("rank") == k).toArrow()
        min_scores[kth_matches["item_id"].to_numpy()] = kth_matches["score"].to_numpy()
    return _search_partitions(candidates, item_ids, vectors, min_scores, k, saturation)


def _search_partitions(
    term_counts: DataFrame,
    item_ids: pa.Array,
    queries: SparseVectors,
    min_scores: np.ndarray,
    k: int,
    saturation: int,
) -> DataFrame:
    """Return each partition's top ``k`` documents per query that meet the query's minimum score."""
    broadcast = term_counts.sparkSession.sparkContext.broadcast(
        (item_ids, queries, min_scores)
    )

    def search_partition(batches: Batches) -> Iterator[tuple]:
        item_ids, queries, min_scores = broadcast.value
        top_k = TopKInnerProducts(queries, k, min_scores)
        for batch in _coalesce_batches(batches):
            top_k.search(_build_impact_vectors(batch, saturation))
        query_indices, doc_ids, scores = top_k.best
        yield item_ids.take(query_indices), doc_ids, scores

    return map_batches(
        term_counts, search_partition, "item_id long, doc_id long, score long"
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length ``n``, its in-vocabulary ``terms`` and their ``counts``."""
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    vocabulary_size = max(len(vocabulary), 1)

    def count_terms(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            terms, n = _tokenize(batch["text"])
            term_ids = pc.index_in(terms, broadcast.value).fill_null(-1).to_numpy()
            base_keys = np.arange(len(n) + 1) * vocabulary_size
            keys, counts = np.unique(
                (np.repeat(base_keys[:-1], n) + term_ids)[term_ids >= 0],
                return_counts=True,
            )
            offsets = np.searchsorted(keys, base_keys).astype(np.int32)
            arrays = (
                values.astype(np.int32) for values in (keys % vocabulary_size, counts)
            )
            yield batch["doc_id"], n, *(
                pa.ListArray.from_arrays(offsets, arr) for arr in arrays
            )

    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    return map_batches(select_utf8_bytes(docs), count_terms, schema).filter("n > 0")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened terms of the binary ``texts`` and the term count per text."""
    utf8, text_offsets = get_bytes_and_offsets(texts)
    content = utf8.tobytes()
    is_term_byte = np.frombuffer(content.translate(_IS_TERM_BYTE), bool)
    follows_term_byte = np.concatenate([[False], is_term_byte])
    follows_term_byte[text_offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]

    packed = content.translate(_LOWERCASE_TABLE, _SEPARATORS)
    term_offsets = np.append(np.flatnonzero(is_term_start[is_term_byte]), len(packed))
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(packed)]
    terms = pa.Array.from_buffers(pa.large_binary(), len(term_offsets) - 1, buffers)
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), text_offsets))


def _compute_corpus_stats(term_counts: DataFrame, vocabulary_size: int) -> _CorpusStats:
    sizes = term_counts.select("n", F.spark_partition_id().alias("task"))
    num_docs, num_terms, num_tasks = sizes.agg(
        F.count("*"), F.sum("n"), F.max("task") + 1
    ).first()
    # Collects at most one row per term in the block, regardless of corpus size.
    counts = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return _CorpusStats(num_docs, num_terms or 0, doc_freqs, num_tasks or 0)


def _build_query_vectors(
    query_indices: np.ndarray,
    term_ids: np.ndarray,
    term_freqs: np.ndarray,
    stats: _CorpusStats,
) -> SparseVectors:
    """Build query vectors from the terms that can affect a score, sorted by descending weight."""
    idf_ratios = (2 * stats.documents + 2) / (2 * stats.holders + 1)
    idf = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
    )
    weights = term_freqs * np.where(stats.holders > 0, idf, 0)[term_ids]
    order = np.lexsort((-weights, query_indices))
    order = order[weights[order] > 0]
    ids, starts = np.unique(query_indices[order], return_index=True)
    return SparseVectors(
        ids, np.append(starts, len(order)), term_ids[order], weights[order]
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Coalesce a partition's documents into bounded batches large enough to be worth sorting."""
    pending, size = [], 0
    for batch in slice_batches(batches, "terms", _ENTRIES_PER_SEARCH):
        pending.append(batch)
        size += len(batch) + len(batch["terms"].flatten())
        if size >= _ENTRIES_PER_SEARCH:
            yield pa.concat_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _build_impact_vectors(batch: pa.RecordBatch, saturation: int) -> SparseVectors:
    sizes = batch["terms"].value_lengths().to_numpy()
    tf = batch["counts"].flatten().to_numpy().astype(np.int64)
    impacts = (
        10**9 * tf // (1000 * tf + saturation * np.repeat(batch["m"].to_numpy(), sizes))
    )
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return SparseVectors(
        batch["doc_id"].to_numpy(),
        offsets,
        batch["terms"].flatten().to_numpy(),
        impacts,
    )


def _merged(matches: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` per query in two stages, salting so no task gets all of its matches."""
    salted = matches.withColumn("share", F.pmod(F.hash("doc_id"), F.lit(_MERGE_SPLITS)))
    return _select_top_k(_select_top_k(salted, k, "share"), k)


def _select_top_k(matches: DataFrame, k: int, *within: Column | str) -> DataFrame:
    window = Window.partitionBy("item_id", *within).orderBy(F.desc("score"), "doc_id")
    ranked = matches.select(
        "item_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
