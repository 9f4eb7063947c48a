"""Vectorized 64-bit hashing of words and word sequences, for batches of texts within a task."""

from collections.abc import Iterable

import numpy as np

from plinth.llm.tasks import positions_within, find_run_starts

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the word hashes and per-text word counts."""
    content = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(content, np.uint8)
    is_whitespace = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, stops = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T + 1
    )
    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return hash_sequences([chunks + remaining_bytes.view(np.uint64) * _INCREMENT])

    # A word's hash is the sum of its 8-byte chunk hashes, each salted with the remaining length.
    hashes = hash_chunks(starts, stops - starts)
    long_indices = np.flatnonzero(stops - starts > 8)
    extra_chunk_counts = (stops[long_indices] - starts[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, extra_chunk_counts)
    offsets = starts[word_indices] + 8 * (positions_within(extra_chunk_counts) + 1)
    np.add.at(hashes, word_indices, hash_chunks(offsets, stops[word_indices] - offsets))

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row of equal-length 64-bit ``columns``. Column order matters."""
    state = np.uint64(0)
    for column in columns:
        state = (column.view(np.uint64) ^ state) + _INCREMENT
        for multiplier in _MULTIPLIERS:
            state ^= state >> np.uint64(29)
            state *= multiplier
        state ^= state >> np.uint64(32)
    return state


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsigned ``keys`` in ascending order, along with their original indices.

    Sorting the high bits with the index packed into the low bits is three times as fast as
    ``argsort``, which is then only needed to break rare ties.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        tiebreak_order = np.argsort(keys, kind="stable")
        keys = keys.take(tiebreak_order)
        order = order.take(tiebreak_order)
    return keys, order


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``hashes``, the input's sort indices and each group's start."""
    hashes, order = sort_with_indices(hashes)
    starts = find_run_starts(hashes)
    return hashes.take(starts), order, starts
