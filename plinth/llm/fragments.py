"""Batch tokenization that deduplicates text fragments and encodes each distinct one once."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

# Byte-level BPE pre-tokenization pattern: splits text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_FRAGMENTS = 300_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_RUN = 32

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_OTHER_ASCII = (_BYTES < 128) & ~_IS_LETTER
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class FragmentEncoder:
    """Encodes texts using ``encode``, which maps fragments to their token ids packed as bytes.

    Texts are split only where ``SPLIT_PATTERN`` is guaranteed to split, so the ids match those of
    the full text. The cache is bounded and never evicts, since frequent fragments appear early.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the binary ``texts``, which must not be null."""
        fragments, text_offsets = _split_into_fragments(texts.to_pylist())
        dict_encoded = fragments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_pylist()
        ids = list(map(self._known.get, distinct))
        cache_misses = [i for i, packed_ids in enumerate(ids) if packed_ids is None]
        for i, packed_ids in zip(
            cache_misses, self._encode([distinct[i] for i in cache_misses]), strict=True
        ):
            ids[i] = packed_ids
        cacheable = (
            i for i in cache_misses if len(distinct[i]) <= _MAX_CACHED_FRAGMENT_BYTES
        )
        for i in islice(cacheable, _MAX_CACHED_FRAGMENTS - len(self._known)):
            self._known[distinct[i]] = ids[i]

        _, offsets, content = (
            pa.array(ids, pa.large_binary()).take(dict_encoded.indices).buffers()
        )
        starts = np.frombuffer(offsets, np.int64)[text_offsets] // TOKEN_DTYPE.itemsize
        tokens = np.frombuffer(content, np.int32, starts[-1])
        return pa.ListArray.from_arrays(starts.astype(np.int32), tokens)


def join_fragment_runs(fragments: list[bytes]) -> Iterator[str]:
    """Yield ``fragments`` in short runs, joined only where the pattern is guaranteed to split."""
    first_bytes, second_bytes = (
        np.array(fragments, "S2").view(np.uint8).reshape(-1, 2).T
    )
    is_run_start = ~((first_bytes == ord(" ")) & _IS_VISIBLE[second_bytes])
    is_run_start[::_FRAGMENTS_PER_RUN] = True
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start).tolist(), len(fragments)]
    ):
        yield b"".join(fragments[start:stop]).decode()


def split_ids_by_fragment(
    fragments: list[bytes], ids: np.ndarray, token_lengths: np.ndarray
) -> list[bytes]:
    """Split concatenated ``ids`` into one packed buffer per fragment, using token byte lengths."""
    token_ends = np.cumsum(token_lengths[ids])
    fragment_ends = np.cumsum(
        np.fromiter(map(len, fragments), np.int64, len(fragments))
    )
    stops = (
        np.searchsorted(token_ends, fragment_ends, side="right") * TOKEN_DTYPE.itemsize
    ).tolist()
    packed_ids = ids.astype(TOKEN_DTYPE).tobytes()
    return [packed_ids[start:stop] for start, stop in zip([0, *stops], stops)]


def _split_into_fragments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the fragments of all texts, and each text's offsets into it."""
    content = b"".join(texts)
    prev_bytes = np.frombuffer(content, np.uint8)[:-1]
    text_offsets = np.cumsum([0, *map(len, texts)])

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    # The last space or line break before a visible character of the same text starts a word.
    precedes_visible = _byte_mask(content, _IS_VISIBLE)[1:] & ~is_boundary[1:-1]
    line_breaks = precedes_visible & (prev_bytes == ord("\n"))
    is_boundary[:-2] |= line_breaks | (precedes_visible & (prev_bytes == ord(" ")))
    letter_run_ends = (
        _byte_mask(content, _IS_LETTER)[:-1] & _byte_mask(content, _IS_OTHER_ASCII)[1:]
    )
    is_boundary[1:-1] |= line_breaks | letter_run_ends

    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return fragments, np.searchsorted(offsets, text_offsets)


def _byte_mask(content: bytes, lookup_table: np.ndarray) -> np.ndarray:
    return np.frombuffer(content.translate(lookup_table.tobytes()), bool)
