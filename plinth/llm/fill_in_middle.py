"""Fill-in-the-middle examples (Bavarian et al., 2022): a text's middle is moved to its end.

Split points are sampled in code points so they never fall inside a character, but texts are stored
and sliced as UTF-8. A sparse index of multibyte characters converts the offsets without decoding.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.expressions import select_utf8_bytes
from plinth.llm.tasks import Batches, get_bytes_and_offsets, map_batches, slice_batches

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_EXAMPLE_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
    "prefix_bytes long, middle_bytes long, output string"
)
# The smallest lead byte of a two-, three- and four-byte UTF-8 character.
_LEAD_BYTES = (0xC0, 0xE0, 0xF0)


@dataclass(frozen=True)
class Sentinels:
    """Start markers for the three segments. None may contain or overlap another, or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        nested = any(left in right for left, right in permutations(markers, 2))
        overlapping = any(
            left.endswith(right[:size])
            for left, right in product(markers, markers)
            for size in range(1, len(right))
        )
        if nested or overlapping:
            raise ValueError(
                f"With the sentinels {markers}, an example could be read in two ways"
            )


class MultibyteIndex:
    """Sparse index of the positions and extra bytes of multibyte characters in valid UTF-8.

    Between multibyte characters, byte and code point offsets differ by a constant, so a conversion
    takes one binary search and one addition. The index is empty for ASCII text.
    """

    def __init__(self, utf8: np.ndarray):
        self._byte_positions = np.flatnonzero(utf8 >= _LEAD_BYTES[0])
        extra_bytes = np.searchsorted(
            _LEAD_BYTES, utf8[self._byte_positions], side="right"
        )
        self._excess_before = np.concatenate([[0], np.cumsum(extra_bytes)])
        self._char_positions = self._byte_positions - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._byte_positions)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._char_positions, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess_before[np.searchsorted(self._byte_positions, byte_offsets)]
        )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return ``doc_id``, the code point count ``n``, ``form`` and ``output`` for each document.

    About ``percent`` percent of the texts are split at two uniformly sampled points and reordered
    as prefix, suffix, middle (``psm``), or in ``suffix_first_percent`` percent of those cases as
    suffix, prefix, middle (``spm``). ``prefix_chars``, ``middle_chars``, ``prefix_bytes`` and
    ``middle_bytes`` hold the segment lengths. If the split points are equal, the middle is empty.

    The other texts stay ``plain``, with null segment lengths, as does any text that is null, empty
    or contains a sentinel. Texts are never truncated; invalid UTF-8 bytes are replaced.

    Sampling uses the SHA-256 of ``seed`` and ``doc_id``, so duplicate rows, task retries and reruns
    produce the same example; change the seed for a new epoch. A null id is hashed as an empty
    string. Other columns are ignored, and empty input returns an empty result.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_split_hash, second_split_hash, selection_hash, order_hash = (
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    prepared_df = select_utf8_bytes(docs).withColumns(
        {
            "first_cut": first_split_hash,
            "second_cut": second_split_hash,
            "chosen": selection_hash % 100 < percent,
            "suffix_first": order_hash % 100 < suffix_first_percent,
        }
    )

    def transform_batches(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            yield batch["doc_id"], *_build_examples(batch, sentinels)

    return map_batches(prepared_df, transform_batches, _EXAMPLE_SCHEMA)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text of an example from its ``output`` and ``form``."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix_marker, suffix_marker, middle_marker = astuple(sentinels)
    middle = F.substring_index(output, middle_marker, -1)
    is_psm = form == PREFIX_FIRST
    prefix = F.when(is_psm, extract_between(prefix_marker, suffix_marker)).otherwise(
        extract_between(prefix_marker, middle_marker)
    )
    suffix = F.when(is_psm, extract_between(suffix_marker, middle_marker)).otherwise(
        extract_between(suffix_marker, prefix_marker)
    )
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def _build_examples(batch: pa.RecordBatch, sentinels: Sentinels) -> tuple:
    """Build all output columns except ``doc_id``. Texts share one contiguous buffer and index."""
    texts = batch["text"]
    utf8, byte_offsets = get_bytes_and_offsets(texts)
    index = MultibyteIndex(utf8)
    char_offsets = index.to_chars(byte_offsets)
    num_chars = np.diff(char_offsets)
    split_hashes = np.array(
        [batch["first_cut"].to_numpy(), batch["second_cut"].to_numpy()]
    )
    split_points = np.sort(split_hashes % (num_chars + 1), axis=0)
    starts = np.vstack(
        [byte_offsets[:-1], index.to_bytes(char_offsets[:-1] + split_points)]
    )

    segment_offsets = np.append(starts.T, byte_offsets[-1]).astype(byte_offsets.dtype)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(utf8)]
    segments = pa.Array.from_buffers(texts.type, starts.size, buffers)
    prefix, middle, suffix = (
        segments.take(np.arange(i, starts.size, 3)) for i in range(3)
    )

    is_plain = (num_chars == 0) | ~batch["chosen"].to_numpy(zero_copy_only=False)
    for marker in astuple(sentinels):
        is_plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    suffix_first = batch["suffix_first"].to_numpy(zero_copy_only=False)
    prefix_marker, suffix_marker, middle_marker, separator = (
        pa.scalar(marker.encode(), texts.type) for marker in (*astuple(sentinels), "")
    )
    spm_psm_pairs = zip(
        (suffix_marker, suffix, prefix_marker, prefix),
        (prefix_marker, prefix, suffix_marker, suffix),
    )
    context = (pc.if_else(suffix_first, *pair) for pair in spm_psm_pairs)
    reordered = pc.binary_join_element_wise(*context, middle_marker, middle, separator)
    output = pc.if_else(is_plain, texts, reordered)

    form = np.where(is_plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    segment_lengths = np.vstack(
        [np.diff(split_points, axis=0, prepend=0), np.diff(starts, axis=0)]
    )
    return (
        num_chars,
        form,
        *(pa.array(lengths, mask=is_plain) for lengths in segment_lengths),
        output.cast(pa.string()),
    )
