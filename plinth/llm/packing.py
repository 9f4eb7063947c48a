"""Online, bounded-space best-fit packing of tokenised documents into training sequences.

Each partition keeps a fixed number of windows (bins) open. A document goes into the best-fitting
window; if none has enough space, the fullest is emitted. Windows still open at the end of a
partition are merged with those from other partitions.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, count, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plinth.llm.expressions import select_utf8_bytes
from plinth.llm.fragments import (
    TOKEN_DTYPE,
    FragmentEncoder,
    join_fragment_runs,
    split_ids_by_fragment,
)
from plinth.llm.tasks import Batches, groups, map_batches, slice_batches
from plinth.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, leftover boolean"
)
# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 32
_PARTITIONS_PER_MERGE = 8
_WINDOWS_PER_BATCH = 256


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class _Window:
    sequence_id: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    leftover: bool = False

    def fill(self, piece: _Piece) -> _Piece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder if len(remainder.ids) else None


_remaining_capacity = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document, the document's token count ``doc_tokens``, the assigned ``sequence_id`` and
    ``offset``, and the token ``ids`` as little-endian 32-bit integers. Sequence ids are unique but
    not consecutive.

    A document is split only if it exceeds ``capacity``, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens. At most one sequence per merge group of eight
    partitions can exceed that limit. Ties between equally full windows go to the older one.

    ``tokenizer_path`` must be a byte-level BPE file readable by every executor. Special tokens in
    the input are encoded as ordinary text. Null or empty text yields only ``eos_id``. All rows are
    packed, including duplicates and null ids; other columns are ignored. Windows are materialized
    before merging so that executor loss cannot make the two steps inconsistent. Empty input
    produces empty output.
    """
    if not 0 <= max_padding < capacity or open_windows < 1:
        raise ValueError("Packing needs an open window, and less padding than capacity")

    def tokenise(batches: Batches) -> Iterator[_Piece]:
        encode = _load_encoder(tokenizer_path)
        for batch in slice_batches(batches, "text"):
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = np.append(tokens.values.to_numpy(), eos_id).astype(TOKEN_DTYPE)
                yield _Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        empty_windows = (
            _Window(sequence_id, capacity) for sequence_id in count(first_id)
        )
        return _to_column_batches(
            _pack_best_fit(
                tokenise(batches), empty_windows, capacity, open_windows, max_padding
            )
        )

    def merge_leftovers(batches: Batches) -> Iterator[tuple]:
        for _, group_batches in groups(batches, "merge"):
            yield from _to_column_batches(
                _merge_windows(_rebuild_windows(group_batches, capacity), max_padding)
            )

    packed = materialize(
        map_batches(select_utf8_bytes(docs), pack_partition, _PIECE_SCHEMA), "windows"
    )
    partition_id = F.shiftright("sequence_id", _SEQUENCE_BITS)
    leftovers = (
        packed.filter("leftover")
        .withColumn("merge", F.floor(partition_id / _PARTITIONS_PER_MERGE))
        .repartition("merge")
        .sortWithinPartitions("sequence_id", "offset")
    )
    merged = map_batches(leftovers, merge_leftovers, _PIECE_SCHEMA)
    return packed.filter("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids`` for each sequence.

    The ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    length = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.rpad(
        concatenated,
        padded_bytes.cast("int"),
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _pack_best_fit(
    documents: Iterable[_Piece],
    empty_windows: Iterator[_Window],
    capacity: int,
    open_windows: int,
    max_padding: int,
) -> Iterator[_Window]:
    sorted_windows: list[_Window] = []
    for piece in documents:
        while piece:
            best_fit_idx = bisect_left(
                sorted_windows, len(piece.ids), key=_remaining_capacity
            )
            if best_fit_idx < len(sorted_windows):
                window = sorted_windows.pop(best_fit_idx)
            elif len(piece.ids) >= capacity or len(sorted_windows) < open_windows:
                window = next(empty_windows)
            elif sorted_windows[0].room > max_padding:
                window = sorted_windows.pop(0)
            else:
                yield sorted_windows.pop(0)
                window = next(empty_windows)
            piece = window.fill(piece)
            if window.room:
                insort(sorted_windows, window, key=_remaining_capacity)
            else:
                yield window
    for window in sorted_windows:
        window.leftover = True
        yield window


def _merge_windows(leftovers: Iterable[_Window], max_padding: int) -> Iterator[_Window]:
    """Reduce padding by moving pieces from the emptiest windows into the fullest."""
    pending = deque(sorted(leftovers, key=_remaining_capacity))
    while pending:
        target = pending.popleft()
        while pending and target.room > max_padding:
            source = pending[-1]
            piece = source.pieces.pop()
            source.room += len(piece.ids)
            if remainder := target.fill(piece):
                source.fill(remainder)
            if not source.pieces:
                pending.pop()
        yield target


def _rebuild_windows(batches: Batches, capacity: int) -> Iterator[_Window]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for sequence_id, pieces in groupby(rows, itemgetter("sequence_id")):
        window = _Window(sequence_id, capacity)
        for row in pieces:
            ids = np.frombuffer(row["ids"], TOKEN_DTYPE)
            window.fill(_Piece(row["doc_id"], row["doc_tokens"], row["start"], ids))
        yield window


def _to_column_batches(windows: Iterator[_Window]) -> Iterator[tuple]:
    while rows := [
        row for window in islice(windows, _WINDOWS_PER_BATCH) for row in _rows(window)
    ]:
        yield tuple(zip(*rows))


def _rows(window: _Window) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in window.pieces:
        location = window.sequence_id, offset
        yield doc_id, start, len(
            ids
        ), doc_tokens, *location, ids.tobytes(), window.leftover
        offset += len(ids)


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> FragmentEncoder:
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level vocabulary represents each byte as one character.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_lengths = np.fromiter(map(len, tokens), np.int64)

    def encode(fragments: list[bytes]) -> list[bytes]:
        ids = []
        for run in join_fragment_runs(fragments):
            ids += tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
        return split_ids_by_fragment(fragments, np.array(ids, np.int64), token_lengths)

    return FragmentEncoder(encode)
