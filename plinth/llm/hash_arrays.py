"""Counts keyed by 64-bit hash, kept as sorted arrays in shared storage and memory-mapped."""

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from plinth.llm.hashing import group_by_hash, hash_sequences
from plinth.llm.tasks import find_run_starts


class Shard(NamedTuple):
    """Sorted hashes whose low bits index a column of ``counts``.

    Counts are dictionary-encoded because they have few distinct values.
    """

    entries: np.ndarray
    counts: np.ndarray

    @property
    def column_mask(self) -> np.uint64:
        """Bitmask that extracts the column index from an entry."""
        return np.uint64((1 << self.counts.shape[1].bit_length()) - 1)

    def first_counts(self) -> np.ndarray:
        """Return the first count of every entry."""
        return self.counts[0, self.entries & self.column_mask]


@dataclass(frozen=True)
class ShardedHashCounts:
    """Stores ``width`` counts per hash, sharded into files by the hash's top ``shard_bits`` bits.

    If the folder is mounted, workers memory-map the files in place, so those on the same host share
    pages. For any other storage, each executor first downloads the files it needs.
    """

    folder: str
    shard_bits: int
    width: int

    def spans(
        self, hashes: np.ndarray, bits: int | None = None
    ) -> list[tuple[int, slice]]:
        """Partition sorted ``hashes`` by shard, or by top ``bits``, into (prefix, slice) pairs."""
        shard_ids = hashes >> np.uint64(64 - (bits or self.shard_bits))
        bounds = pairwise([*find_run_starts(shard_ids), len(hashes)])
        return [(int(shard_ids[start]), slice(start, stop)) for start, stop in bounds]

    def write(self, shard_id: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard atomically. Idempotent: a retried task writes the same bytes."""
        digests = hash_sequences(counts)
        distinct_digests = np.sort(np.unique_counts(digests).values)
        column_indices = np.searchsorted(distinct_digests, digests)
        source_indices = np.empty(len(distinct_digests), np.int64)
        source_indices[column_indices] = np.arange(len(column_indices))
        shard = Shard(hashes << np.uint64(self.shard_bits), counts[:, source_indices])
        entries = np.sort(
            shard.entries & ~shard.column_mask | column_indices.astype(np.uint64)
        )

        filesystem, path = _locate(self._path(shard_id))
        filesystem.create_dir(os.path.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as file:
            for array in np.int64(len(entries)), entries, shard.counts:
                file.write(array.tobytes())
        filesystem.move(temp_path, path)

    def read(self, shard_id: int) -> Shard:
        """Return a shard's arrays as views of its memory-mapped file."""
        content = _memory_map_array(self._path(shard_id))
        entries = content[1 : 1 + content[0]]
        counts = content[1 + content[0] :]
        return Shard(entries.view(np.uint64), counts.reshape(self.width, -1))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of counts per hash, with zeros for hashes that are not stored."""
        distinct_hashes, order, starts = group_by_hash(hashes)
        result = np.zeros((self.width, len(distinct_hashes)), np.int64)
        for shard_id, span in self.spans(distinct_hashes):
            entries, counts = shard = self.read(shard_id)
            if len(entries):
                keys = (
                    distinct_hashes[span] << np.uint64(self.shard_bits)
                    & ~shard.column_mask
                )
                column_indices = (
                    entries.take(np.searchsorted(entries, keys), mode="clip") ^ keys
                )
                is_match = column_indices <= shard.column_mask
                result[:, span] = (
                    counts.take(column_indices.view(np.int64), axis=1, mode="clip")
                    * is_match
                )
        inverse = np.empty_like(order)
        inverse[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(order))
        )
        return result.take(inverse, axis=1)

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:06d}"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@lru_cache(maxsize=1 << 15)
def _memory_map_array(path: str) -> np.ndarray:
    filesystem, local_path = _locate(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        remote_path = local_path
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), xxh3_128_hexdigest(path.encode())
        )
        if not os.path.exists(local_path):
            temp_path = f"{local_path}.{uuid.uuid4().hex}.draft"
            fs.copy_files(remote_path, temp_path, source_filesystem=filesystem)
            os.replace(temp_path, local_path)
    with pa.memory_map(local_path) as file:
        return np.frombuffer(file.read_buffer(), np.int64)
