"""Aggregation of n-gram counts through Spark's shuffle, using compressed blocks.

A count matrix has one column per n-gram: its ``n`` word ids followed by its counts. Counts are
pre-aggregated before the shuffle, so frequent n-grams do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.hash_arrays import ShardedHashCounts
from plinth.llm.hashing import group_by_hash, hash_sequences, sort_with_indices
from plinth.llm.tasks import Batches, groups, map_batches
from plinth.session import shuffle_partitions

BLOCK_SCHEMA = "shard int, size int, planes array<binary>"

_NGRAMS_PER_BATCH = 1 << 20
# Splitting a count matrix on more than this many bits at once costs more than an extra shuffle.
_BITS_PER_HOP = 10


@dataclass(frozen=True)
class NgramCounter:
    """Counts n-grams of ``n`` words for the shards of ``arrays``, with ``width`` counts each."""

    arrays: ShardedHashCounts
    n: int
    width: int

    def hashes(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Hash each n-gram, with every word contributing some bits of the shard id.

        The shards therefore form a grid. N-grams that share a frequent word are spread over a whole
        plane of the grid, and the lower-order n-grams of one shard fall into a few large blocks.
        """
        shard_bits = self.arrays.shard_bits
        shards = np.zeros(len(words[0]), np.int64)
        for position, word_ids in enumerate(words):
            word_bits = len(range(position, shard_bits, self.n))
            shards = (shards << word_bits) | (word_ids & ((1 << word_bits) - 1))
        return (shards.view(np.uint64) << (64 - shard_bits)) | (
            hash_sequences(words) >> shard_bits
        )

    def lookup(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Return the stored counts, with one column per n-gram."""
        return self.arrays.lookup(self.hashes(words))

    def summed(self, count_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum counts by n-gram, returning the sorted hashes and the aggregated count matrix."""
        hashes, order, starts = group_by_hash(self.hashes(count_matrix[: self.n]))
        sums = np.zeros((len(count_matrix), len(starts)), np.int64)
        count_matrix[: self.n].take(
            order.take(starts), axis=1, out=sums[: self.n], mode="clip"
        )
        for counts, totals in zip(count_matrix[self.n :], sums[self.n :]):
            if counts.any():
                np.add.reduceat(counts.take(order), starts, out=totals)
        return hashes, sums

    def blocks(
        self, count_matrix: np.ndarray, prefix_bits: int | None = None
    ) -> Iterator[tuple]:
        """Aggregate ``count_matrix`` and yield its per-shard blocks as ``BLOCK_SCHEMA`` columns.

        If ``prefix_bits`` is set, blocks are keyed by only that many leading bits of the shard id.
        """
        hashes, sums = self.summed(count_matrix)
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = [
            (
                shard,
                span.stop - span.start,
                _encode_byte_planes(sums[:, span], compress),
            )
            for shard, span in self.arrays.spans(hashes, prefix_bits)
        ]
        if rows:
            yield tuple(zip(*rows))

    def route(
        self, df: DataFrame, count_fn: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply ``count_fn`` to each partition of ``df`` and return the counts as per-shard blocks.

        The numbers of count matrices and shards both grow with the corpus, so one block per pair
        would scale quadratically. Instead, each hop partitions by a longer prefix of the shard id.
        """
        num_hops = -(-self.arrays.shard_bits // _BITS_PER_HOP)
        prefix_lengths = [
            self.arrays.shard_bits * hop // num_hops for hop in range(1, num_hops + 1)
        ]

        def count_partition(batches: Batches) -> Iterator[tuple]:
            for count_matrix in count_fn(batches):
                yield from self.blocks(count_matrix, prefix_lengths[0])

        blocks = map_batches(df, count_partition, BLOCK_SCHEMA)
        for input_bits, output_bits in pairwise(prefix_lengths):
            blocks = self._relay(blocks, input_bits, output_bits)
        return blocks

    def reduce(
        self,
        blocks: DataFrame,
        finish_fn: Callable[[int, np.ndarray, np.ndarray], Iterable[tuple]],
    ) -> DataFrame:
        """Return the blocks ``finish_fn`` yields for each shard's id, hashes and summed counts."""

        def reduce_partition(batches: Batches) -> Iterator[tuple]:
            for shard, shard_batches in groups(batches, "shard"):
                yield from finish_fn(shard, *self._total(shard_batches))

        spark = blocks.sparkSession
        num_shards = 1 << self.arrays.shard_bits
        # Add an empty block per shard so that finish_fn also runs for shards with no data.
        empty_blocks = spark.range(num_shards, numPartitions=1).selectExpr(
            "int(id)", "0", "array()"
        )
        by_shard = (
            blocks.union(empty_blocks)
            .repartitionById(min(num_shards, shuffle_partitions(spark)), "shard")
            .sortWithinPartitions("shard")
        )
        return map_batches(by_shard, reduce_partition, BLOCK_SCHEMA)

    def _relay(self, blocks: DataFrame, input_bits: int, output_bits: int) -> DataFrame:
        """Shuffle blocks by their ``input_bits`` shard prefix and split them by ``output_bits``."""

        def split_blocks(batches: Batches) -> Iterator[tuple]:
            for _, shard_batches in groups(batches, "shard"):
                buffer, num_buffered = [], 0
                for count_matrix in self._tallies(shard_batches):
                    if num_buffered >= _NGRAMS_PER_BATCH:
                        yield from self.blocks(np.hstack(buffer), output_bits)
                        buffer, num_buffered = [], 0
                    buffer.append(count_matrix)
                    num_buffered += count_matrix.shape[1]
                yield from self.blocks(np.hstack(buffer), output_bits)

        # Salt each shard prefix by source partition id rather than by content, so a retried task
        # sends the same counts to each target partition even if it splits its blocks differently.
        num_partitions = shuffle_partitions(blocks.sparkSession)
        num_salts = max(num_partitions >> input_bits, 1)
        salted_key = F.col("shard") * num_salts + F.spark_partition_id() % num_salts
        repartitioned = blocks.withColumn("lane", salted_key).repartitionById(
            num_partitions, "lane"
        )
        return map_batches(
            repartitioned.sortWithinPartitions("shard"), split_blocks, BLOCK_SCHEMA
        )

    def _tallies(self, batches: Batches) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for size, planes in zip(
                batch["size"].to_pylist(), batch["planes"].to_pylist()
            ):
                yield _decode_byte_planes(planes, self.n + self.width, size, decompress)

    def _total(self, batches: Batches) -> tuple[np.ndarray, np.ndarray]:
        buffer, num_pending = [], 0
        for count_matrix in self._tallies(batches):
            buffer.append(count_matrix)
            num_pending += count_matrix.shape[1]
            if num_pending >= _NGRAMS_PER_BATCH:
                buffer = [self.summed(np.hstack(buffer))[1]]
                num_pending = 0
        return self.summed(np.hstack(buffer))


def _encode_byte_planes(count_matrix: np.ndarray, compress: Callable) -> list[bytes]:
    """Compress each byte plane of each row separately.

    Most bytes are zero, and sorting and delta-encoding the first row produces even more zeros.
    """
    first_row = count_matrix[0].view(np.uint64)
    _, order = sort_with_indices(first_row << (64 - int(first_row.max()).bit_length()))
    count_matrix = count_matrix.take(order, axis=1)
    count_matrix[0] = np.diff(count_matrix[0], prepend=0)
    byte_view = count_matrix.view(np.uint8).reshape(len(count_matrix), -1, 8)
    used_bits = np.bitwise_or.reduce(count_matrix, axis=1).view(np.uint8)
    return [
        compress(byte_view[plane // 8, :, plane % 8].tobytes()) if bits else b""
        for plane, bits in enumerate(used_bits.tolist())
    ]


def _decode_byte_planes(
    planes: list[bytes], num_rows: int, size: int, decompress: Callable
) -> np.ndarray:
    count_matrix = np.zeros((num_rows, size), np.int64)
    byte_view = count_matrix.view(np.uint8).reshape(num_rows, size, 8)
    for plane, compressed in enumerate(planes):
        if compressed:
            byte_view[plane // 8, :, plane % 8] = np.frombuffer(
                decompress(compressed), np.uint8
            )
    count_matrix[0] = np.cumsum(count_matrix[0])
    return count_matrix
