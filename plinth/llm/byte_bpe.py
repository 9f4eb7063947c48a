"""Byte-level BPE encoding and decoding in SQL, run by an embedded DuckDB in each partition.

``ranks_path`` is a file that every executor can read, with one base64 token and its rank per line.
Token ids match tiktoken's, without special tokens. All three operators treat null text as empty,
keep duplicate rows and null ids, ignore other columns, and return an empty result for empty input.
All merges are applied by ``ENCODE_SQL``; long words are passed to it in windows.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.bpe_windows import WINDOW_BYTES, encode_in_windows
from plinth.llm.expressions import select_utf8_bytes
from plinth.llm.fragments import SPLIT_PATTERN, FragmentEncoder, split_ids_by_fragment
from plinth.llm.tasks import Batches, map_batches, positions_within, slice_batches

# Two tokens can merge if their concatenation is a token. Its id doubles as the merge rank.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row holds a token, its byte range (start to stop) and the id of the next token. Each
# iteration merges one pair per word: it drops the left row, replaces the right row with the merged
# token, and updates the preceding row's next token. A word is done when no pair can be merged.
ENCODE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_middle THEN pair_token ELSE token END,
        CASE WHEN stop = pair_start THEN pair_token ELSE following END,
        pair_token IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min(merged) AS pair_token,
            arg_min(start, (merged::BIGINT << 32) + start) AS pair_start,
            arg_min(stop, (merged::BIGINT << 32) + start) AS pair_middle
        FROM tokens JOIN merges USING (token, following)
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS content, count(*) AS known
FROM text_tokens JOIN vocabulary USING (id)
GROUP BY text
"""

_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    # The queries put the smaller join side last; the optimizer can't estimate recursive CTE sizes.
    "disabled_optimizers": "join_order,build_side_probe_side",
}
_WORDS_PER_QUERY = 32_768
_WINDOWS_PER_QUERY = 4_096
_TOKENS_PER_QUERY = 1 << 18


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row of ``docs``."""

    def encode(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            yield batch["doc_id"], _get_codec(ranks_path).encode(batch["text"])

    return map_batches(select_utf8_bytes(docs), encode, "doc_id long, ids array<int>")


def decode_token_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids`` for each row.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """

    def decode(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "ids"):
            yield batch["doc_id"], _get_codec(ranks_path).decode(batch["ids"])

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode each row in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""

    def encode_and_decode(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            ids = _get_codec(ranks_path).encode(batch["text"])
            yield batch["doc_id"], ids, _get_codec(ranks_path).decode(ids)

    schema = "doc_id long, ids array<int>, decoded binary"
    return map_batches(select_utf8_bytes(docs), encode_and_decode, schema)


class _Codec:
    """BPE encoder and decoder for one vocabulary, backed by a worker-local in-memory database."""

    def __init__(self, ranks_path: str):
        entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        ids = np.array(list(self._ranks.values()), np.int32)
        self._token_lengths = np.zeros(ids.max() + 1, np.int64)
        self._token_lengths[ids] = list(map(len, self._ranks))

        self._database = duckdb.connect(config=_SETTINGS)
        vocabulary = pa.table(
            {"id": ids, "hex": [token.hex() for token in self._ranks]}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(MERGE_TABLE_SQL)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = FragmentEncoder(self._encode_fragments)

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of token ids to bytes."""
        decoded = []
        for batch in slice_batches(
            [pa.record_batch({"ids": ids})], "ids", _TOKENS_PER_QUERY
        ):
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            result = self._query(
                DECODE_SQL,
                "text_tokens",
                text=np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                position=np.arange(lengths.sum(), dtype=np.int32),
                id=batch["ids"].flatten(),
            )
            contents = [None if length else b"" for length in lengths]
            for row in result.to_pylist():
                if row["known"] == lengths[row["text"]]:
                    contents[row["text"]] = row["content"]
            decoded += contents
        return decoded

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        words = [
            word.encode()
            for fragment in fragments
            for word in self._split(fragment.decode())
        ]
        ids = [
            self._encode_words(words[start : start + _WORDS_PER_QUERY])
            for start in range(0, len(words), _WORDS_PER_QUERY)
        ]
        return (
            split_ids_by_fragment(fragments, np.concatenate(ids), self._token_lengths)
            if ids
            else []
        )

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        """Return the token ids of all ``words``, concatenated in input order."""
        word_indices = []
        ids = []
        short_indices = []
        long_indices = []
        for i, word in enumerate(words):
            if word in self._ranks:
                word_indices.append(i)
                ids.append(self._ranks[word])
            else:
                (short_indices if len(word) <= WINDOW_BYTES else long_indices).append(i)
        long_word_tokens = encode_in_windows(
            [words[i] for i in long_indices], self._contract_windows
        )
        for i, tokens in zip(long_indices, long_word_tokens):
            word_indices += [i] * len(tokens)
            ids += map(self._ranks.get, tokens)

        positions, merged_ids = self._contract([words[i] for i in short_indices])
        word_indices = np.concatenate(
            [
                np.array(word_indices, np.int32),
                np.array(short_indices, np.int32)[positions],
            ]
        )
        ids = np.concatenate([np.array(ids, np.int32), merged_ids])
        return ids[np.argsort(word_indices, kind="stable")]

    def _contract_windows(self, windows: list[bytes]) -> list[list[bytes]]:
        tokens = [[] for _ in windows]
        for start in range(0, len(windows), _WINDOWS_PER_QUERY):
            positions, ids = self._contract(windows[start : start + _WINDOWS_PER_QUERY])
            for position, rank in zip(positions.tolist(), ids.tolist()):
                tokens[start + position].append(self._tokens[rank])
        return tokens

    def _contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to ``words`` and return each token's word index and id, in order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        result = self._query(
            ENCODE_SQL,
            "word_bytes",
            word=np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            start=np.arange(len(tokens), dtype=np.int32),
            token=tokens,
            following=np.roll(np.where(positions_within(lengths) == 0, -1, tokens), -1),
        )
        return result["word"].to_numpy(), result["token"].to_numpy()

    def _query(self, sql: str, view: str, **columns) -> pa.Table:
        self._database.register(view, pa.table(columns))
        try:
            return pa.table(self._database.sql(sql))
        finally:
            self._database.unregister(view)


@lru_cache(maxsize=1)
def _get_codec(ranks_path: str) -> _Codec:
    return _Codec(ranks_path)
