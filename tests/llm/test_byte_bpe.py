"""Tests that the SQL BPE encoder matches tiktoken and round-trips losslessly."""

import base64
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.llm.bpe_windows import encode_in_windows
from plinth.llm.byte_bpe import decode_token_ids, encode_texts, round_trip
from plinth.llm.fragments import SPLIT_PATTERN, FragmentEncoder, get_tokenizer_path
from plinth.llm.queries import RANKS_FILE
from tests.builders import collect_by_key
from tests.llm.corpus import documents, sorted_rows, generate_prose, with_edge_case_rows

EDGE_CASE_CHARS = "aastlvrA1٣é漢🎉'.  \n\t\r\x0b\x1c\x7f\x85\xa0  ​　"


def tiktoken_encoder(path: str):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    encode = tiktoken_encoder(get_tokenizer_path(name))
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 40))) for _ in range(300)
    ]
    long_words = [
        letter * size for letter in "a=é " for size in (7, 127, 128, 129, 3000)
    ]
    long_words += [
        "".join(rng.choices(letters, k=20_000))
        for letters in ("etaoin", "漢字是的", "=-")
    ]
    long_words += [f"x {'=' * 200_001}", f"b{'a' * 200_000}"]
    rows = with_edge_case_rows(
        [*random_texts, *long_words, generate_prose(1, 150_000, vocabulary=40_000)]
    )
    assert sorted_rows(
        round_trip(documents(spark, rows), get_tokenizer_path(name)).collect()
    ) == (
        sorted_rows(
            (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
        )
    )


def test_fragments_split_only_at_word_boundaries():
    encode = tiktoken_encoder(get_tokenizer_path(RANKS_FILE))
    fragment_encoder = FragmentEncoder(
        lambda parts: [
            np.array(encode(part.decode()), "<u4").tobytes() for part in parts
        ]
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
    def assert_matches_tiktoken(texts):
        assert fragment_encoder(pa.array(texts, pa.binary())).to_pylist() == list(
            map(encode, texts)
        )

    assert_matches_tiktoken()


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 8), st.randoms())
def test_windowed_encoding_matches_whole_word_encoding_for_any_ranks(
    word, window_size, rng
):
    tokens = [
        bytes(ngram) for length in (2, 3, 4) for ngram in product(b"ab", repeat=length)
    ]
    ranks = {token: rank for rank, token in enumerate(rng.sample(tokens, 16))}

    def apply_merges(piece):
        parts = [bytes([byte]) for byte in piece]
        while candidates := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    actual = encode_in_windows(
        [word.encode()], lambda pieces: list(map(apply_merges, pieces)), window_size
    )
    assert actual == [apply_merges(word.encode())]


def test_invalid_token_ids_decode_to_null(spark):
    path = get_tokenizer_path(RANKS_FILE)
    encoded_df = encode_texts(documents(spark, [(1, "né")]), path)
    edge_cases_df = spark.sql(
        "VALUES (2, NULL), (3, array()), (4, array(64, NULL)), (5, array(64, -7))"
    )
    decoded = collect_by_key(
        decode_token_ids(encoded_df.union(edge_cases_df).coalesce(1), path),
        "doc_id",
        "decoded",
    )
    assert decoded == {1: "né".encode(), 2: b"", 3: b"", 4: None, 5: None}


def test_handles_empty_input_null_text_and_invalid_utf8(spark):
    path = get_tokenizer_path(RANKS_FILE)
    assert round_trip(documents(spark, []), path).isEmpty()
    assert round_trip(documents(spark, [(1, None)]), path).collect() == [(1, [], b"")]
    # This text is deliberately not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        round_trip(invalid_utf8_df, path).first().decoded
        == "a\N{REPLACEMENT CHARACTER}".encode()
    )
