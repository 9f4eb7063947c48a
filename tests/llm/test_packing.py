"""Tests that sequence packing preserves token IDs and produces nearly full sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plinth.llm.fragments import get_tokenizer_path
from plinth.llm.packing import assemble_sequences, pack_documents
from plinth.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows

EOS_TOKEN_ID = 1


def pack(spark, rows, partitions=1, **options):
    docs = documents(spark, rows, partitions)
    return pack_documents(
        docs, get_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, **options
    )


def sequences_of(pieces) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def make_docs_with_lengths(*lengths: int) -> list[tuple]:
    """Return document rows with the given token counts, including the EOS token."""
    return [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)]


def test_packs_each_token_exactly_once_into_nearly_full_sequences(spark):
    rows = with_edge_case_rows(
        [
            *(generate_prose(n, n * 7 % 90) for n in range(200)),
            generate_prose(0, 30_000),
        ]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    actual, lengths = Counter(), []
    for pieces in sequences_of(
        pack(spark, rows, 4, capacity=256, open_windows=8, max_padding=4)
    ):
        *offsets, length = np.cumsum([0, *(piece.length for piece in pieces)])
        assert [piece.offset for piece in pieces] == offsets
        lengths.append(length)
        for piece in pieces:
            ids = np.frombuffer(piece.ids, "<u4").tolist()
            assert len(ids) == piece.length > 0
            indexed_tokens = enumerate(ids, piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in indexed_tokens
            )
    assert actual == expected
    assert max(lengths) == 256 and sorted(lengths)[1] >= 252


def test_fills_best_fit_window_and_emits_fullest_window(spark):
    pieces = pack(
        spark,
        make_docs_with_lengths(6, 7, 2, 5, 4),
        capacity=10,
        open_windows=2,
        max_padding=1,
    )
    lengths = [
        [piece.length for piece in sequence] for sequence in sequences_of(pieces)
    ]
    assert lengths == [[6, 4], [7, 2], [5]]


def test_merges_and_pads_partial_sequences_across_partitions(spark):
    pieces = pack(
        spark, make_docs_with_lengths(2, 2, 2), partitions=3, capacity=8, max_padding=0
    )
    (sequence,) = assemble_sequences(pieces, pad_id=0, capacity=8).collect()
    assert (sequence.n_tokens, sequence.offsets) == (6, [0, 2, 4])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [257, EOS_TOKEN_ID] * 3 + [
        0,
        0,
    ]
    assert (
        len(assemble_sequences(pieces.filter("offset < 4"), 0, 8).first().ids) == 4 * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(spark, []).isEmpty()


def test_rejects_invalid_options(spark):
    with pytest.raises(ValueError):
        pack(spark, [], capacity=8)
