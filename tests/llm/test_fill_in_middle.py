"""Tests that fill-in-the-middle (FIM) examples match string slicing and round-trip losslessly."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plinth.llm.fill_in_middle import (
    MultibyteIndex,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import (
    documents,
    sorted_rows,
    get_physical_plan,
    generate_prose,
    with_edge_case_rows,
)


def reference_example(
    doc_id,
    text,
    seed=1,
    fim_percent=90,
    spm_percent=20,
    sentinels=("<P>", "<S>", "<M>"),
):
    text, (prefix_token, suffix_token, middle_token) = text or "", sentinels
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_hash_a, split_hash_b, fim_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or fim_hash % 100 >= fim_percent
    ):
        return doc_id, len(text), "plain", None, None, None, None, text, text
    start, stop = sorted(
        split_hash % (len(text) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix = text[:start]
    middle = text[start:stop]
    suffix = text[stop:]
    form = "psm"
    context = prefix_token + prefix + suffix_token + suffix
    if form_hash % 100 < spm_percent:
        form = "spm"
        context = suffix_token + suffix + prefix_token + prefix
    lengths = len(prefix), len(middle), len(prefix.encode()), len(middle.encode())
    return doc_id, len(text), form, *lengths, context + middle_token + middle, text


def with_restored(examples_df, *sentinels):
    return examples_df.withColumn(
        "back", restore_text(F.col("output"), F.col("form"), *sentinels)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()
    assert len(index) == sum(not character.isascii() for character in text)


def test_examples_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("a<PSM>é漢🎉\n", k=rng.randint(1, 12))) for _ in range(1500)
    ]
    long_texts = [
        generate_prose(1, 400_000, "aeßéकि🎉"),
        "x" * 5_000_000,
        generate_prose(2, 1000),
    ]
    rows = [
        *with_edge_case_rows([*random_texts, *long_texts, "a <M> b"]),
        (-(2**63), "né"),
        (2**63 - 1, "né"),
    ]
    examples_df = with_restored(fill_in_middle(documents(spark, rows)))
    actual = sorted_rows(examples_df.collect())
    assert actual == sorted_rows(reference_example(*row) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in actual
    }
    assert "Exchange" not in get_physical_plan(examples_df)


def test_rates_seed_and_sentinels_are_configurable(spark):
    sentinels = "<|fim_prefix|>", "<|fim_suffix|>", "«middle»"
    rows = [(n, f"<P>{generate_prose(n, 9, 'aéb')}") for n in range(200)] + [
        (200, "a «middle» b")
    ]
    examples_df = fill_in_middle(
        documents(spark, rows), 50, 70, 7, Sentinels(*sentinels)
    )
    assert sorted_rows(
        with_restored(examples_df, Sentinels(*sentinels)).collect()
    ) == sorted_rows(reference_example(*row, 7, 50, 70, sentinels) for row in rows)


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>"), ("", "b", "c"), ("ab", "bc", "d"), ("##",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="two ways"):
        Sentinels(*marks)


def test_handles_empty_input_null_text_and_invalid_utf8(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    assert fill_in_middle(documents(spark, [(1, None)])).collect() == [
        reference_example(1, "")[:-1]
    ]
    # This text is deliberately not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = reference_example(1, "a\N{REPLACEMENT CHARACTER}b")
    assert with_restored(fill_in_middle(invalid_utf8_df)).first() == expected
