"""Tests for language identification on held-out documents and rejection of low-margin results."""

from statistics import fmean

import pytest

from plinth.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.builders import collect_by_key
from tests.llm.corpus import documents, sorted_rows, generate_prose, with_edge_case_rows

# Three synthetic languages with mostly overlapping alphabets.
LETTERS = {"xa": "etaoinshr", "xb": "etaoinsdl", "xc": "etaoinséç"}


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    rows = [
        (n, generate_prose(n, 150, LETTERS[lang]), lang)
        for n in range(20)
        for lang in LETTERS
    ]
    rows += [
        (90, "unlabelled words", None),
        (91, None, "xd"),
        (92, "123", "xe"),
        (None, "x", "xa"),
    ]
    return fit_dictionaries(documents(spark, rows), max_passages=60)


def test_dictionaries_have_bounded_size_and_require_letters(dictionaries):
    assert dictionaries.keys() == LETTERS.keys()
    assert all(
        10_000 < len(content.decode()) <= 60 * 257 for content in dictionaries.values()
    )


def test_duplicate_texts_do_not_change_dictionaries(spark):
    rows = [(n, generate_prose(n, 40), "xa") for n in range(300)]
    duplicates = [(1000 + n, rows[0][1], "xa") for n in range(5000)] + [rows[1]] * 5000
    expected = fit_dictionaries(documents(spark, rows), max_passages=30)
    assert (
        fit_dictionaries(documents(spark, rows + duplicates), max_passages=30)
        == expected
    )


def test_identifies_held_out_documents_from_full_text(spark, dictionaries):
    rows = [
        (lang, generate_prose(n, 30, LETTERS[lang]))
        for n in range(50, 70)
        for lang in LETTERS
    ]
    rows.append(
        (
            "xb",
            generate_prose(1, 5000, LETTERS["xa"])
            + generate_prose(2, 60_000, LETTERS["xb"]),
        )
    )
    docs_df = documents(
        spark, [(n, text, "misleading") for n, (_, text) in enumerate(rows)]
    )
    predictions = collect_by_key(
        identify_languages(docs_df, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert predictions == {n: (lang, False) for n, (lang, _) in enumerate(rows)}


def test_identifies_most_three_word_texts(spark, dictionaries):
    rows = [
        (lang, generate_prose(n, 3, LETTERS[lang]))
        for n in range(100, 200)
        for lang in LETTERS
    ]
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(rows)])
    predictions = collect_by_key(
        identify_languages(docs_df, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert (
        fmean(predictions[n] == (lang, False) for n, (lang, _) in enumerate(rows))
        >= 0.95
    )


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    rows = with_edge_case_rows([generate_prose(99, 40), "12 + 3 🎉", "ωψχ"])
    docs_df = documents(spark, rows)
    predictions = identify_languages(docs_df, dictionaries).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, True)} == {
        1,
        3,
        4,
        5,
    }
    assert (2, "xa", 0, True) in predictions

    identified_df = drop_unidentified(docs_df.filter("doc_id < 6"), dictionaries)
    assert sorted_rows(identified_df.collect()) == sorted_rows(
        docs_df.filter("doc_id = 0").collect()
    )


def test_handles_zero_one_and_too_many_languages(spark, dictionaries):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, generate_prose(9, 50), "xa"), (2, "b", "xb")])
    assert fit_dictionaries(empty_df) == {}
    assert identify_languages(empty_df, dictionaries).isEmpty()
    assert identify_languages(docs_df, {}).first() == (1, "und", 0, True)
    assert not identify_languages(docs_df, {"xa": dictionaries["xa"]}).first().rejected
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(docs_df, max_languages=1)
