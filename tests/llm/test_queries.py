"""Test the queries and the pipeline on the sample tables with production settings."""

import hashlib
import zlib
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plinth.llm import queries
from plinth.llm.fragments import get_tokenizer_path
from plinth.llm.url_filters import DEFAULT_RULES
from plinth.sources.scratch import materialize
from plinth.statements import load_statement
from tests.builders import collect_by_key, collect_rows
from tests.comparison import assert_same_rows
from tests.llm import test_byte_bpe, test_quality_rules, test_simhash, test_url_filters
from tests.llm.corpus import documents, sorted_rows, generate_prose


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    data = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "infilling_examples", "benchmark_matches"]
)
def test_query_matches_duckdb_sql(spark, sample, name):
    with duckdb.connect() as conn:
        for table in "documents", "benchmark":
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(load_statement(name)))
    assert_same_rows(getattr(queries, name)(spark, sample), expected)


def test_page_verdicts_match_brute_force(spark, sample):
    pages = pq.read_table(f"{sample}/pages.parquet").to_pydict()
    rules = queries.SITE_RULES + DEFAULT_RULES
    assert sorted_rows(queries.page_verdicts(spark, sample).collect()) == sorted_rows(
        test_url_filters.reference_verdict(*page, rules)
        for page in zip(pages["page_id"], pages["url"])
    )


def select_fold(keys, num_folds: int, fold_index: int) -> set:
    return {
        key for key in keys if zlib.crc32(str(key).encode()) % num_folds == fold_index
    }


def test_language_and_quality_accuracy_on_held_out_documents(spark, sample):
    languages = read_column_by_doc_id(sample, "documents", "lang")
    held_out_df = queries.document_languages(spark, sample).filter("held_out")
    predictions = collect_by_key(held_out_df, "doc_id", "lang_pred")
    assert fmean(languages[key] == lang for key, lang in predictions.items()) >= 0.97
    assert set(predictions) == select_fold(languages, 4, 2)

    labels = read_column_by_doc_id(sample, "labels", "quality")
    predictions = collect_by_key(
        queries.quality_scores(spark, sample).filter("held_out"), "doc_id", "predicted"
    )
    assert (
        fmean(
            labels[key] == predictions[key]
            for key in predictions.keys() & labels.keys()
        )
        >= 0.97
    )
    assert set(predictions) == select_fold(languages, 3, 1)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    rows = collect_rows(queries.document_perplexities(spark, sample))
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    assert {row["doc_id"] for row in held_out} == select_fold(
        (row["doc_id"] for row in rows), 7, 2
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, sample):
    encode = test_byte_bpe.tiktoken_encoder(get_tokenizer_path(queries.RANKS_FILE))
    expected = []
    for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items():
        contents = " ".join(map(str, encode(text))), text
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.append((doc_id, len(encode(text)), *digests))
    assert sorted(queries.token_round_trips(spark, sample).collect()) == sorted(
        expected
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample):
    rows = sorted(queries.quality_verdicts(spark, sample).collect())
    texts = read_column_by_doc_id(sample, "documents", "text")
    labels = read_column_by_doc_id(sample, "labels", "quality")
    expected = sorted(
        test_quality_rules.reference_quality_result(*document)[:7]
        for document in texts.items()
    )
    assert [row[:7] for row in rows] == expected
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert fmean(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.95


def test_packed_piece_checksums_match_token_slices(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items()
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(queries.packed_pieces(spark, sample).collect()):
        token_ids, start = tokens_by_doc[piece.doc_id], packed_counts[piece.doc_id]
        checksum = zlib.crc32(token_ids[start : start + piece.length].tobytes())
        assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
            start,
            checksum,
            len(token_ids),
        )
        assert piece.offset + piece.length <= 2048
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_near_duplicate_groups_match_brute_force(spark, sample):
    texts = read_column_by_doc_id(sample, "documents", "text")
    fingerprints = {
        doc_id: test_simhash.reference_simhash(text) for doc_id, text in texts.items()
    }
    components = test_simhash.reference_components(fingerprints)
    assert sorted(queries.near_duplicate_groups(spark, sample).collect()) == sorted(
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    )


def test_similar_embeddings_returns_nearest_neighbours_of_every_fiftieth_vector(
    spark, sample
):
    table = pq.read_table(f"{sample}/embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    unit_vectors = dict(
        zip(table["vec_id"], vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    neighbours_df = queries.similar_embeddings(spark, sample)
    actual = collect_by_key(neighbours_df, ("query_id", "rank"), "vec_id", "score")
    assert set(actual) == {
        (key, rank) for key in unit_vectors if key % 50 == 0 for rank in range(1, 6)
    }
    hits = []
    for (query_id, _), (neighbour_id, score) in actual.items():
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[neighbour_id], abs=1e-12
        )
        hits.append(
            neighbour_id
            in sorted(
                unit_vectors,
                key=lambda key: -unit_vectors[key] @ unit_vectors[query_id],
            )[1:6]
        )
    assert fmean(hits) >= 0.9


def test_detected_licences_match_notices_in_text(spark, sample):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    assert collect_by_key(
        queries.document_licences(spark, sample), "doc_id", "licences"
    ) == {
        doc_id: [
            licence
            for licence, notice in notices.items()
            if notice.lower() in text.lower()
        ]
        for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items()
    }


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    footer = generate_prose(999, 10)
    rows = [(n, generate_prose(n, 120), "xa") for n in range(40)]
    rows += [(n, generate_prose(n, 120, "etaoinsdl"), "xb") for n in range(40, 60)]
    rows += [(n, f"{generate_prose(n, 120)}\n{footer}", "xa") for n in range(60, 63)]
    rows.append((63, generate_prose(63, 300_000), "xa"))
    clean_ids = set(range(64))
    # Synthetic rows to filter out: all caps, no letters, null text, and a single-line duplicate.
    rows += [(n, generate_prose(n, 120).upper(), "xa") for n in range(100, 120)]
    rows += [
        (200, "1 2 3", None),
        (201, None, "xa"),
        (300, generate_prose(0, 120).replace("\n", " "), "xa"),
    ]
    labels = {"doc_id": [*range(50), *range(100, 110)], "quality": [1] * 50 + [0] * 10}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs_df = documents(spark, [*rows, rows[1]]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    ids_per_stage = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        ids_per_stage.append({row.doc_id for row in docs_df.collect()})
    assert ids_per_stage == [
        clean_ids | {200, 201, 300},
        clean_ids | {300},
        clean_ids | {300},
        clean_ids,
        clean_ids,
    ]
    texts = collect_by_key(stage_input_df, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, (text, _) in texts.items() if footer in text] == [62]
    assert all(len(text) == n_chars for text, n_chars in texts.values())


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{sample}/{filename}")[:0], tmp_path / filename)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
