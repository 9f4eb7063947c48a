"""Tests for line deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import defaultdict

from plinth.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    documents,
    sorted_rows,
    get_physical_plan,
    with_edge_case_rows,
)

FOOTER = "A footer of exactly."


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def test_deduplicated_lines_match_reference(spark):
    rng = random.Random(2)
    frequent_lines = [
        FOOTER,
        f"\t{FOOTER.upper()}\r",
        FOOTER[:-1],
        f" {FOOTER}",
        "",
        "🎉" * 19,
    ]
    rare_lines = [
        f"{word} number {n} is long enough"
        for n in range(150)
        for word in ("É", "é", "Line")
    ]
    texts = [
        "\n".join(rng.choices(frequent_lines, k=2) + rng.choices(rare_lines, k=5))
        for _ in range(200)
    ]
    long_text = "\n".join(rng.choices(rare_lines[:9] + frequent_lines, k=30_000))
    rows = with_edge_case_rows([long_text, *texts, f"{FOOTER}\n{FOOTER}"])
    rows += [(None, FOOTER), (5, "x\n" + FOOTER)]
    docs = documents(spark, rows)
    bitmaps = build_keep_bitmaps(docs)
    actual = apply_bitmaps(docs, bitmaps).select(
        "doc.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert sorted_rows(actual.collect()) == sorted_rows(reference_line_dedup(rows))

    plan = get_physical_plan(bitmaps)
    assert "rangepartitioning(hash_high" in plan
    assert not re.search(r"hashpartitioning\(hash_high|text#|Python|Arrow", plan)


def test_bitmaps_include_only_blocks_with_dropped_lines(spark):
    docs = documents(
        spark, [(1, "\n" * 130 + FOOTER), (2, FOOTER), (3, FOOTER), (4, None)]
    )
    assert collect_by_key(build_keep_bitmaps(docs), "doc_id", "keep") == {
        1: [(2, ~4)],
        2: [(0, ~1)],
    }

    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_texts = {1: "\n" * 129, 2: "", 3: FOOTER, 4: None}
    actual = collect_by_key(deduplicated, "doc_id", "text", "keep", "doc")
    assert actual == {
        doc_id: (text, "mine", "mine") for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()
