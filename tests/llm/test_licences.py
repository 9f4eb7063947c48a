"""Tests for licence detection on synthetic documents and against brute-force template matching."""

import random
import re
import textwrap
from itertools import pairwise, permutations

from plinth.llm.licence_templates import FAMILIES, FILES, LONG_TEXTS, TEMPLATES, TEXTS
from plinth.llm.licences import scan_licences
from tests.builders import collect_by_key
from tests.llm.corpus import (
    documents,
    sorted_rows,
    get_physical_plan,
    generate_prose,
    with_edge_case_rows,
)

FULL_TEXTS = {name: text.strip() for name, text in TEXTS.items() if "\n" in text}


def test_detects_templates_regardless_of_formatting(spark):
    def embed_in_source_file(text):
        commented = "\n".join(f" * {line.upper()}" for line in text.splitlines())
        return f"/* Copyright (c) 2024 Nobody\n{commented} https://example.com/a\n{generate_prose(1, 300)}"

    full_templates = [template for template in TEMPLATES if not template.is_section]
    texts = [
        template.wording.replace("License", "Licence") for template in full_templates
    ]
    docs = documents(
        spark, list(enumerate([*texts, *map(embed_in_source_file, texts)]))
    )
    scanned = scan_licences(docs)
    assert collect_by_key(scanned, "doc_id", "licence") == dict(
        enumerate(template.licence for template in full_templates * 2)
    )
    assert not re.search("Exchange|Join|Python|Arrow", get_physical_plan(scanned))


def test_full_licence_file_matches_only_its_own_licence(spark):
    cases = []
    for name, text in (FILES | {"AGPL-3.0": LONG_TEXTS["AGPL-3.0"]}).items():
        without_appendix = re.split(r"END OF TERMS|\nExhibit A - ", text)[0]
        cases += [
            (name, variant)
            for variant in (text, without_appendix, " ".join(text.split()))
        ]
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    actual = collect_by_key(scan_licences(docs), "doc_id", "licences")
    assert cases and actual == {n: [name] for n, (name, _) in enumerate(cases)}


def test_excerpt_matches_only_its_own_licence_or_family(spark):
    def extract_excerpt(name, start_marker, end_marker):
        return (
            name,
            FILES[name][
                FILES[name].index(start_marker) : FILES[name].index(end_marker)
            ],
        )

    cases = [
        extract_excerpt("GPL-3.0", "0. Definitions", "END OF TERMS"),
        extract_excerpt("Apache-2.0", "2. Grant of Copyright", "END OF TERMS"),
        extract_excerpt("GPL-3.0", "6. Conveying Non-Source", "9. Acceptance"),
    ]
    for name, text in FILES.items():
        words = text.split()
        cases += [
            (name, " ".join(words[start : start + 300]))
            for start in range(0, len(words) - 300, 211)
        ]
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    actual = collect_by_key(scan_licences(docs), "doc_id", "licences")
    assert [actual[n] for n in range(3)] == [["GPL-3.0"], ["Apache-2.0"], ["GNU"]]
    for n, (name, _) in enumerate(cases):
        assert actual[n] and all(
            name in FAMILIES.get(licence, [licence]) for licence in actual[n]
        ), cases[n]


def test_similar_notices_resolve_to_correct_licence_family_or_no_match(spark):
    notices = {
        "the Eclipse Public License, version 2.0": ["EPL-2.0"],
        "the European Union Public License, version 2.0": [],
        "CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "CC BY-NC-SA 2.5": ["CC-BY-NC-SA"],
        "a Creative Commons Attribution-NoDerivs 3.0 Unported License": [
            "CC-BY-ND-3.0"
        ],
        "the Apache License, Version 1.1": ["Apache-1.1"],
        "the Apache License, Version 1.0": ["Apache"],
        "the GNU General Public License": ["GPL"],
        "the GNU General Public License v3.0 or later": ["GPL-3.0"],
        "the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "the GNU Free Documentation License, version 2": [],
        "the MIT License - see the LICENSE file for details.": ["MIT"],
        "the terms of the MIT license": ["MIT"],
    }
    spdx_expressions = {
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "(GPL-2.0+ WITH Linux-syscall-note) AND (Zlib OR ISC) */": ["GPL-2.0", "ISC"],
        "LGPL-2.1-or-later\nand MIT is a university": ["LGPL-2.1"],
        "MIT-0": [],
    }
    expected = {
        f"This project is licensed under {name}": licences
        for name, licences in notices.items()
    }
    expected |= {
        f"// SPDX-License-Identifier: {text}": licences
        for text, licences in spdx_expressions.items()
    }
    actual = scan_licences(documents(spark, list(enumerate(expected)))).collect()
    assert dict(zip(expected, (row.licences for row in sorted(actual)))) == expected


def test_detects_notice_in_multi_sentence_line(spark):
    expected = {
        "Thanks for reading. Released under the MIT License. See the file for details.": [
            "MIT"
        ],
        "Home | About us | Licensed under CC BY-NC 4.0 | Write to us today": [
            "CC-BY-NC-4.0"
        ],
        "Copyright 2020 Nobody Ltd. Licensed under the Apache 2.0 License.": [
            "Apache-2.0"
        ],
        "The code? Released under the GPLv3. The art? Licensed under CC0 1.0.": [
            "CC0-1.0",
            "GPL-3.0",
        ],
        "© 2020 Nobody Ltd. and its many friends, all rights reserved": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "It rained. The fish was released under the bridge. Nobody read the MIT License.": [],
    }
    actual = scan_licences(documents(spark, list(enumerate(expected)))).collect()
    assert [row.licences for row in sorted(actual)] == list(expected.values())


def test_detects_notice_regardless_of_line_wrapping(spark):
    notices = {
        "Released under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "The fish was released under the bridge. MIT License plates are not for sale.": [],
    }
    before, after = (" ".join(generate_prose(seed, 25).split()) for seed in (1, 2))
    cases = [
        (textwrap.fill(f"{before}. {notice} {after}.", width), licences)
        for notice, licences in notices.items()
        for width in range(12, 100, 3)
    ]
    actual = scan_licences(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.licences for row in sorted(actual.collect())] == [
        licences for _, licences in cases
    ]


def test_detects_every_pair_of_multi_paragraph_licences(spark):
    spaced_texts = {
        name: re.sub(r"(?<=[.:])\n", "\n\n", text) for name, text in FULL_TEXTS.items()
    }
    pairs = list(permutations(spaced_texts, 2))
    rows = [
        (n, f"{spaced_texts[first]}\n\n{spaced_texts[second]}")
        for n, (first, second) in enumerate(pairs)
    ]
    actual = collect_by_key(
        scan_licences(documents(spark, rows)), "doc_id", "licences", "dice"
    )
    assert actual == {n: (sorted(pair), 1) for n, pair in enumerate(pairs)}


def test_detects_licence_inside_long_line(spark):
    # The surrounding text and the copyright holder are synthetic test data.
    before = generate_prose(1, 400)
    after = generate_prose(2, 400)
    layouts = [
        f"{before}. {{}}. {after}",
        f"{before} {{}} {after}",
        f"Copyright (c) 2020 Nobody {{}} {after}",
    ]
    cases = [
        (name, layout.format(text))
        for name, text in FULL_TEXTS.items()
        for layout in layouts
    ]
    rows = [(n, " ".join(text.split())) for n, (_, text) in enumerate(cases)]
    actual = collect_by_key(
        scan_licences(documents(spark, rows)), "doc_id", "licences", "dice"
    )
    assert actual == {n: ([name], 1) for n, (name, _) in enumerate(cases)}


def test_detects_unpunctuated_wrapped_notices_among_other_lines(spark):
    notices = (
        "Released under\nthe MIT\nLicense",
        "This work is\nlicensed under\nCC BY-SA 4.0",
    )
    text = "\n".join(
        [
            generate_prose(1, 36),
            notices[0],
            generate_prose(2, 36),
            notices[1],
            generate_prose(3, 36),
        ]
    )
    assert scan_licences(documents(spark, [(0, text)])).first().licences == [
        "CC-BY-SA-4.0",
        "MIT",
    ]


def test_window_pruning_matches_brute_force(spark):
    rng = random.Random(5)
    words = rng.choices("abcdefgh", k=21)
    template_bigrams = set(pairwise(words))

    def generate_noisy_copy():
        mutated = [
            rng.choice("abcdxyz") if rng.random() < 0.15 else word for word in words
        ]
        return rng.choices("abcdxyz", k=15) + mutated + rng.choices("abcdxyz", k=15)

    def reference_dice_score(tokens):
        windows = [
            tokens[start : start + size]
            for start in range(len(tokens))
            for size in range(2, 32)
        ]
        bigram_sets = [set(pairwise(window)) for window in [*windows, tokens]]
        best_score = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in bigram_sets
        )
        return best_score if best_score >= 0.8 else None

    texts = [generate_noisy_copy() for _ in range(300)]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    template = f"{' '.join(words[:10])}. {' '.join(words[10:])}."
    actual = collect_by_key(scan_licences(docs, [("T", template)]), "doc_id", "dice")
    assert actual == dict(enumerate(map(reference_dice_score, texts)))
    assert {None, 0.8, 1} <= set(actual.values())


def test_unknown_licence_notice_has_no_match(spark):
    texts = ["Released under the", "This work is licensed under the Beerware."]
    actual = scan_licences(documents(spark, list(enumerate(texts)))).collect()
    assert sorted(actual) == [(0, None, None, []), (1, None, None, [])]


def test_template_index_and_size_bounds_match_brute_force(spark):
    rng = random.Random(4)

    def generate_sentence(template_id):
        return [
            f"{letter}{template_id}"
            for letter in rng.choices("abcd", k=rng.randint(2, 14))
        ]

    def reference_dice_score(words, template_words):
        template_bigrams = set(pairwise(template_words))
        max_size = 3 * (len(template_words) - 1) // 2 + 1
        sizes = range(2, max_size + 1)
        bigram_sets = (
            set(pairwise(words[start : start + size]))
            for start in range(len(words))
            for size in sizes
        )
        best_score = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in bigram_sets
        )
        return best_score if best_score >= 0.8 else None

    template_texts = [generate_sentence(n) for n in range(25)]
    texts = [generate_sentence(n % 25) for n in range(1500)]
    templates = [(f"T{n}", " ".join(words)) for n, words in enumerate(template_texts)]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = collect_by_key(scan_licences(docs, templates), "doc_id", "licence", "dice")
    scores = [
        reference_dice_score(words, template_texts[n % 25])
        for n, words in enumerate(texts)
    ]
    assert actual == {
        n: (score and f"T{n % 25}", score) for n, score in enumerate(scores)
    }
    assert {None, 0.8, 1} <= set(scores)


def test_detects_every_sufficiently_long_template_span(spark):
    words = ["x" * size for size in (9, 8, 7, 1, 2, 3)] + ["école", "2.0", "a", "bb"]
    spans = [words[start:stop] for start in range(10) for stop in range(start + 1, 11)]
    docs = documents(
        spark, [(n, " ".join(span).upper()) for n, span in enumerate(spans)]
    )
    actual = collect_by_key(
        scan_licences(docs, [("T", " ".join(words))]), "doc_id", "licence"
    )
    assert actual == {
        n: "T" if len(span) >= 7 else None for n, span in enumerate(spans)
    }


def test_handles_multiple_licences_edge_cases_and_empty_input(spark):
    multi_licence_text = f"{generate_prose(1, 60_000)}\nCopyright 2020 Nobody. All rights reserved.\n{TEXTS['ISC']}"
    rows = with_edge_case_rows(
        [
            multi_licence_text,
            "We talked about the MIT License and other things all night.",
        ]
    )
    expected_match = ("ISC", 1.0, ["ISC", "LicenseRef-All-Rights-Reserved"])
    assert sorted_rows(scan_licences(documents(spark, rows)).collect()) == sorted_rows(
        (doc_id, *expected_match) if doc_id == 0 else (doc_id, None, None, [])
        for doc_id, _ in rows
    )
    assert scan_licences(documents(spark, []), templates=[]).isEmpty()
