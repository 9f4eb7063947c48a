"""Tests for URL canonicalization in the rule index. All URLs are synthetic."""

import random
import re

from plinth.llm.url_filters import (
    ALLOW,
    BLOCK,
    DEFAULT_RULES,
    index_rules,
    classify_urls,
    create_rule_table,
)

RULES = [("example.org/es/", BLOCK), *DEFAULT_RULES]


def collect_url_verdicts(spark, urls, canonical=True):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    index = index_rules(create_rule_table(spark, RULES), pages_df, canonical)
    return sorted(classify_urls(pages_df, index).collect())


def resolved_by_hand(path):
    def decode_unreserved(escape):
        character = chr(int(escape[1], 16))
        return character if re.fullmatch(r"[\w.~-]", character, re.ASCII) else escape[0]

    segments = re.split(r"[/\\]", re.sub("%([0-9a-fA-F]{2})", decode_unreserved, path))
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    return "/".join(["", *resolved, *[""] * (segments[-1] in ("", ".", ".."))])


def test_blocks_obfuscated_urls_and_allows_lookalikes(spark):
    obfuscated = [
        "http://example.org:8080/es/",
        "http://guest@EXAMPLE.org./es/1",
        "http://%45xample%2eorg/%65s/",
        "http://example.org/en/..//./es/",
        "http://example.org/../es/a/%2e%2E",
        "http://example.org\\es\\@fine.example/",
        "http://fine.example/setup%2Eexe",
        "http://fine.example/post?%72eplytocom=1",
    ]
    lookalikes = [
        "http://example.org@fine.example/es/",
        "http://example.org/es/../en/",
        "http://example.org/es%2F",
        "http://example.org/%2565s/",
        "http://casino@fine.example/",
        "no address",
        None,
    ]
    verdicts = [
        row.verdict for row in collect_url_verdicts(spark, obfuscated + lookalikes)
    ]
    assert verdicts == [BLOCK] * len(obfuscated) + [ALLOW] * len(lookalikes)
    assert {
        row.verdict for row in collect_url_verdicts(spark, obfuscated, canonical=False)
    } == {ALLOW}


def test_path_normalization_matches_reference(spark):
    rng = random.Random(2)
    pieces = [
        "/",
        "/",
        "/",
        "\\",
        ".",
        "..",
        "%2e",
        "%2F",
        "%41",
        "%",
        "%C3",
        "+",
        "a",
        "é",
        "\n",
    ]
    paths = [
        "/" + "".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)
    ]
    paths += ["", "/deep" * 100_000 + "/../end"]
    actual = collect_url_verdicts(
        spark, [f"https://fine.example{path}" for path in paths]
    )
    assert [row.path for row in actual] == list(map(resolved_by_hand, paths))
    assert {row.host for row in actual} == {"fine.example"}
