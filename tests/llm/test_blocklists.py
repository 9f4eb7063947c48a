"""Tests for parsing and applying each blocklist format. All lists and URLs are synthetic."""

import gzip
import re

from plinth.llm.blocklists import parse_rules, read_blocklists
from plinth.llm.url_filters import find_candidate_rules, index_rules, classify_urls
from tests.builders import collect_by_key
from tests.llm.corpus import get_physical_plan


def parse_rule_lines(spark, lines):
    lines_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).coalesce(2)
    return parse_rules(
        lines_df.selectExpr("*", "1 AS entry", "2 AS pattern", "3 AS problem")
    )


def test_parses_each_supported_format(spark):
    expected = {
        "0.0.0.0 Ads.Example  # since May": ("ads.example", "block"),
        "::1\tsix.example": ("six.example", "block"),
        "plain.example": ("plain.example", "block"),
        "10.1.2.3": ("10.1.2.3", "block"),
        "HTTPS://Forum.Example/Spam/?id=": ("forum.example/Spam/?id=", "block"),
        "*.mirror.example/*.iso$": ("*.mirror.example/*.iso$", "block"),
        "||track.example^": ("track.example", "block"),
        "||bad.example^$document,important": ("bad.example", "block"),
        "||img.example/ads/*.gif|": ("img.example/ads/*.gif$", "block"),
        "||shop.example/go^": ("shop.example/go^", "block"),
        "/banner/*/click": ("*/*^banner/*/click", "block"),
        "@@||good.track.example^": ("good.track.example", "allow"),
    }
    assert (
        collect_by_key(parse_rule_lines(spark, expected), "line", "pattern", "verdict")
        == expected
    )


def test_reports_unsupported_lines_with_reason(spark):
    expected = {
        "news.example##.banner": "hides parts of a page",
        r"/ad[0-9]+\.js/": "is a regular expression",
        "||cdn.example^$third-party": "depends on how a page is requested",
        "||cdn.example^$document,domain=a.example": "depends on how a page is requested",
        "||a.example^*/ads": "has a separator or an anchor inside",
        "|http://": "would fit every address",
        "*": "would fit every address",
        "192.168.0.7 printer": "names no host and no path",
        "-ad-banner.": "names no host and no path",
        "||adserver.": "names no host and no path",
    }
    actual = collect_by_key(
        parse_rule_lines(spark, expected), "line", "pattern", "verdict", "problem"
    )
    assert actual == {line: (None, None, problem) for line, problem in expected.items()}


def test_handles_comments_edge_cases_duplicates_and_empty_input(spark):
    ignored_lines = [
        None,
        "",
        " \t",
        "# note",
        "\ufeff! Title",
        "[Filters 2.0]",
        "127.0.0.1 localhost",
    ]
    long_path = f"a.example/{'p/' * 200_000}"
    long_gap = f"0.0.0.0{' ' * 200_000}a.example b.example"
    actual = parse_rule_lines(
        spark, [*ignored_lines, long_path, long_gap, " b.example\r"]
    ).collect()
    assert sorted(row.pattern for row in actual) == [
        "a.example",
        long_path,
        *["b.example"] * 2,
    ]
    assert parse_rule_lines(spark, []).isEmpty()


def test_classifies_urls_using_index_of_large_blocklist_files(spark, tmp_path):
    hosts = "".join(f"0.0.0.0 s{n}.example\n" for n in range(0, 40_000, 2))
    (tmp_path / "hosts.gz").write_bytes(gzip.compress(hosts.encode()))
    (tmp_path / "filters.txt").write_text(
        "@@||www.s4.example^\n/p7/*.html\n||s1.example^$script\n"
    )
    url_expr = "printf('https://www.s%d.example/en/p%d/a.html', id, id) AS url"
    pages_df = spark.range(1000).selectExpr("id AS page_id", url_expr)

    rules_df = read_blocklists(spark, str(tmp_path))
    index = index_rules(rules_df, pages_df)
    blocked = collect_by_key(
        classify_urls(pages_df, index).filter("verdict = 'block'"), "page_id"
    )
    assert set(blocked) == {7, *range(0, 1000, 2)} - {4}
    assert find_candidate_rules(pages_df, index).count() == 502
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(parse_rules(rules_df))
    )
