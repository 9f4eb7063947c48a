"""Test indexed URL classification against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from plinth.llm.queries import SITE_RULES
from plinth.llm.url_filters import (
    find_candidate_rules,
    index_rules,
    classify_urls,
    create_rule_table,
)
from tests.builders import collect_by_key
from tests.llm.corpus import sorted_rows, get_physical_plan, with_conflicting_columns


def make_pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string").coalesce(2)
    return with_conflicting_columns(pages_df).selectExpr(
        "*", "1 AS host", "2 AS word", "3 AS address"
    )


def apply_url_rules(spark, rows, *rules):
    pages_df = make_pages(spark, rows)
    return classify_urls(
        pages_df, index_rules(create_rule_table(spark, *rules), pages_df)
    )


def matches_pattern(pattern, host, path, query):
    host_pattern, path_pattern = re.match(
        "([^/?]*)(.*)", pattern.removesuffix("$")
    ).groups()
    if not re.search(r"[*^]|\$$", pattern):
        return f".{host}".endswith(f".{host_pattern.lower()}") and (
            path + query
        ).startswith(path_pattern)

    def to_regex(part):
        wildcards = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        return (
            "(?ais:"
            + "".join(wildcards.get(char, re.escape(char)) for char in part)
            + ")"
        )

    if not re.fullmatch(rf"(.*\.)?{to_regex(host_pattern)}", host):
        return False
    if pattern.endswith("$"):
        return re.fullmatch(
            to_regex(path_pattern), path + query if "?" in path_pattern else path
        )
    return re.match(to_regex(path_pattern), path + query)


def reference_verdict(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = host.encode().lower().decode()
    matched_rules = [
        (len(p), v == "block", p, v)
        for p, v in rules
        if p and matches_pattern(p, host, path, query)
    ]
    pattern_rules = [rule for rule in matched_rules if re.search(r"[*^]|\$$", rule[2])]
    _, _, site_rule, site_verdict = max(
        set(matched_rules) - set(pattern_rules), default=[None] * 4
    )
    _, _, pattern, pattern_verdict = max(pattern_rules, default=[None] * 4)
    return (
        page_id,
        host,
        path,
        site_rule,
        site_verdict or pattern_verdict or "allow",
        pattern,
    )


def test_longest_site_rule_applies_to_host_and_subdomains(spark):
    expected = {
        "http://WWW.Example.ORG/es/1?a=b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.example/?u=http://b.com/de/": ("a.example", "/", None, "allow"),
        "http://ÉCOLE.example.com/fr/é": (
            "École.example.com",
            "/fr/é",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(spark, list(enumerate(expected)), SITE_RULES)
    assert collect_by_key(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(expected.values()))


def test_default_patterns_block_whole_words_only(spark):
    expected = {
        "http://best-casino.example/news": "*^casino^*",
        "http://shop.example/files/Setup.EXE?v=2": "*/*.exe$",
        "http://blog.example/post?id=3&replytocom=9": "*/*?*^replytocom=",
        "http://blog.example/login": "*/login$",
        "http://alphabets.example/roads": None,
        "http://news.example/casino-opens-in-town": None,
        "http://news.example/how.exercise.helps?file=a.exe": None,
        "http://news.example/login-problems-explained": None,
    }
    actual = collect_by_key(
        apply_url_rules(spark, list(enumerate(expected))),
        "page_id",
        "pattern",
        "verdict",
    )
    assert actual == {
        n: (pattern, "block" if pattern else "allow")
        for n, pattern in enumerate(expected.values())
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_indexed_verdicts_match_brute_force(spark, broadcast_limit):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def random_text(extra_chars, max_tokens):
        return "".join(
            rng.choices(
                ["a", "ab", "B", "1", *extra_chars], k=rng.randint(0, max_tokens)
            )
        )

    patterns = {
        random_text("..-*^", 4)
        + rng.choice(["", "/"])
        + random_text("//.?*^(é", 3)
        + rng.choice(["", "", "$"])
        for _ in range(500)
    }
    rules = [
        (pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)
    ] * 2
    rows = [
        (n, f"x://{random_text('..-', 5)}{random_text('///.?#(é', 6)}")
        for n in range(700)
    ]
    rows += [rows[0], (None, rows[1][1]), (0, "no scheme"), (None, None), (1, "")]
    expected = sorted_rows(reference_verdict(*row, set(rules)) for row in rows)
    assert sorted_rows(apply_url_rules(session, rows, rules).collect()) == expected
    assert (
        len({row[3] for row in expected}) > 10
        and len({row[5] for row in expected}) > 10
    )


def test_index_limits_candidate_rules_by_rare_tokens(spark):
    sites_df = spark.range(5000)
    rules_df = sites_df.selectExpr(
        "concat('s', id, '.example.com/') AS pattern", "'block' AS verdict"
    )
    pages_df = sites_df.selectExpr(
        "id AS page_id", "concat('http://s', 2 * id, '.example.com/a') AS url"
    )
    index = index_rules(rules_df, pages_df)
    assert find_candidate_rules(pages_df, index).count() == 2500
    verdicts_df = classify_urls(pages_df, index)
    assert verdicts_df.filter("verdict = 'block'").count() == 2500
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


@pytest.mark.parametrize("page", ["printf('%05d', id)", "sha1(string(id))"])
def test_many_rules_for_one_host_do_not_cause_join_explosion(spark, page):
    ids_df = spark.range(3000)
    url_expr = f"concat('big.example/en/', {page})"
    rules_df = ids_df.filter("id % 3 = 0").selectExpr(
        f"{url_expr} AS pattern", "'block' AS verdict"
    )
    pages_df = ids_df.selectExpr(
        "id AS page_id", f"concat('http://', {url_expr}, 'x.html') AS url"
    )
    index = index_rules(rules_df, pages_df)
    assert find_candidate_rules(pages_df, index).count() == 1000
    blocked = collect_by_key(
        classify_urls(pages_df, index).filter("verdict = 'block'"), "page_id"
    )
    assert set(blocked) == set(range(0, 3000, 3))


def test_handles_long_urls_empty_inputs_and_invalid_rules(spark):
    rules = [
        ("*/*a*a*a*a*a*b$", "block"),
        ("a.example/", "allow"),
        ("", "block"),
        (None, "block"),
    ]
    rows = [
        (1, f"x://h/{'a' * 200_000}"),
        (2, f"x://{'a.' * 100_000}example/{'a/' * 100_000}b"),
    ]
    assert collect_by_key(
        apply_url_rules(spark, rows, rules), "page_id", "rule", "pattern", "verdict"
    ) == {
        1: (None, None, "allow"),
        2: ("a.example/", "*/*a*a*a*a*a*b$", "allow"),
    }
    assert apply_url_rules(spark, []).isEmpty()
    assert apply_url_rules(spark, [(1, "x://h/p")], []).collect() == [
        (1, "h", "/p", None, "allow", None)
    ]
    with pytest.raises(ValueError, match="must allow or block"):
        apply_url_rules(spark, [], [("a/", "deny")])
