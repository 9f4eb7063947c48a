"""URL filtering against allowlists and blocklists of any size.

A rule consists of a ``pattern`` and a ``verdict``. Patterns are written as URLs without a scheme:

* ``example.org/es/`` is a *site rule*. It matches that host and all its subdomains when the URL
  path starts with the rule's path. Without a path, it matches every URL on those hosts.
* A *pattern rule* uses any of three metacharacters and is case-insensitive. ``*`` matches any text,
  either within the host or after it, and ``^`` matches a word boundary. A trailing ``$`` anchors
  the end of the path, or of the query if the rule has one. For example, ``*^casino^*`` matches
  ``my-casino.example``, and ``*/*.exe$`` matches any ``.exe`` file.

Rules are stored in an inverted index, each keyed by its literal token that is least frequent among
the URLs. URLs are joined to the index on their tokens, and only the resulting candidate rules have
their regex evaluated. An open-ended token, like the last one in ``example.org/en/17``, is indexed
as a prefix (*stem*): ``17*`` matches every token that starts with 17. This avoids comparing every
rule for a large site with every page on that site.

Everything runs in the JVM, and only URLs are shuffled, never page content.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.addresses import canonicalize_url_parts
from plinth.llm.expressions import ascii_lower, large_literal, let, text_or_empty
from plinth.operators.joins import lookup
from plinth.session import shuffle_partitions
from plinth.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Hostname keywords that mark a site as unsuitable for training, by category.
BLOCKED_HOST_WORDS = {
    "adult": "adult escort escorts hentai porn porno xxx",
    "advertising": "ads adserver adservice clicktrack popunder",
    "gambling": "bet bets betting casino casinos jackpot poker roulette slots",
    "pharmacy": "cialis pills viagra",
    "piracy": "keygen torrents warez",
    "spam": "linkfarm spam",
}
# Pages without prose: executables, archives, and shopping and account forms.
BLOCKED_EXTENSIONS = "apk bat dll dmg exe iso jar msi rar scr zip"
BLOCKED_PAGES = "cart checkout login logout signin signup wp-login.php xmlrpc.php"

DEFAULT_RULES = (
    *(
        (f"*^{word}^*", BLOCK)
        for words in BLOCKED_HOST_WORDS.values()
        for word in words.split()
    ),
    *((f"*/*.{extension}$", BLOCK) for extension in BLOCKED_EXTENSIONS.split()),
    *((f"*/{page}$", BLOCK) for page in BLOCKED_PAGES.split()),
    ("*/wp-admin/", BLOCK),
    ("*/*?*^replytocom=", BLOCK),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = "[a-z0-9]+"
# Skip tokens after a wildcard, which may match mid-token in a URL. A token before one is a prefix.
_WORD_OR_STEM_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++\*?"
_MAX_STEM_LENGTH = 16
_METACHARACTER_PATTERN = r"[*^]|\$\z"
_WORD_BOUNDARY_PATTERN = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
# Catch-all token emitted for every URL, used to index rules with no usable token or prefix.
_ANY_WORD = ""


@dataclass(frozen=True)
class RuleIndex:
    """Inverted index of ``rules``, each with its index key ``word`` and its ``regex``.

    ``hot_words`` are the skewed join keys. URL token prefixes are generated only for
    ``stem_lengths``, the prefix lengths present in the index.
    """

    rules: DataFrame
    hot_words: tuple[str, ...]
    stem_lengths: tuple[int, ...]
    canonical: bool = False


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]] = DEFAULT_RULES
) -> DataFrame:
    """Create a DataFrame from (pattern, verdict) pairs. Read large blocklists with Spark instead."""
    records = [{"pattern": pattern, "verdict": verdict} for pattern, verdict in rules]
    rules_array = large_literal(
        records, "array<struct<pattern: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def index_rules(
    rules: DataFrame, pages: DataFrame, canonical: bool = False
) -> RuleIndex:
    """Index each rule by its token or prefix that occurs in the fewest ``url``s of ``pages``.

    Ties go to the longest token. The index also gives correct verdicts for any other pages. Rules
    with a null or empty pattern are ignored, and the rest are deduplicated. Raises ``ValueError``
    for any verdict other than ``allow`` or ``block``.

    URLs are matched as written unless ``canonical`` is set. In that case they are normalized with
    ``addresses.canonicalize_url_parts`` for both matching and output, so ``example.org/es/`` also
    matches ``http://me@example.org.:8080/en/../%65s/``.
    """
    rules = rules.filter(F.col("pattern") != "").select("pattern", "verdict").distinct()
    if invalid_rule := rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    ).first():
        raise ValueError(f"The rule {invalid_rule.pattern} must {ALLOW} or {BLOCK}")

    tokens = F.regexp_extract_all(
        ascii_lower(_add_trailing_wildcard("pattern")), F.lit(_WORD_OR_STEM_PATTERN), 0
    )
    rule_tokens = rules.withColumn("word", F.explode_outer(tokens)).fillna(
        {"word": _ANY_WORD}
    )
    truncated = F.regexp_replace("word", rf"^(\w{{{_MAX_STEM_LENGTH}}})\w++\*", "$1*")
    rule_tokens = materialize(rule_tokens.withColumn("word", truncated), "rule-words")
    url_tokens = _explode_words(
        _parse_urls(pages, canonical), _collect_stem_lengths(rule_tokens)
    )
    token_counts = materialize(url_tokens.groupBy("word").count(), "url-words")
    token_rank = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), -F.length("word"), "word"
    )
    indexed_rules = (
        lookup(rule_tokens, token_counts, "word")
        .groupBy("pattern", "verdict")
        .agg(F.min(token_rank).alias("rarest"))
        .select(
            "rarest.word",
            "rarest.count",
            "pattern",
            "verdict",
            _pattern_to_regex().alias("regex"),
        )
    )
    indexed_rules = materialize(indexed_rules, "url-rules")

    # A hot key has more URLs than an average partition, so we collect fewer keys than partitions.
    num_partitions = shuffle_partitions(pages.sparkSession)
    key_counts = indexed_rules.select("word", "count").distinct()
    skew_threshold = (key_counts.agg(F.sum("count")).first()[0] or 0) / num_partitions
    hot_words = tuple(
        row.word for row in key_counts.filter(F.col("count") > skew_threshold).collect()
    )
    return RuleIndex(
        indexed_rules, hot_words, _collect_stem_lengths(indexed_rules), canonical
    )


def find_candidate_rules(pages: DataFrame, index: RuleIndex) -> DataFrame:
    """Join each ``page_id`` and ``address`` to the rules indexed by any of the URL's tokens.

    Spark broadcasts the index if it is small enough. To avoid skew with a large index, hot keys are
    salted: their URLs are spread across partitions and their rules are replicated for each salt.
    """
    num_partitions = shuffle_partitions(pages.sparkSession)
    num_salts = F.when(
        F.col("word").isin(list(index.hot_words)), num_partitions
    ).otherwise(1)
    url_tokens = _explode_words(_parse_urls(pages, index.canonical), index.stem_lengths)
    url_tokens = url_tokens.withColumn(
        "share", F.pmod(F.hash("page_id", "address"), num_salts)
    )
    salted_rules = index.rules.withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return url_tokens.join(salted_rules, ["word", "share"]).select(
        "page_id", "address", "pattern", "verdict", "regex"
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` per input row.

    ``rule`` is the longest site rule matching the ``url``, and ``pattern`` is the longest matching
    pattern rule; each is null if there is no match. The verdict comes from the site rule, falling
    back to the pattern rule and then ``default``. Ties go to block over allow, then to the pattern
    that sorts last.

    The host is the text between the first ``://`` and the path, with ASCII letters lowercased. The
    path ends at the query or fragment. Both are empty if ``url`` is null or has no ``://``. URLs are
    never truncated for matching. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    is_pattern = F.col("pattern").rlike(_METACHARACTER_PATTERN)
    priority = F.struct(
        F.length("pattern"), F.col("verdict") == BLOCK, "pattern", "verdict"
    )
    best_matches = (
        find_candidate_rules(pages, index)
        .filter(F.regexp_like("address", "regex"))
        .groupBy(F.hash("page_id").alias("page"), "address")
        .agg(
            F.max(F.when(~is_pattern, priority)).alias("site"),
            F.max(F.when(is_pattern, priority)).alias("general"),
        )
    )
    # The id hash is only a salt that spreads duplicates of a frequent URL across partitions.
    urls = _parse_urls(pages, index.canonical).withColumn("page", F.hash("page_id"))
    return lookup(urls, best_matches, "page", "address").select(
        "page_id",
        "host",
        "path",
        F.col("site.pattern").alias("rule"),
        F.coalesce("site.verdict", "general.verdict", F.lit(default)).alias("verdict"),
        F.col("general.pattern").alias("pattern"),
    )


def _parse_urls(pages: DataFrame, canonical: bool) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the ``address`` to match (host + path + query)."""
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    parts = pages.select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )
    if canonical:
        parts = parts.withColumns(
            canonicalize_url_parts(F.col("host"), F.col("path"), F.col("query"))
        )
    return parts.withColumn("host", ascii_lower(F.col("host"))).select(
        "page_id", "host", "path", F.concat("host", "path", "query").alias("address")
    )


def _explode_words(urls: DataFrame, stem_lengths: Iterable[int]) -> DataFrame:
    """Explode each URL into one row per distinct token or token prefix, in the ``word`` column."""

    def extract_all(regex: str) -> Column:
        return F.regexp_extract_all("lowered", F.lit(regex), 0)

    def extract_prefixes(length: int) -> Column:
        prefixes = extract_all(f"(?<![a-z0-9])[a-z0-9]{{{length}}}")
        return F.transform(prefixes, lambda prefix: F.concat(prefix, F.lit("*")))

    tokens = F.concat(
        F.array(F.lit(_ANY_WORD)),
        extract_all(_WORD_PATTERN),
        *map(extract_prefixes, stem_lengths),
    )
    lowercased_urls = urls.withColumn("lowered", ascii_lower(F.col("address")))
    return lowercased_urls.withColumn("word", F.explode(F.array_distinct(tokens)))


def _collect_stem_lengths(rules: DataFrame) -> tuple[int, ...]:
    lengths = (
        rules.filter(F.col("word").endswith("*"))
        .select(F.length("word") - 1)
        .distinct()
    )
    return tuple(sorted(length for (length,) in lengths.collect()))


def _add_trailing_wildcard(pattern_col: str) -> Column:
    """Append the implicit trailing wildcard to patterns with an unanchored path or query."""
    is_open_ended = F.col(pattern_col).rlike("[/?]") & ~F.col(pattern_col).endswith("$")
    return F.concat(pattern_col, F.when(is_open_ended, "*").otherwise(""))


def _pattern_to_regex() -> Column:
    """Convert the ``pattern`` column to a regular expression."""
    body = F.regexp_replace("pattern", r"\$\z", "")
    host, rest = (F.regexp_extract(body, "(?s)([^/?]*)(.*)", n) for n in (1, 2))
    return F.concat(
        F.when(F.col("pattern").rlike(_METACHARACTER_PATTERN), "(?si)^").otherwise(
            "(?s)^"
        ),
        F.when(host.startswith("*"), "").otherwise(r"(?:[^/?]*\.)?"),
        _wildcards_as_regex(ascii_lower(host), "[^/?]"),
        F.lit("(?![^/?])"),
        F.when(body == F.col("pattern"), _wildcards_as_regex(rest, "."))
        .when(
            rest.contains("?"), F.concat(_wildcards_as_regex(rest, "."), F.lit(r"\z"))
        )
        .otherwise(F.concat(_wildcards_as_regex(rest, "[^?]"), F.lit("(?![^?])"))),
    )


def _wildcards_as_regex(pattern: Column, char_class: str) -> Column:
    """Convert wildcards to regex, making inner segments atomic to avoid catastrophic backtracking."""

    def join_segments(segments: Column) -> Column:
        def prepend_wildcard(segment: Column, index: Column) -> Column:
            return (
                F.when(index == 0, segment)
                .when(
                    index == F.size(segments) - 1,
                    F.concat(F.lit(f"{char_class}*"), segment),
                )
                .otherwise(F.concat(F.lit(f"(?>{char_class}*?"), segment, F.lit(")")))
            )

        return F.array_join(F.transform(segments, prepend_wildcard), "")

    escaped = F.regexp_replace(pattern, r"[\\.+?$|(){}\[\]]", r"\\$0")
    return let(
        F.split(F.replace(escaped, F.lit("^"), F.lit(_WORD_BOUNDARY_PATTERN)), r"\*"),
        join_segments,
    )
