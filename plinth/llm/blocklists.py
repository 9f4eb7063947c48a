"""Parse published blocklists into ``url_filters`` rules, using Spark to handle lists of any size.

Each line is parsed independently, so the common formats can be mixed:

* Hosts files: ``0.0.0.0 a.example b.example``.
* Plain lists of hosts, URLs or patterns: ``a.example``, ``http://b.example/forum/``.
* Adblock filters: ``||a.example^``, ``||b.example/ads/*.gif|``, ``/banner/*/click``, and
  exception rules, which start with ``@@``.

Every rule also matches subdomains of its host. Unsupported lines are returned with a rejection
reason instead of being approximated or dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import first_failure
from plinth.llm.expressions import ascii_lower
from plinth.llm.url_filters import ALLOW, BLOCK
from plinth.sources.scratch import materialize

# Sinkhole IP addresses and localhost aliases used in hosts files.
_SINKHOLE_ADDRESSES = ("0.0.0.0", "127.0.0.1", "::", "::1")
_LOCAL_HOSTNAMES = (
    "0.0.0.0 ip6-localhost ip6-loopback local localhost localhost.localdomain".split()
)

_CONTENT = r"(?s)^[\s\uFEFF]*+(.*\S)?"
_COMMENT = r"^(?:[!\[#]|\z)"
_INLINE_COMMENT = r"(?s)(?<=\S)\s++#.*"
_HOSTS_ENTRY = r"^([0-9a-fA-F.:]++)\s++"
_ELEMENT_HIDING = r"#[@?$%]*+#"
# A filter with only these options still applies to the page itself, regardless of the referrer.
_PAGE_OPTIONS = r"\$(?:(?:all|doc|document|important)(?:,|\z))++\z"
_START_ANCHOR = r"^(?:\|\||\|?[A-Za-z]*+://)"
# In Adblock syntax, ``^`` matches one separator or the end of the URL, and ``|`` anchors the end.
_END_ANCHOR = r"(?:\^\|?|\|)\z"


def read_blocklists(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files or directories, optionally compressed, and apply ``parse_rules``."""
    return materialize(
        parse_rules(spark.read.text(list(paths)).toDF("line")), "blocklists"
    )


def parse_rules(lines: DataFrame) -> DataFrame:
    """Return one row per rule, with its ``line``, ``pattern``, ``verdict`` and a null ``problem``.

    An unsupported line yields one row with a ``problem`` and no pattern or verdict, which
    ``index_rules`` ignores. Comments, null and blank lines, and localhost aliases in hosts files
    are skipped. A ``^`` after a path and the leading ``/`` of a path without a host become word
    boundaries, so they also match next to punctuation such as ``-`` and ``.``.

    Lines are neither truncated nor deduplicated. Other columns are ignored, and empty input
    produces an empty DataFrame.
    """
    line = F.regexp_extract(F.make_valid_utf8("line"), _CONTENT, 1)
    df = lines.select(line.alias("line")).filter(~F.col("line").rlike(_COMMENT))

    text = F.regexp_replace("line", _INLINE_COMMENT, "")
    hostnames = F.split(ascii_lower(F.regexp_replace(text, _HOSTS_ENTRY, "")), r"\s+")
    is_sinkhole_entry = F.regexp_extract(text, _HOSTS_ENTRY, 1).isin(
        *_SINKHOLE_ADDRESSES
    )
    entries = F.when(
        is_sinkhole_entry, F.array_except(hostnames, F.lit(_LOCAL_HOSTNAMES))
    )
    df = df.select("line", F.explode(entries.otherwise(F.array(text))).alias("entry"))

    target = F.regexp_replace("entry", f"^@@|{_PAGE_OPTIONS}", "")
    df = df.withColumn("target", target).withColumn(
        "problem", _rejection_reason(F.col("target"))
    )
    is_valid = F.col("problem").isNull()
    verdict = F.when(F.col("entry").startswith("@@"), ALLOW).otherwise(BLOCK)
    return df.select(
        "line",
        F.when(is_valid, _to_url_pattern(F.col("target"))).alias("pattern"),
        F.when(is_valid, verdict).alias("verdict"),
        "problem",
    )


def _strip_anchors(target: Column) -> Column:
    return F.regexp_replace(target, f"{_START_ANCHOR}|{_END_ANCHOR}", "")


def _rejection_reason(target: Column) -> Column:
    body = _strip_anchors(target)
    has_valid_start = body.rlike(r"^[\p{L}\p{N}*]") | target.rlike("^/[^/]")
    return first_failure(
        (target.rlike(_ELEMENT_HIDING), "hides parts of a page"),
        (target.rlike(r"(?s)^/.*/(?:\$|\z)"), "is a regular expression"),
        (target.rlike(r"\$(?!\z)"), "depends on how a page is requested"),
        (body.rlike(r"[|^]"), "has a separator or an anchor inside"),
        (~body.rlike(r"[\p{L}\p{N}]"), "would fit every address"),
        (
            body.rlike(r"[\s#]|^[^/?]*[-._=](?![^/?])") | ~has_valid_start,
            "names no host and no path",
        ),
    )


def _to_url_pattern(target: Column) -> Column:
    host, path = (
        F.regexp_extract(_strip_anchors(target), "(?s)([^/?]*)(.*)", n) for n in (1, 2)
    )
    anchor = (
        F.when(path == "", "")
        .when(target.endswith("|"), "$")
        .when(target.endswith("^"), "^")
    )
    host_pattern = F.concat(ascii_lower(host), path)
    # A rule without a host can match anywhere after the URL's host.
    path_pattern = F.concat(F.lit("*/*^"), F.regexp_replace(path, "^/", ""))
    return F.concat(
        F.when(host == "", path_pattern).otherwise(host_pattern), anchor.otherwise("")
    )
