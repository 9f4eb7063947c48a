"""URL canonicalization, so that equivalent forms of a URL cannot bypass a filter rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a percent sign that does not encode an unreserved character (letter, digit or ``-._~``).
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?!2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


def canonicalize_url_parts(
    host: Column, path: Column, query: Column
) -> dict[str, Column]:
    """Return the normalized ``host``, ``path`` and ``query`` (RFC 3986, 6.2.2).

    Strips userinfo, port and trailing dots from the host, and decodes percent-encoded unreserved
    characters once. As in browsers, backslashes before the query are treated as slashes. The path
    starts with a slash and has no empty, ``.`` or ``..`` segments; each ``..`` costs one pass over
    the path.
    """
    host_and_path = F.translate(F.concat(host, path), "\\", "/")
    authority, path = (
        F.regexp_extract(host_and_path, "(?s)([^/]*)(.*)", n) for n in (1, 2)
    )
    hostname = _decode_unreserved(
        F.regexp_replace(F.substring_index(authority, "@", -1), r":\d*+\z", "")
    )
    return {
        "host": F.rtrim(hostname, F.lit(".")),
        "path": _remove_dot_segments(_decode_unreserved(path)),
        "query": _decode_unreserved(query),
    }


def _decode_unreserved(text: Column) -> Column:
    """Decode only percent-encoded unreserved characters.

    Spark's ``url_decode`` decodes everything, so other ``%`` signs and ``+`` are escaped first.
    """
    return F.url_decode(
        F.regexp_replace(
            F.regexp_replace(text, _PRESERVED_PERCENT_PATTERN, "%25"), r"\+", "%2B"
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def append_to_parent(acc: Column, suffix: Column) -> Column:
        return F.concat(F.regexp_replace(acc, r"/[^/]*+\z", ""), suffix)

    absolute_path = F.regexp_replace(F.concat(F.lit("/"), path), r"/\.\.?\z", "$0/")
    collapsed_path = F.regexp_replace(absolute_path, r"/\.?(?=/)", "")
    return F.aggregate(
        F.split(collapsed_path, r"/\.\.(?=/)"), F.lit(""), append_to_parent
    )
