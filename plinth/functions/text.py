"""Trimming, blank handling and message templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.functions.columns import ColumnOrName, column

# Padding found in user-entered values: space, tab, line breaks and the non-breaking space.
PADDING = " \t\n\r\u00a0"

# All Unicode whitespace characters, plus the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def trim_chars(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Trim the given characters from both ends of ``text``."""
    return F.btrim(text, F.lit(characters))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a user-entered label; null if the result is empty."""
    return blank_to_null(F.lower(trim_chars(text, PADDING)))


def loose_code(code: ColumnOrName) -> Column:
    """Normalize a code into a bulk import join key by uppercasing and trimming ASCII spaces."""
    return F.trim(F.upper(code))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings are not blank."""
    return column(text).isNull() | (column(text) == "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def format_message(template: str, *values: ColumnOrName) -> Column:
    """Fill each ``%s`` in ``template`` from a column, rendering nulls as empty strings."""
    string_values = [
        F.coalesce(column(value).cast("string"), F.lit("")) for value in values
    ]
    return F.format_string(template, *string_values)
