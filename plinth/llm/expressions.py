"""Column expressions on documents. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_MAX_LENGTH = 1 << 30


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_utf8_bytes(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but with binary ``text`` and invalid UTF-8 replaced by U+FFFD."""
    return select_texts(docs).withColumn(
        "text", F.make_valid_utf8("text").cast("binary")
    )


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    for separator in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_first(items: Column) -> Column:
    """Return the array ``items`` without its first element."""
    return F.slice(items, 2, _MAX_LENGTH)


def pair_hashes(left: Column, right: Column) -> Column:
    """Hash each element of ``right`` together with the element at the same index in ``left``."""
    hashes = F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))
    return F.slice(hashes, 1, F.size(right))


def large_literal(value: list | dict, schema: str) -> Column:
    """Build a large literal, sent to the JVM in one call and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, mod ``num_folds``, is ``fold``. False if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
