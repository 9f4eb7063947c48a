"""Small test corpora. All text, including the corrupted samples, is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école İstanbul ǅ ß नमस्ते 🎉 no break here \x00 \x1c",
    "it's <|endoftext|> they'll  \n\n  42,5   x 'd\r\n#*$%&|<>\n　y ",
]

# Names that the operators use for their own output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score rank kept ids keep doc line lines fingerprint verdict label turn list part"
)


def generate_prose(
    seed: int, num_words: int, letters: str = "etaoinshr", vocabulary: int = 300
) -> str:
    """Generate twelve-word lines with Zipf-like frequencies. ``letters`` seeds the vocabulary."""
    vocab_rng = random.Random(letters)
    word_lengths = (vocab_rng.randint(2, 11) for _ in range(vocabulary))
    vocab_words = [
        "".join(vocab_rng.choices(letters, k=length)) for length in word_lengths
    ]
    frequencies = [1 / (rank + 3) for rank in range(vocabulary)]
    sampled_words = random.Random(seed).choices(vocab_words, frequencies, k=num_words)
    return "\n".join(
        " ".join(sampled_words[start : start + 12]) for start in range(0, num_words, 12)
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Number ``texts`` and the edge cases from 0, then add a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "A row without any id at all")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS.split(), F.lit("mine")))


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, plus columns operators must preserve."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(partitions))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words as bytes, so whitespace splitting and lowercasing are ASCII-only."""
    content = (text or "").encode()
    return (content.lower() if lower else content).split()


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
