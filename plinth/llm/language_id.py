"""Compression-based language identification.

Each language is modelled by a Zstandard dictionary of raw sample text. A document is assigned the
language that compresses it best, and rejected if the runner-up is too close. Case is ignored.
"""

from collections.abc import Iterator, Mapping

import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.expressions import large_literal, text_or_empty
from plinth.llm.sampling import is_sample_candidate
from plinth.llm.tasks import map_texts

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_LETTER = r"\p{L}"
_PASSAGE = r"(?s).{1,256}"
_COMPRESSION_LEVEL = 5
# Compress texts in chunks; otherwise a long text would soon act as its own dictionary.
_PIECE_BYTES = 2048
# Zstandard stores a chunk raw unless compression saves enough, and starts no match in the last few
# bytes, so all languages would tie on short chunks. Compressible padding avoids both problems.
_TAIL = bytes(64)


def fit_dictionaries(
    docs: DataFrame, max_passages: int = 1000, max_languages: int = 256
) -> dict[str, bytes]:
    """Build the dictionary content for each ``lang``, skipping rows with nulls or no letters.

    Up to ``max_passages`` deduplicated texts per language are sampled by hash and split into
    256-character passages, which are sampled again with the same limit. Only about that many texts
    per language are shuffled, regardless of skew. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """

    def sample_per_language(df: DataFrame, sort_key: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sort_key))
        return df.withColumn("turn", row_number).filter(F.col("turn") <= max_passages)

    labelled_df = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    text_hash = F.xxhash64("text")
    counts_by_lang = dict(
        labelled_df.groupBy("lang")
        .agg(F.count_distinct(text_hash))
        .take(max_languages + 1)
    )
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")

    text_count = large_literal(counts_by_lang, "map<string, long>")[F.col("lang")]
    passages_df = sample_per_language(
        labelled_df.filter(
            is_sample_candidate(text_hash, max_passages, text_count)
        ).distinct(),
        text_hash,
    ).select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias("passage"),
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct("turn", "passage")))[
        "passage"
    ]
    sampled_df = sample_per_language(passages_df.distinct(), F.xxhash64("passage"))
    contents = (
        sampled_df.groupBy("lang").agg(F.array_join(sorted_passages, " ")).collect()
    )
    return {lang: content.lower().encode() for lang, content in contents}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row of ``docs``.

    ``lang_pred`` is the language that best compresses the full text, with ties broken by name.
    ``score`` is its margin: the fraction of bytes saved over the runner-up, or over uncompressed
    text if there is only one language. A margin below ``min_margin`` is ``rejected``.

    A text that is null or has no letters is ``und`` and rejected with score 0, as is every text if
    there are no dictionaries. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    prediction = _predict_language(docs, dictionaries, min_margin).alias("verdict")
    return docs.select(F.col("doc_id").cast("long"), prediction).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out rows whose prediction is rejected, keeping all columns. Needs no shuffle."""
    return docs.filter(~_predict_language(docs, dictionaries, min_margin)["rejected"])


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    def predict_batch(texts: list[bytes]) -> Iterator[tuple[str, float, bool]]:
        lowercased = (text.decode(errors="replace").lower() for text in texts)
        texts = [
            text.encode() if regex.search(_LETTER, text) else b"" for text in lowercased
        ]
        sizes_by_text = [[] for _ in texts]
        for lang, content in dictionaries.items():
            for size, sizes in zip(
                _compressed_sizes(_build_compressor(content), texts), sizes_by_text
            ):
                sizes.append((size, lang))
        return (
            _choose_language(sorted(sizes), len(text), min_margin)
            for text, sizes in zip(texts, sizes_by_text)
        )

    return map_texts(
        docs,
        predict_batch,
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_PIECE_BYTES,
            dict_size=len(content),
            min_match=4,
        )
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, texts: list[bytes]
) -> Iterator[int]:
    """Yield each text's compressed size in bytes, excluding frame and padding overhead."""

    def get_frame_size(chunk: bytes) -> int:
        return len(compressor.compress(b" %b %b" % (chunk, _TAIL)))

    overhead = get_frame_size(b"")
    for text in texts:
        chunks = (
            text[start : start + _PIECE_BYTES]
            for start in range(0, len(text), _PIECE_BYTES)
        )
        yield sum(max(get_frame_size(chunk) - overhead, 1) for chunk in chunks)


def _choose_language(
    sizes: list[tuple[int, str]], raw_size: int, min_margin: float
) -> tuple[str, float, bool]:
    if not sizes or not raw_size:
        return UNDETERMINED, 0.0, True
    best_size, lang = sizes[0]
    margin = max(1 - best_size / (sizes[1][0] if len(sizes) > 1 else raw_size), 0.0)
    return lang, margin, margin < min_margin
