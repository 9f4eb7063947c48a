"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Its result is checkpointed to Parquet, so losing an executor only recomputes part of one stage.

Every stage except the last preserves all input columns, regardless of name, and empty input
produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.fragments import get_tokenizer_path
from plinth.llm.language_id import drop_unidentified, fit_dictionaries
from plinth.llm.line_dedup import drop_duplicate_lines
from plinth.llm.packing import pack_documents
from plinth.llm.quality_classifier import drop_low_quality, fit_classifier
from plinth.llm.queries import (
    END_OF_DOCUMENT,
    TOKENIZER_FILE,
    quality_labels,
    read_table,
)
from plinth.llm.simhash import drop_near_duplicates
from plinth.sources.scratch import new_scratch_folder, temporary_tables, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those predicted to be low quality.

    Null text is scored as an empty string. Ties are kept, and nothing is dropped without labels.
    Duplicate rows count once in training and are kept or dropped together.
    """
    return drop_low_quality(docs, fit_classifier(docs, quality_labels(spark, sf_dir)))


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents for which compression-based language identification is ambiguous.

    Ties, null texts and texts with no letters are dropped. A null ``lang`` only excludes a row
    from training. Duplicate rows count once in training and are kept or dropped together.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents and recompute ``n_chars``.

    Each such line is kept in one document. No rows are dropped, even if their text becomes empty.
    Null text stays null and gets a null count. Duplicate rows count as one document.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Null and empty texts form one cluster. Duplicate rows are kept once, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token ids as segments of 2048-token sequences.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    segments = pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_clear_languages),
    ("line_dedup", cut_shared_lines),
    ("simhash_near_dedup", keep_one_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is kept under the checkpoint directory; its temporary tables are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_and_read(
                stage(spark, docs, sf_dir), new_scratch_folder(spark, name).path
            )
    return docs
