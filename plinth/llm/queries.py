"""Queries that run each operator with its production settings on a folder of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.byte_bpe import round_trip
from plinth.llm.expressions import in_fold, select_texts
from plinth.llm.fill_in_middle import fill_in_middle, restore_text
from plinth.llm.fragments import get_tokenizer_path
from plinth.llm.language_id import fit_dictionaries, identify_languages
from plinth.llm.language_model import score_texts, train_language_model
from plinth.llm.lexical_search import search_documents
from plinth.llm.licences import scan_licences
from plinth.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from plinth.llm.neighbours import find_similar_vectors
from plinth.llm.packing import pack_documents
from plinth.llm.quality_classifier import fit_classifier, score_quality
from plinth.llm.quality_rules import fit_log_ratios, evaluate_quality
from plinth.llm.simhash import find_near_duplicates
from plinth.llm.url_filters import (
    ALLOW,
    BLOCK,
    DEFAULT_RULES,
    index_rules,
    classify_urls,
    create_rule_table,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1

# Crawl-specific site rules, which take precedence over the default patterns.
SITE_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (1 for high quality, 0 for low quality)."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's statistics and quality flags, with label 1 as the trusted set."""
    docs = read_table(spark, folder, "documents")
    trusted_ids = quality_labels(spark, folder).filter("label = 1")
    return evaluate_quality(docs, fit_log_ratios(docs, trusted_ids))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's location and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_similar_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document using a trigram model trained with one of seven folds ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict P(high quality) per document, with one of three folds ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    weights = fit_classifier(docs, quality_labels(spark, folder).filter(~held_out))
    scores = score_quality(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = select_texts(read_table(spark, folder, "documents"))
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences named or quoted in each document."""
    return scan_licences(read_table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    results = round_trip(
        read_table(spark, folder, "documents"), get_tokenizer_path(RANKS_FILE)
    )
    return results.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and hashes of output and restored text."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by site rules, falling back to default patterns."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, index_rules(create_rule_table(spark, SITE_RULES + DEFAULT_RULES), pages)
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matching documents per benchmark item to flag possible contamination."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items)
