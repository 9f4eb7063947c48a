"""Line-level deduplication of boilerplate shared across documents, such as menus and footers.

Only line hashes and positions are sorted. The result is a compressed bitmap per document, which is
applied to the texts in a single join. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    let,
    text_or_empty,
    select_texts,
)
from plinth.session import shuffle_partitions
from plinth.sources.scratch import materialize

# A 128-bit hash makes collisions negligible, even across a trillion lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap of the lines to retain.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_length`` code points that occurs in at least ``min_docs`` documents is kept only in the
    document with the largest id, which retains every occurrence.

    ``keep`` maps each 64-line block to a 64-bit word in which bit i is set if line i of the block
    is kept. Blocks and documents with no dropped lines are omitted.

    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.
    ``text_hash`` distinguishes their texts. Other columns are ignored.
    """
    lines = materialize(_hash_lines(docs, min_length), "line-hashes")

    # A line may occur in a third of all documents, so rank within salted buckets first to avoid
    # skew. Only each bucket's top min_docs documents are ranked globally; the rest drop the line.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(docs.sparkSession)))
    local_ranks = _rank_documents(
        lines.withColumn("share", salt), *_HASH_COLUMNS, "share"
    ).drop("share")
    global_ranks = _rank_documents(
        local_ranks.filter(F.col("rank") <= min_docs), *_HASH_COLUMNS
    )
    global_duplicates = (
        global_ranks.withColumn(
            "holders", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS))
        )
        .filter((F.col("rank") > 1) & (F.col("holders") >= min_docs))
        .drop("holders")
    )
    dropped_lines = local_ranks.filter(F.col("rank") > min_docs).unionByName(
        global_duplicates
    )

    position = F.col("position")
    return (
        dropped_lines.groupBy(
            "doc_id", "text_hash", _bitmap_word_index(position).alias("block")
        )
        .agg(F.bitwise_not(F.bit_or(_bit_mask(position))).alias("word"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("block", "word"))).alias("keep"))
        .withColumn("keep", F.map_from_entries("keep"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text counts as one empty line. If all lines are dropped, ``kept_text`` is an
    empty string. Empty input returns an empty DataFrame.
    """
    text = text_or_empty("doc.text")
    join_condition = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(text) == F.col("text_hash")
    )
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(bitmaps, join_condition, "left")
        .withColumn("lines", F.split(text, "\n"))
        .withColumn("kept", _filter_lines(F.col("lines"), F.col("keep")))
        .select(
            "doc",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove lines duplicated across documents, preserving all rows, columns and null texts."""
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept_text"))
    return (
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_docs))
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _filter_lines(lines: Column, bitmap: Column) -> Column:
    word_indices = F.sequence(F.lit(0), _bitmap_word_index(F.size(lines)))
    dense_bitmap = F.transform(
        word_indices, lambda i: F.coalesce(F.try_element_at(bitmap, i), F.lit(-1))
    )
    return let(
        dense_bitmap,
        lambda words: F.filter(
            lines,
            lambda _, i: words[_bitmap_word_index(i)].bitwiseAND(_bit_mask(i)) != 0,
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return (
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .select("doc_id", "text_hash", exploded_lines)
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _HASH_COLUMNS})
        .drop("line")
    )


def _rank_documents(lines: DataFrame, *keys: str) -> DataFrame:
    """Add a dense ``rank`` by descending ``doc_id`` within each key, in one streaming pass."""
    doc_id_desc = F.desc_nulls_last("doc_id")
    return (
        lines.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, doc_id_desc, "position")
        .withColumn(
            "rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(doc_id_desc))
        )
    )


def _bitmap_word_index(position: Column) -> Column:
    return F.shiftright(position, 6)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
