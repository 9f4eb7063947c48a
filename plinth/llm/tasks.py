"""Utilities for running Python functions on executors over size-bounded Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from plinth.llm.expressions import text_or_empty
from plinth.sources.files import write_bytes_atomically, qualify_path
from plinth.sources.scratch import new_scratch_folder

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield each batch's columns in ``schema`` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[list[bytes]], Iterable], return_type: str
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF. Nulls are passed as empty bytes."""
    _ship_package(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})], "text")
        results = [
            result for chunk in chunks for result in func(chunk["text"].to_pylist())
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(process_texts, return_type)(text_or_empty().cast("binary"))


def slice_batches(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``limit`` bytes or items in ``column``, plus one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
        yield from _split_by_key(batch, (np.cumsum(sizes) - sizes) // limit)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in the binary array ``texts``, and the value offsets."""
    _, offset_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def groups(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer column ``key``, streaming each group's batches."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_by_key(batch, batch[key].to_numpy())
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise([*find_run_starts(keys), len(keys)]):
        yield batch.slice(start, stop - start)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark, 'code').path}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
