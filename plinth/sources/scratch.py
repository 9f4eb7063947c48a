"""Intermediate tables, stored in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plinth.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMPORARY_ROOT: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plinth-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named folder under the checkpoint root."""
    return ManagedFolder(spark, get_checkpoint_root(spark), label)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this context."""
    folder = new_scratch_folder(spark, "run")
    token = _TEMPORARY_ROOT.set(folder.path)
    try:
        yield
    finally:
        _TEMPORARY_ROOT.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for a result that is read several times.

    The result is read back in ``spark`` if given, otherwise in the session of ``df``. Note that a
    streaming query's session has adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    folder = ManagedFolder(
        spark, _TEMPORARY_ROOT.get() or get_checkpoint_root(spark), label
    )
    return write_and_read(df, folder.path, spark)


def write_and_read(
    df: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
