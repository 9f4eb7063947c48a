"""Read and write Parquet tables with partitioning, sorting and Bloom filters."""

from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.sources import files
from plinth.sources.schemas import UNIQUE_KEY_COLUMNS, sort_key

# A batch probes each row group with thousands of keys, so false positives must be very rare.
_FALSE_POSITIVE_RATE = 1e-6
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 8 << 20,
}
_BLOOM_FILTER_CANDIDATES = 10


@dataclass(frozen=True)
class Partitioning:
    """A ``<name>=<value>`` partition layout, from an integer ``expression`` over one ``column``."""

    name: str
    column: str
    expression: str

    @property
    def value(self) -> Column:
        """The derived partition column."""
        return F.expr(self.expression).alias(self.name)

    def pick(self, folders: Sequence[str], values: Container[int]) -> tuple[str, ...]:
        """Prune ``folders`` to those whose partition value is in ``values``."""
        return tuple(
            folder for folder in folders if int(folder.rpartition("=")[2]) in values
        )


NULL_DATE_PARTITION = 0
BY_DUE_MONTH = Partitioning(
    "due_month",
    "due_date",
    f"coalesce(100 * year(due_date) + month(due_date), {NULL_DATE_PARTITION})",
)


def month_partition_value(day: date) -> int:
    """Return the ``BY_DUE_MONTH`` partition value for ``day``."""
    return 100 * day.year + day.month


def hash_partitioning(key: str, num_buckets: int) -> Partitioning:
    """Return a partitioning that hashes ``key`` values evenly into ``num_buckets`` buckets."""
    return Partitioning("bucket", key, f"pmod(xxhash64({key}), {num_buckets})")


def read_paths(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet ``paths``. With none, return an empty DataFrame that the optimizer can prune."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_table(
    name: str, df: DataFrame, path: str, partitioning: Partitioning | None, sort: bool
) -> tuple[str, ...]:
    """Write ``df`` as the table ``name`` to a new ``path`` and return the data folders.

    Files get a Bloom filter on the unique key, so ingestion can confirm that a key is new without
    reading rows. With ``sort``, a lookup reads only the pages containing its keys.
    """
    sort_cols = [sort_key(name, df)] if sort else []
    bloom_filter_cols = (
        {UNIQUE_KEY_COLUMNS[name]} if name in UNIQUE_KEY_COLUMNS else set()
    )
    if partitioning:
        # Rebalance to write few files per partition and to split skewed partitions.
        df = df.select("*", partitioning.value).hint("rebalance", partitioning.name)
        bloom_filter_cols |= {partitioning.column} & set(sort_cols)
        sort_cols.insert(0, partitioning.name)

    writer = (df.sortWithinPartitions(sort_cols) if sort_cols else df).write.options(
        **_WRITE_OPTIONS
    )
    for column in bloom_filter_cols:
        writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.option(f"parquet.bloom.filter.fpp#{column}", _FALSE_POSITIVE_RATE)
        writer.option(
            f"parquet.bloom.filter.candidates.number#{column}", _BLOOM_FILTER_CANDIDATES
        )
    if not partitioning:
        writer.parquet(path)
        return (path,)
    writer.partitionBy(partitioning.name).parquet(path)
    entries = files.list_folder(df.sparkSession, path)
    return tuple(
        f"{path}/{folder}" for folder in entries if folder.startswith(partitioning.name)
    )
