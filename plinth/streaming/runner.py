"""Run a job on each micro-batch of a file stream with exactly-once semantics.

An *inbox* is the landing directory for input files. Each micro-batch becomes one atomic warehouse
commit, which also records the batch ID. When Spark replays a batch after a failure, the replay is
skipped if the batch was already committed. Otherwise, the failed attempt had no visible effect.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plinth.maintenance.clustering import MAX_BUCKETS, enable_bucketing_on_rewrite
from plinth.sources.schemas import Table
from plinth.sources.snapshots import Transaction
from plinth.warehouse import Warehouse

# Spark opens one state store per shuffle partition. Aggregates in complete output mode have few
# rows, so they need few partitions regardless of the cluster's shuffle setting.
_STATE_PARTITIONS = 2


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def get_stream_id(spark: SparkSession) -> str:
    """Return the current micro-batch's query ID, which identifies its checkpoint across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job, defined by its input table and the ``step`` to run on each batch.

    The inbox is read as Parquet unless a custom ``source`` is given. If ``aggregate`` is set, Spark
    maintains it in the state store and passes the step either the changed rows or all rows,
    depending on the output ``mode``. Spark recomputes a batch on every use, so set ``staged`` to
    materialize it as a table first if the step reads it more than once. Set ``updates`` if the step
    modifies stored rows: large tables are then bucketed the first time a small batch rewrites them.
    A large batch touches every bucket, so bucketing would only add a shuffle per table.
    """

    name: str
    reads: Table
    step: Callable[[Transaction, DataFrame], object]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    mode: str = "append"
    staged: bool = False
    updates: bool = False
    source: Callable[[DataStreamReader, str], DataFrame] | None = None

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
        clock: Callable[[], datetime] = _utc_now,
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        The stream polls at ``trigger_interval``, such as ``"1 minute"``. Without one it stops after
        processing all available files. Files are read oldest first, at most ``max_files`` per batch.
        """

        def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs are only unique within a checkpoint.
            progress_key = f"stream/{self.name}/{get_stream_id(tx.spark)}"
            if batch_id > tx.marks.get(progress_key, -1):
                tx.marks[progress_key] = batch_id
                batch_df = tx.stage(batch_df) if self.staged else batch_df
                if self.updates and batch_df.count() <= MAX_BUCKETS:
                    enable_bucketing_on_rewrite(tx)
                self.step(tx, batch_df)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.commit(lambda tx: process_batch(tx, batch_df, batch_id), clock())

        return (
            self._writer(warehouse.spark, inbox, max_files)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{self.name}")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def _writer(
        self, spark: SparkSession, inbox: str, max_files: int | None
    ) -> DataStreamWriter:
        if self.mode == "complete":
            spark = spark.newSession()
            spark.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
        reader = spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if self.source:
            stream_df = self.source(reader, inbox)
        else:
            stream_df = reader.schema(self.reads.schema).parquet(inbox)
        return (
            self.aggregate(stream_df) if self.aggregate else stream_df
        ).writeStream.outputMode(self.mode)
