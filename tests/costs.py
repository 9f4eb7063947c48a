"""Helpers for measuring the cost of a workload from Spark's stage metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import AS_OF, start_of_day
from plinth.operators.merge import conform_to_schema
from plinth.sources.schemas import PAYMENTS, Table


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with rows ``shuffled`` and result bytes sent ``to_driver``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # A long-running session evicts skipped stages first. They did no work, so they can be ignored.
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), to_driver=stage.resultSize()
        )


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def numbered(spark: SparkSession, table: Table, size: int, **exprs: str) -> DataFrame:
    """Generate ``size`` rows of ``table``. ``exprs`` maps columns to SQL expressions over ``id``."""
    exprs = {table.key: "id"} | exprs
    df = spark.range(size, numPartitions=2).withColumns(
        {n: F.expr(v) for n, v in exprs.items()}
    )
    typed_columns = (F.col(name).cast(table[name].type) for name in exprs)
    return conform_to_schema(
        df.select(*typed_columns), table.schema, table, start_of_day(AS_OF)
    )


def receipts(spark: SparkSession, size: int, **exprs: str) -> DataFrame:
    """Generate synthetic receipts, by default 10 rupees each and ten per booking."""
    defaults = {
        "booking_id": "id div 10",
        "receipt_no": "concat('R', id)",
        "amount": "10",
    }
    return numbered(spark, PAYMENTS, size, **defaults | exprs)


def exported(export_dir: Path, **tables: DataFrame) -> str:
    """Write an export directory containing only the given tables."""
    for name, df in tables.items():
        df.write.parquet(f"{export_dir}/{name}.parquet")
    return str(export_dir)
