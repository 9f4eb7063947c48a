"""Optimize table layout for the incremental batches that follow a bulk load."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from plinth.session import run_concurrently
from plinth.sources.parquet import BY_DUE_MONTH, hash_partitioning
from plinth.sources.schemas import AGREEMENTS, BOOKINGS, SCHEDULES, UNITS, sort_key
from plinth.sources.snapshots import Transaction

ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 8_192

# Streaming updates to these tables hit scattered rows that no date or id range would co-locate.
_UPDATED_BY_KEY = (BOOKINGS.name, AGREEMENTS.name, UNITS.name, SCHEDULES.name)


def cluster_tables(
    tx: Transaction,
    names: Iterable[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    by_due_month: bool = True,
) -> None:
    """Step: rewrite tables to reduce read and write amplification for small batches.

    Tables that receive updates are hash-partitioned by key. With ``by_due_month``, instalments are
    partitioned by due month instead, which favours daily jobs over streaming. Other tables are
    sorted so that each file covers one range of the lookup key. The rewrite also compacts the small
    directories left by streaming writes and removes a table's dependency on the exported files.
    """
    for name in names:
        df = tx[name]
        key = sort_key(name, df)
        if name == SCHEDULES.name and by_due_month:
            tx.replace(name, df, BY_DUE_MONTH)
        elif name in _UPDATED_BY_KEY:
            tx.replace(
                name,
                df,
                hash_partitioning(key, _compute_bucket_count(df, rows_per_bucket)),
            )
        else:
            # Secondary sort columns let a hot key span several range partitions.
            tx.replace(name, df.orderBy(list(dict.fromkeys([key, *df.columns[:2]]))))


def enable_bucketing_on_rewrite(tx: Transaction) -> None:
    """Step: mark large tables for bucketing on their first update, so later updates are cheap."""
    unpartitioned = [
        name
        for name in _UPDATED_BY_KEY
        if name in tx and not tx.locations[name].partitioning
    ]
    count_jobs = (
        partial(_compute_bucket_count, tx[name], ROWS_PER_BUCKET)
        for name in unpartitioned
    )
    for name, num_buckets in zip(unpartitioned, run_concurrently(tx.spark, count_jobs)):
        if num_buckets > 1:
            tx.partition(name, hash_partitioning(sort_key(name, tx[name]), num_buckets))


def _compute_bucket_count(rows: DataFrame, rows_per_bucket: int) -> int:
    return min(math.ceil(rows.count() / rows_per_bucket), MAX_BUCKETS) or 1
