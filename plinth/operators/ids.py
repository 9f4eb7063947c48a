"""Deterministic IDs for new rows. They depend only on the data, so they are stable on task retry."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import shuffle_partitions

# Minimum number of rows that justifies a separate range, and therefore a separate task.
ROWS_PER_RANGE = 100_000

_MAX_ID = 2**63 - 1


def assign_sequential_ids(
    df: DataFrame, order_cols: Sequence[str], name: str, above: int
) -> tuple[DataFrame, int]:
    """Add consecutive IDs from ``above + 1`` as column ``name``; return the DataFrame and last ID.

    ``order_cols`` must form a unique key and start with an integer column. Ranges of that column
    are numbered in parallel, each offset by the row count of the preceding ranges. ``df`` is read
    up to three times.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_partitions}D' for i in range(num_partitions))})"
    )
    quantiles = F.percentile_approx(
        F.col(order_cols[0]).cast("double"), probabilities, 4 * num_partitions
    )
    count, bounds = df.agg(F.count("*"), quantiles).first()
    if above + count > _MAX_ID:
        raise OverflowError(f"There are no {count} values of {name} left above {above}")

    stride = math.ceil(num_partitions * ROWS_PER_RANGE / max(count, 1))
    split_points = sorted(set((bounds or [])[stride::stride]))
    if split_points:
        splits = [-math.inf, *split_points, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=order_cols[0], outputCol="_range"
        ).transform(df)
        # Safe to collect: one row per range, regardless of input size.
        range_sizes = dict(bucketed_df.groupBy("_range").count().collect())
    else:
        bucketed_df, range_sizes = df.withColumn("_range", F.col(order_cols[0]) % 1), {}

    offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(len(split_points))), initial=above
    )
    offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[int(_range)]"
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    return (
        bucketed_df.withColumn(name, offset + row_number).drop("_range"),
        above + count,
    )
