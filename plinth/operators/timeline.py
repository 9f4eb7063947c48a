"""Skew-resistant running totals and previous values per key.

A window partitioned by booking sorts all of a booking's rows in one task, and one pooled booking
can hold a third of all receipts. ``Timeline`` range-partitions such hot keys into consecutive
*slices*. Each slice is windowed independently, then combined with the totals of preceding slices.
Results are exact for any split points. If no key is hot, the plan is a single ordinary window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plinth.functions.columns import last_non_null
from plinth.operators.joins import force_shuffle_join
from plinth.session import shuffle_partitions
from plinth.sources.scratch import materialize

# A key is hot if its row count exceeds both the average shuffle partition and this minimum, below
# which a single task is faster than the extra passes. The session setting overrides both.
MIN_HOT_KEY_ROWS = 200_000
HOT_KEY_ROWS_SETTING = "spark.plinth.hotKeyRows"

# A key at the threshold gets about this many split points, so its slices spread evenly over tasks.
_SPLITS_PER_HOT_KEY = 8

# Maximum split points across all keys; slices grow to fit. This bounds both broadcasts below.
MAX_SPLITS = 2**18

# The 1-based slice number, or 0 for a key that is not split.
_SLICE_COLUMN = "_slice"


class Timeline:
    """Windows and joins per ``key``, sorted by ascending ``order_cols`` (unique within a key).

    Keys must not be null. The constructor counts ``df`` and, if it is large, scans its key and
    order columns to choose split points. ``df`` may be any cheap superset of the rows that are
    processed later. ``partition`` lists the columns that identify a slice.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order_cols: Sequence[str]):
        self._key = list(key)
        self._order = list(order_cols)
        self._position = (
            F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
        )
        self._cuts, self._most_cuts = self._place_cuts(df)
        self.partition = [*self._key, _SLICE_COLUMN] if self._most_cuts else self._key

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row of ``df`` to a slice, as required by ``running`` and ``join``."""
        if not self._most_cuts:
            return df
        df = self._with_cuts(df).withColumns(
            {"_at": self._position, "_passed": F.lit(0)}
        )
        # Binary search over the key's split points. One projection per bit keeps it in whole-stage
        # codegen, which reads the broadcast array in place instead of copying it per row.
        for bit in reversed(range(self._most_cuts.bit_length())):
            index = F.col("_passed")
            next_index = F.col("_passed") + 2**bit
            is_after_split = F.try_element_at("_cuts", next_index) < F.col("_at")
            df = df.withColumn(
                "_passed", F.when(is_after_split, next_index).otherwise(index)
            )
        # A predicate pushed down through these projections would triple in size at each one. The
        # single-element explode blocks pushdown of filters on the slice column.
        slice_id = F.col("_passed") + F.col("_cuts").isNotNull().cast("int")
        return df.withColumn(_SLICE_COLUMN, F.explode(F.array(slice_id))).drop(
            "_cuts", "_at", "_passed"
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate a table with a few rows per key across all slices of each key."""
        if not self._most_cuts or _SLICE_COLUMN in lookup_df.columns:
            return lookup_df
        slice_ids = F.sequence(F.lit(1), F.array_size("_cuts") + 1)
        slice_id = F.explode(F.coalesce(slice_ids, F.array(F.lit(0))))
        return (
            self._with_cuts(lookup_df).withColumn(_SLICE_COLUMN, slice_id).drop("_cuts")
        )

    def join(
        self,
        sliced_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: Column | None = None,
    ) -> DataFrame:
        """Join to ``lookup_df`` replicated per slice, with ``on`` as an optional extra condition.

        The join shares its shuffle with ``running``.
        """
        if on is None:
            return sliced_df.join(
                force_shuffle_join(self.copy(lookup_df)), self.partition, how
            )
        right_keys = {name: f"_their_{name}" for name in self.partition}
        key_conditions = [
            F.col(name) == F.col(alias) for name, alias in right_keys.items()
        ]
        replicated = self.copy(lookup_df).withColumnsRenamed(right_keys)
        return sliced_df.join(
            force_shuffle_join(replicated), [*key_conditions, on], how
        ).drop(*right_keys.values())

    def pin(self, sliced_df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any key is split, as each ``running`` then rereads it."""
        return materialize(sliced_df, "slices") if self._most_cuts else sliced_df

    def running(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add window columns, partitioned by the key and the ``within`` columns.

        Each entry in ``sums`` is a running total from 0 that includes the current row. Each entry
        in ``previous`` is the last non-null value of its expression before the current row. The
        ``within`` columns must have low cardinality, such as instalment numbers.
        """
        sums, previous = sums or {}, previous or {}
        window = Window.partitionBy(*self.partition, *within).orderBy(*self._order)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        windowed = sliced_df.withColumns(
            _build_window_columns(sums, running_frame, previous, preceding_frame)
        )
        if not self._most_cuts:
            return windowed

        # The carry-over is bounded only at one row per slice. Otherwise Spark decides whether to broadcast.
        carry = self._carry(sliced_df, sums, previous, within)
        carry = carry if within else F.broadcast(carry)
        merged_cols = {
            name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0)) for name in sums
        }
        merged_cols |= {name: F.coalesce(name, f"_carry.{name}") for name in previous}
        return (
            windowed.join(carry, [*self.partition, *within], "left")
            .withColumns(merged_cols)
            .drop("_carry")
        )

    def _place_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int]:
        """Return one row of sorted split points per hot key, and the maximum split count of any key."""
        spark, row_count = df.sparkSession, df.count()
        avg_partition_rows = row_count // shuffle_partitions(spark)
        threshold = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, None)
            or max(avg_partition_rows, MIN_HOT_KEY_ROWS)
        )
        if row_count <= threshold:
            return None, 0

        # Sample one row in ``stride`` as a split point. Keys with only a few samples are not split.
        stride = max(threshold // _SPLITS_PER_HOT_KEY, 2 * row_count // MAX_SPLITS, 1)
        split_points = materialize(
            df.select(*self._key, *self._order)
            .filter(F.xxhash64(*self._key, *self._order) % stride == 0)
            .distinct()
            .limit(MAX_SPLITS)
            .groupBy(*self._key)
            .agg(F.sort_array(F.collect_list(self._position)).alias("_cuts"))
            .filter(F.array_size("_cuts") >= _SPLITS_PER_HOT_KEY),
            "cuts",
        )
        return (
            split_points,
            split_points.agg(F.max(F.array_size("_cuts"))).first()[0] or 0,
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._cuts), self._key, "left")

    def _carry(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column],
        previous: Mapping[str, Column],
        within: Sequence[str],
    ) -> DataFrame:
        """For each slice of a hot key, return the totals and last values of the preceding slices."""
        slice_aggregates = (
            sliced_df.filter(F.col(_SLICE_COLUMN) > 0)
            .groupBy(*self.partition, *within)
            .agg(
                *(F.sum(expr).alias(name) for name, expr in sums.items()),
                *(
                    last_non_null(expr, self._position).alias(name)
                    for name, expr in previous.items()
                ),
            )
        )
        preceding_frame = (
            Window.partitionBy(*self._key, *within)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = _build_window_columns(
            {name: F.col(name) for name in sums},
            preceding_frame,
            {name: F.col(name) for name in previous},
            preceding_frame,
        )
        carry_struct = F.struct(
            *(expr.alias(name) for name, expr in carry_cols.items())
        ).alias("_carry")
        return materialize(
            slice_aggregates.select(*self.partition, *within, carry_struct), "carry"
        )


def _build_window_columns(
    sums: Mapping[str, Column],
    sum_frame: WindowSpec,
    previous: Mapping[str, Column],
    previous_frame: WindowSpec,
) -> dict[str, Column]:
    sum_cols = {
        name: F.coalesce(F.sum(expr).over(sum_frame), F.lit(0))
        for name, expr in sums.items()
    }
    return sum_cols | {
        name: F.last(expr, True).over(previous_frame) for name, expr in previous.items()
    }
