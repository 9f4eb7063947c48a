"""Traverse the declared foreign keys once to find the rows a delete would cascade to or orphan.

Each requested row is evaluated independently against the stored tables. The traversal costs one
join per foreign key followed, regardless of how many rows are requested.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.money import MONEY, subtract_amount, total
from plinth.ledger.progress import HANDLED_RECEIPTS, get_posted_receipts
from plinth.operators.joins import union_all
from plinth.session import run_concurrently
from plinth.sources.links import (
    DEPENDENCY_ORDER,
    FOREIGN_KEYS,
    ForeignKey,
    OnDelete,
    get_foreign_keys,
)
from plinth.sources.schemas import PAYMENTS, Table
from plinth.sources.sequences import retire_ids
from plinth.sources.snapshots import Transaction


@dataclass(frozen=True)
class Cascade:
    """The rows in each table that are affected by deleting rows from ``root``.

    Each row has a ``request`` column with the originating ``root`` key, and a ``goes`` flag that is
    true if the delete cascades to it and false if it blocks that request. Rows retain their primary
    key, foreign key and money columns.
    """

    root: Table
    reached: Mapping[Table, DataFrame]

    @classmethod
    def walk(cls, tx: Transaction, root: Table, requests: DataFrame) -> "Cascade":
        """Find all dependents of the stored ``root`` rows whose key is in ``requests``."""
        df = (
            tx[root.name]
            .join(requests, root.key, "left_semi")
            .select(_retained_columns(root))
        )
        root_rows = df.withColumns({"request": F.col(root.key), "goes": F.lit(True)})
        reached, cascading_tables = {root: tx.stage(root_rows)}, {root}
        for table in (table for table in DEPENDENCY_ORDER if table.name in tx):
            if foreign_keys := [
                fk for fk in get_foreign_keys(table) if fk.parent in cascading_tables
            ]:
                children = tx[table.name].select(_retained_columns(table))
                df = union_all(
                    _join_to_deleted_parents(fk, children, reached[fk.parent])
                    for fk in foreign_keys
                )
                if len(foreign_keys) > 1:
                    grouped = df.groupBy("request", *children.columns)
                    df = grouped.agg(F.bool_or("goes").alias("goes"))
                reached[table] = tx.stage(df)
                cascading_tables |= {
                    table for fk in foreign_keys if fk.on_delete is OnDelete.CASCADE
                }
        return cls(root, reached)

    def blockers(self) -> DataFrame:
        """Return every row that would be orphaned, with the request it blocks."""
        return union_all(
            df.filter(~F.col("goes")).select(
                F.lit(self.root.name).alias("requested_table"),
                F.col("request").alias("requested_key"),
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_key"),
            )
            for table, df in self.reached.items()
        )

    def report(self, **sums: tuple[Table, Column]) -> DataFrame:
        """Aggregate ``sums`` over each request's affected rows, adding ``blockers`` and ``refused``."""
        row_metrics = union_all(
            df.select(
                F.col("request").alias(self.root.key),
                *(
                    (expr if source is table else F.lit(0)).alias(name)
                    for name, (source, expr) in sums.items()
                ),
                (~F.col("goes")).cast("int").alias("blockers"),
            )
            for table, df in self.reached.items()
        )
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in row_metrics.columns[1:]
        )
        report = row_metrics.groupBy(self.root.key).agg(*totals)
        return report.withColumn("refused", F.col("blockers") > 0)

    def carry_out(self, tx: Transaction) -> None:
        """Step: delete the rows of every unblocked request."""
        blocked_requests = tx.stage(
            self.blockers().select("requested_key").distinct().toDF("request")
        )
        rows_to_delete = {
            table: df.filter("goes").join(blocked_requests, "request", "left_anti")
            for table, df in self.reached.items()
        }
        remove_rows(tx, rows_to_delete)


def remove_rows(tx: Transaction, going: Mapping[Table, DataFrame]) -> None:
    """Step: delete the rows in ``going`` without checking foreign keys. Their ids are not reused."""
    tables_with_ids = (table for table in going if table.has_id)
    run_concurrently(
        tx.spark,
        (partial(retire_ids, tx, table, going[table]) for table in tables_with_ids),
    )
    if PAYMENTS in going and HANDLED_RECEIPTS in tx:
        _purge_receipt_state(tx, going[PAYMENTS])
    for table, df in going.items():
        tx.delete(table.name, df, *table.identity)


def _purge_receipt_state(tx: Transaction, deleted_receipts: DataFrame) -> None:
    """Clear deleted receipts' state so the next posting won't count them or treat them as withdrawn."""
    if "bookings" in tx and "posted_amount" in tx["bookings"].columns:
        deleted_by_booking = (
            get_posted_receipts(tx)
            .join(deleted_receipts, PAYMENTS.key, "left_semi")
            .groupBy("booking_id")
        )
        affected_bookings = tx["bookings"].join(
            deleted_by_booking.agg(total("amount").alias("lost")), "booking_id"
        )
        remaining = subtract_amount("posted_amount", "lost").alias("posted_amount")
        tx.update("bookings", affected_bookings.select("booking_id", remaining))
    tx.delete(HANDLED_RECEIPTS, deleted_receipts, PAYMENTS.key)


def _join_to_deleted_parents(
    fk: ForeignKey, children: DataFrame, parents: DataFrame
) -> DataFrame:
    is_cascading = F.lit(fk.on_delete is OnDelete.CASCADE).alias("goes")
    return children.join(
        fk.targets(parents.filter("goes"), "request", is_cascading), list(fk.columns)
    )


def _retained_columns(table: Table) -> list[str]:
    fk_columns = {
        name
        for fk in FOREIGN_KEYS
        if table in (fk.child, fk.parent)
        for name in fk.columns
    }
    stable_fields = (
        field for field in table.fields if not field.added and not field.retired
    )
    return [
        f.name
        for f in stable_fields
        if f.name in {table.key, *fk_columns} or f.type == MONEY
    ]
