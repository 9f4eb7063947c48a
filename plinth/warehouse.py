"""Run jobs as atomic transactions on a directory of tables."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import SparkSession

from plinth.domain import AS_OF, start_of_day
from plinth.exports.arrival import ingest_exports
from plinth.sources import files, scratch
from plinth.sources.snapshots import (
    Snapshot,
    Transaction,
    get_export_paths,
    get_latest_version,
    open_snapshot,
    publish_snapshot,
)

_LOG = logging.getLogger(__name__)


class Warehouse:
    """A directory of tables to which each job commits a new snapshot. Run one writer at a time.

    ``data_dir`` is an export directory, or another warehouse to start from, and is never modified.
    If it contains an export that has not been ingested yet, the next job merges that in first.
    ``root`` defaults to a new directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.new_scratch_folder(spark, "warehouse").path
        )
        self._data_dir = data_dir

    def snapshot(self) -> Snapshot:
        """Return the tables as the next job would read them, including pending exports."""
        return self._begin(
            self._base(get_latest_version(self.spark, self.root)), start_of_day(AS_OF)
        )

    def run(
        self, job: Callable[..., object], *args: object, as_of: date = AS_OF
    ) -> Snapshot:
        """Run ``job(transaction, *args)`` for a business date and commit its changes atomically."""
        return self.commit(lambda tx: job(tx, *args), start_of_day(as_of))

    def commit(self, job: Callable[[Transaction], object], now: datetime) -> Snapshot:
        """Run ``job`` at timestamp ``now`` and commit atomically, unless nothing changed."""
        version = get_latest_version(self.spark, self.root)
        before = self._base(version)
        with scratch.temporary_tables(self.spark):
            tx = self._begin(before, now)
            if not version:
                before = Snapshot(self.spark, tx.locations, tx.marks)
            job(tx)
            after = tx.write()
        changed_tables = [
            name
            for name in after
            if after.locations[name] != before.locations.get(name)
        ]
        if changed_tables or after.marks != before.marks:
            publish_snapshot(after, self.root, version + 1)
            _LOG.info(
                "Snapshot %d of %s changed: %s",
                version + 1,
                self.root,
                ", ".join(changed_tables),
            )
        return after

    def _base(self, version: int) -> Snapshot:
        base_dir = self.root if version else self._data_dir
        version = version or get_latest_version(self.spark, base_dir)
        return (
            open_snapshot(self.spark, base_dir, version)
            if version
            else Snapshot(self.spark, {}, {})
        )

    def _begin(self, base: Snapshot, now: datetime) -> Transaction:
        tx = Transaction(base, self.root, now)
        ingest_exports(tx, get_export_paths(self.spark, self._data_dir))
        return tx
