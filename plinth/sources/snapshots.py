"""Consistent table snapshots, and the transactions that produce them.

A job writes its changes to new folders: either whole tables or, for a partitioned table, only the
changed partitions. A small manifest, written last, lists the current folders of each table::

    warehouse/
        _snapshots/000000007.json
        bookings/<run>/
        payment_schedules/<run>/due_month=202507/

This makes commits atomic: a failed job changes nothing, and readers never see partial results.
"""

import json
import uuid
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.operators.joins import make_key_pruner, union_all
from plinth.operators.merge import apply_changes, conform_to_schema
from plinth.operators.sieve import MIN_PREFILTER_ROWS, sieve
from plinth.session import run_concurrently
from plinth.sources import files, scratch
from plinth.sources.parquet import Partitioning, read_paths, write_table
from plinth.sources.schemas import TABLES

Tables = Mapping[str, DataFrame]
Source = str | Tables
Step = Callable[[DataFrame], DataFrame]

# Prefix for progress marks that only avoid a scan. Loading a newer export invalidates them.
SHORTCUT = "shortcut/"


@dataclass(frozen=True)
class TableLocation:
    """A table's schema and storage folders. ``exported`` is true until a job modifies the table."""

    schema: StructType
    folders: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    exported: bool = False


@dataclass(frozen=True)
class _Plan:
    """A table's pending ``steps``. ``hit`` identifies affected rows; ``adds`` flags inserts."""

    steps: tuple[Step, ...] = ()
    hit: tuple[DataFrame | Column, ...] = ()
    adds: bool = False
    sort: bool = False
    partitioning: Partitioning | None = None

    def then(self, step: Step, *affected: DataFrame | Column) -> "_Plan":
        adds = self.adds or not affected
        return replace(
            self,
            steps=(*self.steps, step),
            hit=self.hit + affected,
            adds=adds,
            sort=True,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step(df)
        return df

    def is_keyed_by(self, column: str) -> bool:
        return all(
            isinstance(affected, DataFrame) and column in affected.columns
            for affected in self.hit
        )


class Snapshot(Tables):
    """A point-in-time mapping of table names to DataFrames. ``marks`` tracks job progress."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, TableLocation],
        marks: Mapping[str, int | str],
    ):
        self.spark = spark
        self.locations = dict(locations)
        self.marks = dict(marks)
        self._scans: dict[tuple, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self.locations)

    def __len__(self) -> int:
        return len(self.locations)

    def __contains__(self, name: object) -> bool:
        return name in self.locations

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"No table named {name}; there are: {', '.join(self) or 'none'}"
            )
        return self._rows(name, self.locations[name].folders)

    def paths(self, name: str) -> list[str]:
        """Return a table's plain Parquet folders, for readers outside this library."""
        return list(self.locations[name].folders)

    def _rows(self, name: str, folders: tuple[str, ...]) -> DataFrame:
        schema = self.locations[name].schema
        if (schema, folders) not in self._scans:
            self._scans[schema, folders] = read_paths(self.spark, schema, folders)
        return self._scans[schema, folders]


class Transaction(Snapshot):
    """A mutable snapshot whose reads include its own uncommitted changes.

    Changes are transformations that stay lazy until ``write``, so several steps on one table cost
    a single write. Appended rows go to a new folder without rewriting existing data.
    """

    def __init__(self, base: Snapshot, root: str, now: datetime):
        super().__init__(base.spark, base.locations, base.marks)
        self.now = now
        self._root = root
        self._plans: dict[str, _Plan] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse. The result is only valid within this transaction."""
        return scratch.materialize(df, "stage", self.spark)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, filling missing columns with their defaults."""
        df = self._conform(name, df)
        self.locations.setdefault(name, TableLocation(df.schema))
        self._plans[name] = self._plan(name).then(
            lambda existing: existing.unionByName(df)
        )

    def append_now(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``append``, but write immediately and return the written rows for reuse."""
        df = self._conform(name, df)
        location = self.locations.setdefault(name, TableLocation(df.schema))
        new_folders = write_table(
            name, df, self.new_path(name), location.partitioning, sort=True
        )
        df = super()._rows(name, new_folders)
        if self._plan(name).hit:
            self.append(name, df)
        else:
            self._add_folders(name, new_folders)
        return df

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite a table with ``df``, keeping its ``partitioning`` unless a new one is given."""
        if name in self:
            partitioning = partitioning or self.locations[name].partitioning
        self.locations[name] = TableLocation(df.schema, partitioning=partitioning)
        self._plans[name] = _Plan((df.unionByName,), adds=True, sort=bool(partitioning))

    def replace_now(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``replace``, but write immediately and return the written rows for reuse."""
        self.replace(name, df)
        self._write(name)
        return self[name]

    def edit(self, name: str, affected: DataFrame | Column, step: Step) -> None:
        """Add a row-level ``step`` that changes only ``affected`` rows (keys or a predicate)."""
        self._plans[name] = self._plan(name).then(step, affected)

    def update(
        self, name: str, changes: DataFrame, key_cols: Sequence[str] | None = None
    ) -> None:
        """Apply ``changes`` to rows matched on ``key_cols`` (default: the table's first column)."""
        key_cols = list(key_cols or self.locations[name].schema.names[:1])
        changes = changes.dropna("all", subset=changes.drop(*key_cols).columns)
        self.edit(
            name,
            changes.select(key_cols),
            lambda df: apply_changes(df, changes, key_cols),
        )

    def delete(self, name: str, deletes: DataFrame, *key_cols: str) -> None:
        """Delete existing rows that match ``deletes`` on ``key_cols``."""
        deletes = deletes.select(*key_cols)
        self.edit(
            name,
            deletes,
            lambda df: df.join(deletes, list(key_cols), "anti").select(df.columns),
        )

    def partition(self, name: str, partitioning: Partitioning) -> None:
        """Partition an unpartitioned table, but only if this job has to rewrite it anyway."""
        self._plans[name] = replace(
            self._plan(name), partitioning=partitioning, sort=True
        )

    def attach(self, name: str, path: str) -> None:
        """Register an export as a table without copying its data."""
        self.locations[name] = _export_location(name, path)
        self._plans.pop(name, None)

    def new_path(self, name: str) -> str:
        """Return a unique warehouse path for table data or a fitted model."""
        return f"{self._root}/{name}/{uuid.uuid4().hex}"

    def write(self) -> Snapshot:
        """Write all changed tables concurrently. Readers see them only once they are published."""
        run_concurrently(
            self.spark, [partial(self._write, name) for name in self._plans]
        )
        return Snapshot(self.spark, self.locations, self.marks)

    def _plan(self, name: str) -> _Plan:
        return self._plans.get(name, _Plan())

    def _rows(self, name: str, folders: tuple[str, ...]) -> DataFrame:
        return self._plan(name).apply(super()._rows(name, folders))

    def _rewritten(self, name: str, folders: tuple[str, ...]) -> DataFrame:
        """Like ``_rows``, but prefilter large tables so most unaffected rows bypass the joins."""
        plan, existing = self._plans[name], super()._rows(name, folders)
        key_cols = [
            F.col(f.name).cast(f.dataType)
            for f in existing.schema
            if plan.is_keyed_by(f.name)
        ]
        if (
            not folders
            or not key_cols
            or (row_count := existing.count()) < MIN_PREFILTER_ROWS
        ):
            return plan.apply(existing)
        affected_keys = union_all(affected.select(key_cols) for affected in plan.hit)
        if (key_count := affected_keys.count()) > row_count // 2:
            return plan.apply(existing)
        might_match = sieve(affected_keys, key_count)
        return plan.apply(existing.filter(might_match)).unionByName(
            existing.filter(~might_match)
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        table_def = TABLES.get(name)
        target = self.locations.get(name, table_def)
        return (
            df
            if target is None
            else conform_to_schema(df, target.schema, table_def, self.now)
        )

    def _write(self, name: str) -> None:
        plan = self._plans[name]
        location = self.locations[name]
        stale_folders = self._stale_folders(name)
        if stale_folders or plan.adds:
            unchanged_folders = tuple(
                folder for folder in location.folders if folder not in stale_folders
            )
            partitioning = location.partitioning or (
                None if unchanged_folders else plan.partitioning
            )
            df = self._rewritten(name, stale_folders)
            new_folders = write_table(
                name, df, self.new_path(name), partitioning, plan.sort
            )
            self.locations[name] = replace(
                location, folders=unchanged_folders, partitioning=partitioning
            )
            self._add_folders(name, new_folders)
        del self._plans[name]

    def _add_folders(self, name: str, new_folders: tuple[str, ...]) -> None:
        location = self.locations[name]
        # Spark never writes empty partitions, and an empty table keeps one folder for its schema.
        skip_empty_check = location.partitioning or not location.folders
        if skip_empty_check or not super()._rows(name, new_folders).isEmpty():
            folders = location.folders + new_folders
            self.locations[name] = replace(location, folders=folders, exported=False)

    def _stale_folders(self, name: str) -> tuple[str, ...]:
        """Return the folders to rewrite: changed partitions, or all of an unpartitioned table."""
        plan = self._plans[name]
        location = self.locations[name]
        if not plan.hit or not location.folders:
            return ()
        existing = super()._rows(name, location.folders)
        partitioning = location.partitioning
        affected_dfs = [
            existing.filter(affected) if isinstance(affected, Column) else affected
            for affected in plan.hit
        ]
        if not partitioning:
            return () if all(df.isEmpty() for df in affected_dfs) else location.folders

        def get_partition_values(df: DataFrame) -> DataFrame:
            field = location.schema[partitioning.column]
            if field.name not in df.columns:
                df = make_key_pruner(df, df.columns[0])(existing).join(
                    df, df.columns, "left_semi"
                )
            return df.select(F.col(field.name).cast(field.dataType)).select(
                partitioning.value
            )

        changed_partitions = {
            value
            for (value,) in union_all(map(get_partition_values, affected_dfs))
            .distinct()
            .collect()
        }
        return partitioning.pick(location.folders, changed_partitions)


def read_pruned(
    tables: Tables,
    name: str,
    partitioning: Partitioning,
    partition_values: Container[int],
) -> DataFrame:
    """Read only the given partitions, or the whole table if it does not use ``partitioning``."""
    if not isinstance(tables, Snapshot) or name not in tables:
        return tables[name]
    location = tables.locations[name]
    if location.partitioning != partitioning:
        return tables[name]
    return tables._rows(name, partitioning.pick(location.folders, partition_values))


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables in an export folder, a warehouse folder or a mapping of DataFrames."""
    return source if isinstance(source, Mapping) else open_snapshot(spark, source)


def open_snapshot(spark: SparkSession, folder: str, version: int = 0) -> Snapshot:
    """Open an export folder, or a warehouse at the given ``version`` (default: latest)."""
    version = version or get_latest_version(spark, folder)
    if not version:
        paths = get_export_paths(spark, folder)
        return Snapshot(
            spark,
            {name: _export_location(name, path) for name, path in paths.items()},
            {},
        )
    manifest = json.loads(files.read_text(spark, _pointer_path(folder, version)))
    locations = {
        name: TableLocation(
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["folders"]),
            metadata["partitioning"] and Partitioning(**metadata["partitioning"]),
            metadata["exported"],
        )
        for name, metadata in manifest["tables"].items()
    }
    return Snapshot(spark, locations, manifest["marks"])


def publish_snapshot(snapshot: Snapshot, root: str, version: int) -> None:
    """Write the manifest for ``version``. Raises ``FileExistsError`` on a concurrent commit."""
    tables = {
        name: asdict(replace(location, schema=location.schema.jsonValue()))
        for name, location in snapshot.locations.items()
    }
    manifest = json.dumps({"marks": snapshot.marks, "tables": tables})
    files.write_text_atomically(snapshot.spark, _pointer_path(root, version), manifest)


def get_latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest version, or 0. Versions are consecutive, so probing avoids a listing."""
    version, step = 0, 1
    while step:
        if files.exists(spark, _pointer_path(root, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version


def get_export_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each declared table found in ``folder`` as ``<table>.parquet``."""
    folder, file_names = files.qualify_path(spark, folder), files.list_folder(
        spark, folder
    )
    return {
        name: f"{folder}/{name}.parquet"
        for name in TABLES
        if f"{name}.parquet" in file_names
    }


def _export_location(name: str, path: str) -> TableLocation:
    return TableLocation(TABLES[name].schema, (path,), exported=True)


def _pointer_path(root: str, version: int) -> str:
    return f"{root}/_snapshots/{version:09d}.json"
