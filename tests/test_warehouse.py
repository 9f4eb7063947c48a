"""Tests for atomic commits, defaults for omitted columns and partition-level rewrites."""

from datetime import date
from types import SimpleNamespace

import pytest

from plinth import Warehouse, open_tables
from plinth.domain import start_of_day
from plinth.maintenance.cascade import remove_rows
from plinth.maintenance.clustering import cluster_tables
from plinth.session import run_concurrently
from plinth.sources import files, scratch
from plinth.sources.schemas import UNITS
from tests.builders import booking, collect_by_key, collect_rows, unit, write_tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seed = write_tables(
        tmp_path / "seed", units=[unit(1), unit(2)], bookings=[booking(1)]
    )
    return Warehouse(spark, seed, str(tmp_path / "ware house"))


def set_status(tx, unit_id: int, status: str) -> None:
    tx.update(
        "units", tx.spark.sql(f"SELECT {unit_id}L AS unit_id, '{status}' AS status")
    )


def collect_unit_statuses(tables) -> dict:
    return collect_by_key(tables["units"], "unit_id", "status")


def test_commit_preserves_seed_and_older_snapshots(spark, warehouse, tmp_path):
    first_snapshot = warehouse.run(set_status, 1, "Sold")
    warehouse.run(set_status, 2, "Available")
    assert collect_unit_statuses(open_tables(spark, warehouse.root)) == {
        1: "Sold",
        2: "Available",
    }
    assert collect_unit_statuses(first_snapshot) == {1: "Sold", 2: "Hold"}
    assert collect_unit_statuses(open_tables(spark, str(tmp_path / "seed"))) == {
        1: "Hold",
        2: "Hold",
    }


def test_new_export_inserts_rows_without_reverting_updates_or_deletes(
    spark, warehouse, tmp_path
):
    warehouse.run(set_status, 1, "Sold")
    warehouse.run(remove_rows, {UNITS: spark.sql("SELECT 2L AS unit_id")})
    units = [unit(1), unit(2), unit(9)]
    bookings = [booking(1), booking(2)]
    new_export = write_tables(tmp_path / "newer", units=units, bookings=bookings)
    for _ in range(2):
        snapshot = Warehouse(spark, new_export, warehouse.root).run(lambda tx: None)
        assert collect_unit_statuses(snapshot) == {1: "Sold", 9: "Hold"}
    assert open_tables(spark, warehouse.root)["bookings"].count() == 2


@pytest.mark.parametrize(
    "clash", [unit(5), unit(7, unit_number="New"), unit(7, unit_number="U1")]
)
def test_export_with_conflicting_keys_is_rejected(spark, warehouse, tmp_path, clash):
    new_unit_df = spark.sql(
        "SELECT 5 AS unit_id, 1 AS project_id, 'New' AS unit_number"
    )
    warehouse.run(lambda tx: tx.append("units", new_unit_df))
    reseeded_warehouse = Warehouse(
        spark, write_tables(tmp_path / "newer", units=[clash]), warehouse.root
    )
    with pytest.raises(ValueError, match="exported units clash"):
        reseeded_warehouse.run(set_status, 2, "Sold")


def test_write_failure_rolls_back_transaction(warehouse):
    def job(tx):
        set_status(tx, 1, "Sold")
        tx.marks["progress"] = 1
        tx.append_now("notes", tx.spark.range(1))
        tx.append(
            "broken",
            tx.spark.range(1).selectExpr("string(raise_error('disk full')) AS x"),
        )

    with pytest.raises(Exception, match="disk full"):
        warehouse.run(job)
    snapshot = warehouse.snapshot()
    assert collect_unit_statuses(snapshot) == {1: "Hold", 2: "Hold"}
    assert "notes" not in snapshot and "progress" not in snapshot.marks


def test_later_concurrent_commit_is_rejected(warehouse):
    def conflicting_job(tx):
        set_status(tx, 1, "Sold")
        warehouse.run(set_status, 2, "Available")

    with pytest.raises(FileExistsError):
        warehouse.run(conflicting_job)
    assert collect_unit_statuses(warehouse.snapshot()) == {1: "Hold", 2: "Available"}


def test_defaults_fill_omitted_columns_but_not_nulls(warehouse):
    def job(tx):
        tx.append(
            "bookings", tx.spark.sql("SELECT 2 AS booking_id, NULL AS booking_status")
        )

    as_of = date(2026, 2, 3)
    (row,) = collect_rows(
        warehouse.run(job, as_of=as_of)["bookings"].filter("booking_id = 2")
    )
    assert row["booking_status"] is None and row["remarks"] is None
    assert row["agreement_threshold_percent"] == 20
    assert (row["booking_date"], row["created_at"]) == (as_of, start_of_day(as_of))


def test_changes_rewrite_only_affected_partitions(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", units=[unit(n * 7 % 50) for n in range(50)])
    warehouse = Warehouse(spark, seed, str(tmp_path / "ware house"))
    initial_paths = set(warehouse.run(cluster_tables, ["units"], 10).paths("units"))

    def job(tx):
        set_status(tx, 3, "Sold")
        tx.delete("units", spark.range(45, 46).toDF("unit_id"), "unit_id")
        tx.append("units", spark.range(45, 60, 7).toDF("unit_id"))

    snapshot = warehouse.run(job)
    inserted = dict.fromkeys([45, 52, 59], "Available")
    assert (
        collect_unit_statuses(snapshot)
        == dict.fromkeys(range(50), "Hold") | {3: "Sold"} | inserted
    )
    assert (
        len(initial_paths) == 5
        and len(initial_paths & set(snapshot.paths("units"))) >= 3
    )


def test_noop_job_creates_no_commit(spark, warehouse):
    def noop_job(tx):
        empty_df = tx["units"].filter("unit_id < 0")
        tx.update("units", empty_df.select("unit_id", "status"))
        tx.append("units", empty_df)
        tx.append_now("bookings", tx["bookings"].limit(0))

    warehouse.run(noop_job)
    assert not files.exists(spark, f"{warehouse.root}/_commits")


def test_staged_files_are_deleted_after_commit(spark, warehouse):
    staged_paths = []

    def job(tx):
        staged_df = run_concurrently(spark, [lambda: tx.stage(tx["units"])])[0]
        staged_paths.extend(staged_df.inputFiles())
        tx.replace("copy", staged_df)

    assert warehouse.run(job)["copy"].count() == 2
    assert staged_paths and not any(files.exists(spark, path) for path in staged_paths)


def test_missing_table_raises_key_error(spark, tmp_path):
    with pytest.raises(KeyError, match="No table named payments"):
        open_tables(spark, str(tmp_path))["payments"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_root(session) == "hdfs:///shared"
