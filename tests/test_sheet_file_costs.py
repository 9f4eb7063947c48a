"""Test that entries are deduplicated across sheet files without copying the unique entries."""

from plinth import Warehouse
from plinth.streaming.entries import deduplicate_entries
from tests.builders import collect_by_key, write_tables


def test_entries_are_rewritten_only_when_duplicates_exist(spark, tmp_path):
    entries = spark.range(1000).selectExpr("id AS seq", "'a.csv' AS file")
    duplicates = spark.range(0, 1000, 10).selectExpr("id AS seq", "'b.csv' AS file")

    def check_deduplication(tx):
        assert deduplicate_entries(tx, entries).inputFiles() == []
        file_by_seq = collect_by_key(
            deduplicate_entries(tx, entries.union(duplicates).union(duplicates)),
            "seq",
            "file",
        )
        assert file_by_seq == {
            seq: "a.csv" if seq % 10 else "b.csv" for seq in range(1000)
        }

    Warehouse(spark, write_tables(tmp_path)).run(check_deduplication)
