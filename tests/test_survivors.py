"""Buyer deduplication also remaps quarantined rows and rows from later exports."""

from plinth import Warehouse, open_tables
from plinth.maintenance.buyers import merge_duplicate_buyers
from plinth.maintenance.orphans import quarantine_orphans
from plinth.sources.snapshots import get_latest_version
from tests.builders import agreement, booking, buyer, collect_by_key
from tests.test_release import write_export

BUYERS = [buyer(1), buyer(2, email="c1@example.com"), buyer(3)]


def test_later_export_rows_are_remapped_to_surviving_buyer(spark, tmp_path):
    root = str(tmp_path / "ledger")
    initial_bookings = [booking(1, client_id=2), booking(2, client_id=3)]
    merge_duplicate_buyers(
        spark,
        write_export(tmp_path / "a", buyers=BUYERS, bookings=initial_bookings),
        root,
    )

    bookings = [*(booking(n, client_id=2) for n in (1, 2, 3)), booking(4, client_id=3)]
    agreements = [agreement(3, "Done", client_id=2)]
    new_export = write_export(
        tmp_path / "b", buyers=BUYERS, bookings=bookings, agreements=agreements
    )
    snapshot = Warehouse(spark, new_export, root).run(lambda tx: None)
    assert collect_by_key(snapshot["bookings"], "booking_id", "client_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 3,
    }
    assert collect_by_key(snapshot["agreements"], "booking_id", "client_id") == {3: 1}
    assert set(collect_by_key(snapshot["buyers"], "client_id")) == {1, 3}


def test_quarantined_rows_are_remapped_to_surviving_buyer(spark, tmp_path):
    bookings = [booking(1), booking(2, client_id=2), booking(3, client_id=3)]
    agreements = [agreement(2, "Done", client_id=2)]
    seed = write_export(
        tmp_path / "a", buyers=BUYERS, bookings=bookings, agreements=agreements
    )
    root = str(tmp_path / "ledger")
    for job in quarantine_orphans, merge_duplicate_buyers, merge_duplicate_buyers:
        job(spark, seed, root)

    snapshot = open_tables(spark, root)
    assert collect_by_key(
        snapshot["quarantined_bookings"], "booking_id", "client_id"
    ) == {2: 1, 3: 3}
    assert collect_by_key(
        snapshot["quarantined_agreements"], "booking_id", "client_id"
    ) == {2: 1}
    assert get_latest_version(spark, root) == 2
