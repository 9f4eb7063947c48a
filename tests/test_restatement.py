"""Test that each receipt change is reported by cause in the affected month and project."""

from datetime import date

from plinth.reports.restatement import revenue_restatement
from tests.builders import collect_by_key, payment, write_tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_changes_reconcile_reported_and_restated_totals(spark, tmp_path):
    reported = [
        payment(n, 1, amount)
        for n, amount in enumerate([100, 20, 30, 40, -5, 7], start=1)
    ]
    restated = [
        payment(1, 1, 900),
        payment(3, 1, 33, payment_date=date(2025, 2, 28)),
        payment(4, 1, 40, project_id=2),
        payment(5, 2, -5, payment_date=date(2025, 1, 31)),
        payment(6, 1, 0),
        payment(7, 1, 50),
    ]
    export = write_tables(tmp_path, payments=reported, newer_payments=restated)
    restatement = revenue_restatement(spark, export)
    cause_columns = "added", "withdrawn", "corrected", "moved_in", "moved_out"
    columns = "reported", *cause_columns, "restated", "changed_receipts"
    assert collect_by_key(restatement, ("project_id", "month"), *columns) == {
        (1, JANUARY): (192, 50, -20, 793, 0, -70, 945, 6),
        (1, FEBRUARY): (0, 0, 0, 3, 30, 0, 33, 1),
        (2, JANUARY): (0, 0, 0, 0, 40, 0, 40, 1),
    }
