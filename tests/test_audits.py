"""Test the validation of stored rows against the declared schema constraints."""

from plinth.quality.constraints import check_stored_rules
from tests.builders import (
    agreement,
    block,
    booking,
    buyer,
    instalment,
    payment,
    project,
    template,
    unit,
    write_tables,
)


def test_reports_all_constraint_violations(spark, tmp_path):
    # In each synthetic table, the first row violates constraints and the second is valid.
    data_dir = write_tables(
        tmp_path,
        projects=[project(1, status="active"), project(2, status=None)],
        units=[
            unit(1, status="Sold" * 6, block_code=None),
            unit(2, block_code="🎉" * 10),
        ],
        buyers=[buyer(1, phone="5" * 21), buyer(2, client_name="")],
        bookings=[booking(1, booking_status="Open"), booking(2, booking_price=-1)],
        agreements=[agreement(1, "Done"), agreement(2, "Done", unit_number="U2")],
        payment_schedules=[instalment(1, 16, 5), instalment(1, 15, 0)],
        payments=[payment(1, 1, 5, payment_type="Cash"), payment(2, 1, 5)],
        blocks=[block(1, "A" * 11), block(2, "A")],
        schedule_templates=[*template("x" * 120, 100), *template("Whole", 100)],
    )
    assert sorted(check_stored_rules(spark, data_dir).collect()) == [
        ("agreements", "1", "unit_number:null"),
        ("blocks", "1", "block_code:length"),
        ("bookings", "1", "booking_status:domain"),
        ("buyers", "1", "phone:length"),
        ("payment_schedules", "116", "instalment_no:range"),
        ("payments", "1", "payment_type:domain"),
        ("projects", "1", "status:domain"),
        ("schedule_templates", "x" * 120 + ",1", "template_name:length"),
        ("units", "1", "block_code:null"),
        ("units", "1", "status:domain"),
        ("units", "1", "status:length"),
    ]
