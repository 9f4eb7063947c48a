"""Generate a small random ledger with far more data quality issues than a real one.

All data, including the deliberately corrupted text, is synthetic. Values are drawn from short
lists, so ties, duplicates and boundary values are common. Keys are skewed: one booking has a third
of the payments and journal events, and one unit has a third of the bookings.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from plinth.domain import Agreement, Booking, Instalment, Project, Unit
from plinth.sources.schemas import (
    AGREEMENT_COLUMNS,
    BOOKING_SHEET,
    CLIENT_SHEET,
    PAYLOAD_SHEET,
    PAYMENT_SHEET,
    TEMPLATE_SHEET,
)
from tests import builders as make

NUM_BOOKINGS = 90
NUM_UNITS = 70
NUM_BUYERS = 80
NUM_PROJECTS = 12
LARGE_ID_OFFSET = 2**40

TEMPLATES = [
    *make.template("Rising", 10, 20, 30, 40),
    *make.template("rising", 50, 50, 0),
    *make.template("Thirds", "33.33", "33.33", "33.34", first=13),
    *make.template("Rebate", 60, -10, 50),
    *make.template("Short", 50, "49.99"),
    *make.template("Early", 50, 50, first=0),
    *make.template("", 100),
]
TEMPLATE_NAMES = ["Rising"] * 6 + [
    "rising",
    "Thirds",
    "Rebate",
    "Short",
    "Early",
    "None",
    "",
    None,
]
FREE_TEXT = [None, "", " padded\t", 'a, "b"\nc\\', "नमस्ते 🎉"]
DIRTY_NUMBERS = [
    None,
    "",
    "NA",
    "Rs 5",
    "0",
    "-0.004",
    "1e10",
    "9999999999.995",
    "7",
    ".5x",
    "+3.",
]
DIRTY_DATES = [
    None,
    "",
    "31/12/2024",
    "2025-02-30",
    "2025-2-3",
    "2/29/2023",
    "2025-01-01 10:00",
]


class _MessyRandom(random.Random):
    def mostly(self, default, *alternatives, rate=0.12):
        """Return ``default``, or with probability ``rate`` an alternative (None if none given)."""
        return self.choice(alternatives or [None]) if self.random() < rate else default

    def money(self) -> Decimal:
        amount = self.choice([50, 100, 100, 150, 200, 300, "99.99", "0.01"])
        return Decimal(self.mostly(amount, 0, -100, "-0.40", 1000, "-999.50", rate=0.2))

    def price(self) -> Decimal:
        return Decimal(
            self.mostly(1000, 0, -500, "100.01", 20000, "12345678.50", rate=0.3)
        )

    def day(self) -> date:
        offset = self.choice([-91, -90, -61, -60, -31, -30, -4, -1, 0, 1, 3, 5, 6])
        return date(2025, 7, 1) + timedelta(
            self.mostly(offset, -self.randrange(3000), rate=0.4)
        )

    def instant(self) -> datetime | None:
        start = datetime(2024, 12, 29, tzinfo=timezone.utc)
        return self.mostly(start + timedelta(self.randrange(5)))

    def booking_id(self) -> int:
        return self.mostly(self.randint(1, NUM_BOOKINGS + 4), 1, rate=1 / 3)

    def loose_code(self) -> str | None:
        code = f"BK{self.booking_id()}"
        return self.mostly(code, f" {code.lower()} ", f"{code}\t", "", None, rate=0.3)

    def number_cell(self, value: Decimal) -> str | None:
        variants = [
            f"{value}",
            f"{value:,.2f}/-",
            f"\xa0{value} only",
            f"{value * 100:.0f}E-2",
        ]
        return self.mostly(self.choice(variants), *DIRTY_NUMBERS, rate=0.06)

    def date_cell(self) -> str | None:
        day = self.day()
        variants = [
            f"{day}",
            f"\t{day}\n",
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
        ]
        return self.mostly(self.choice(variants), *DIRTY_DATES, rate=0.06)

    def text(self, default: str, max_length: int) -> str | None:
        return self.mostly(
            default, None, "", " ", "🎉" * max_length, "x" * (max_length + 1), rate=0.06
        )

    def payment_type(self) -> str | None:
        return self.mostly(
            self.choice(["Loan", "Self Transfer"]), None, "", "loan", " Loan\t"
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, in random order."""
    dice = _MessyRandom(seed)
    tables = _generate_master_data(dice) | _generate_sales(dice)
    tables["payments"] = _generate_payments(dice, tables)
    tables |= _generate_staging_tables(dice)
    tables |= {
        "submissions": _generate_submissions(dice),
        "ledger_events": _generate_journal(dice),
    }
    tables |= {
        "blocks": _generate_blocks(dice),
        "ledger_deliveries": _generate_deliveries(dice, tables),
    }
    tables = {name: dice.sample(rows, len(rows)) for name, rows in tables.items()}
    for row in tables["buyers"]:
        retention_cutoff = datetime(2022, 7, 1, tzinfo=timezone.utc)
        row["created_at"] = dice.mostly(
            retention_cutoff + timedelta(seconds=dice.randint(-2, 1))
        )
    for row in tables["projects"]:
        if row["status"] == Project.ACTIVE and row["project_id"] % 4:
            row["status"] = Project.COMPLETED
    snapshot_generators = {
        "newer_bookings": _generate_newer_bookings,
        "newer_payments": _generate_newer_payments,
    }
    return tables | {
        name: generate(dice, tables) for name, generate in snapshot_generators.items()
    }


def _project_id_for_unit(unit_id: int) -> int:
    return unit_id % NUM_PROJECTS + 1


def _generate_master_data(dice: _MessyRandom) -> dict[str, list[dict]]:
    projects = [
        make.project(
            n, project_name=f"P{min(n, 10)}", status=dice.mostly(Project.ALL[n % 2 * 2])
        )
        for n in (*range(1, NUM_PROJECTS), 99)
    ]
    units = [
        make.unit(
            n,
            project_id=_project_id_for_unit(n),
            unit_number=f"U{n // NUM_PROJECTS}",
            block_code=dice.choice("AaB"),
            floor_number=dice.mostly(n % 9),
            total_price=dice.mostly(dice.price()),
            status=dice.mostly(dice.choice(Unit.ALL), None, "sold"),
        )
        for n in range(1, NUM_UNITS)
    ]
    buyers = [
        make.buyer(
            n,
            client_name=dice.mostly(f"Buyer {n}", " 100% Ünï\t"),
            phone=dice.mostly(
                f"+91 55500-{dice.randrange(90):05}", "0" * 10, "12345", rate=0.4
            ),
            email=dice.mostly(
                f"C{dice.randrange(150)}@example.com\xa0", None, "", "NA", rate=0.3
            ),
            id_number=dice.mostly(f"\tdoc{dice.randrange(20, 200)}"),
            dob=dice.choice(
                [None, date(1980, 7, 1), date(1984, 2, 29), date(1990, 1, 7)]
            ),
        )
        for n in range(1, NUM_BUYERS)
    ]
    return {
        "projects": projects,
        "schedule_templates": TEMPLATES,
        "units": units,
        "buyers": buyers,
    }


def _generate_sales(dice: _MessyRandom) -> dict[str, list[dict]]:
    bookings, agreements, schedules = [], [], []
    for n in range(1, NUM_BOOKINGS + 3):
        unit_id = dice.mostly(dice.randint(1, NUM_UNITS + 3), 1, rate=1 / 3)
        if n <= NUM_BOOKINGS:
            bookings.append(
                make.booking(
                    n,
                    booking_code=f"bk{n - 1}" if n % 10 == 2 else f"BK{n}",
                    project_id=dice.mostly(
                        _project_id_for_unit(unit_id), 3, 50, rate=0.05
                    ),
                    unit_id=unit_id,
                    client_id=dice.randint(1, NUM_BUYERS + 3),
                    booking_date=dice.mostly(dice.day()),
                    booking_price=15000 if n == 1 else dice.price(),
                    agreement_threshold_amount=dice.mostly(
                        200, None, 0, -1, 1500, rate=0.4
                    ),
                    booking_status=dice.mostly(dice.choice(Booking.ALL)),
                    booked_by=dice.choice(
                        [None, "", "\xa0", "Asha", " ASHA\t", "Émile", "émile"]
                    ),
                    remarks=dice.choice(FREE_TEXT),
                    schedule_template=dice.choice(TEMPLATE_NAMES),
                    created_at=dice.instant(),
                )
            )
        if dice.random() < 0.55:
            status = dice.mostly(Agreement.DONE, None, *Agreement.ALL, rate=0.5)
            unit_number = dice.choice([None, "U0", "u1"])
            agreements.append(make.agreement(n, status, unit_number=unit_number))
        for instalment_no in dice.sample(
            range(1, 16), 15 if n == 1 else dice.choice([0, 0, 3, 5, 8])
        ):
            schedules.append(
                make.instalment(
                    n,
                    instalment_no,
                    dice.money() * (10 if n == 1 else 1),
                    due_date=dice.mostly(dice.day()),
                    status=dice.mostly(
                        Instalment.PENDING, None, *Instalment.ALL, rate=0.4
                    ),
                    last_reminder_sent_at=dice.mostly(None, dice.instant()),
                    remarks=dice.choice(FREE_TEXT),
                )
            )
    return {
        "bookings": bookings,
        "agreements": agreements,
        "payment_schedules": schedules,
    }


def _generate_payments(dice: _MessyRandom, tables: dict[str, list[dict]]) -> list[dict]:
    project_by_booking = {
        row["booking_id"]: row["project_id"] for row in tables["bookings"]
    }
    payments = []
    for n in range(700):
        booking_id = dice.booking_id()
        schedule_id = dice.mostly(booking_id, dice.booking_id()) * 100 + dice.randint(
            1, 15
        )
        payments.append(
            make.payment(
                LARGE_ID_OFFSET + 7 * n,
                booking_id,
                dice.money(),
                receipt_no=f"R{n}",
                project_id=dice.mostly(
                    project_by_booking.get(booking_id, 1), 5, 50, rate=0.01
                ),
                schedule_id=dice.mostly(None, schedule_id, rate=0.25),
                payment_date=dice.day(),
                gst_amount=dice.mostly(0, "0.01", rate=0.02),
                payment_type=dice.payment_type(),
                created_at=dice.instant() if n < 300 else None,
            )
        )
    return payments


def _generate_staging_tables(dice: _MessyRandom) -> dict[str, list[dict]]:
    payments, instalments = [], []
    for n in range(250):
        amount = dice.money()
        payments.append(
            {
                "line_no": 3 * n - 20,
                "booking_code": dice.loose_code(),
                "receipt_no": dice.text(f"R{dice.randrange(670, 900)}", 50),
                "payment_date": dice.mostly(dice.day(), rate=0.04),
                "amount": dice.mostly(amount, rate=0.04),
                "basic_amount": dice.mostly(amount - 1, None, amount),
                "gst_amount": dice.mostly(1, rate=0.04),
                "payment_mode": dice.text("Cheque", 50),
                "payment_type": dice.payment_type(),
                "bank_name": dice.text("Some Bank", 100),
            }
        )
        instalments.append(
            {
                "line_no": LARGE_ID_OFFSET + n,
                "booking_code": dice.loose_code(),
                "instalment_no": dice.mostly(dice.randint(0, 16), rate=0.04),
                "milestone_name": dice.text("Slab", 100),
                "due_date": dice.mostly(dice.day()),
                "due_amount": dice.mostly(amount, rate=0.04),
                "gst_amount": dice.mostly(5),
                "status": dice.mostly(
                    dice.choice(Instalment.ALL), None, "", "pending" * 3
                ),
                "created_at": dice.instant(),
            }
        )
    return {"staging_payments": payments, "staging_payment_schedules": instalments}


def _generate_client_cells(dice: _MessyRandom) -> dict:
    return {
        "client_code": dice.text(
            f"C{dice.randint(NUM_BUYERS - 5, NUM_BUYERS + 40)}", 30
        ),
        "client_name": dice.text("New Buyer", 150),
        "phone": dice.text("5550001", 20),
        "dob": dice.date_cell(),
        "email": dice.text("new@example.com", 150),
        "address": dice.choice(FREE_TEXT),
    }


def _generate_booking_cells(dice: _MessyRandom) -> dict:
    return {
        "booking_code": dice.text(
            f"BK{dice.randint(NUM_BOOKINGS - 3, NUM_BOOKINGS + 60)}", 50
        ),
        "project_name": dice.text(f"P{dice.randint(1, 11)}", 150),
        "unit_number": dice.text(f"U{dice.randint(0, 5)}", 20),
        "client_code": dice.text(
            f"C{dice.randint(NUM_BUYERS - 30, NUM_BUYERS + 40)}", 30
        ),
        "booking_date": dice.date_cell(),
        "booking_price": dice.number_cell(dice.choice([Decimal(300), dice.price()])),
        "agreement_threshold_amount": dice.number_cell(Decimal(200)),
        "schedule_template": dice.choice(TEMPLATE_NAMES),
        "remarks": dice.choice(FREE_TEXT),
    }


def _generate_payment_cells(dice: _MessyRandom) -> dict:
    amount = dice.money()
    booking_id = dice.choice(
        [dice.booking_id(), dice.randint(NUM_BOOKINGS, NUM_BOOKINGS + 60)]
    )
    return {
        "booking_code": dice.text(f"BK{booking_id}", 50),
        "instalment_no": dice.choice([None, "", "2nd"]),
        "receipt_no": dice.text(f"R{dice.randrange(650, 1600)}", 50),
        "payment_date": dice.date_cell(),
        "amount": dice.number_cell(amount),
        "basic_amount": dice.number_cell(amount - 1),
        "gst_amount": dice.number_cell(Decimal(1)),
        "payment_mode": dice.text(" Cheque ", 50),
        "payment_type": dice.payment_type(),
        "bank_name": dice.text("Some Bank", 100),
        "remarks": dice.choice(FREE_TEXT),
    }


def _generate_payload_cells(dice: _MessyRandom) -> dict:
    amount = dice.money()
    fields = {
        "project_id": dice.mostly(dice.randint(1, NUM_PROJECTS), "3", 1.5, 2**70),
        "booking_id": dice.mostly(dice.booking_id(), "7", " 7", "x", 500, rate=0.2),
        "receipt_no": dice.text(f"R{dice.randrange(695, 760)}", 50),
        "payment_date": dice.mostly(f"{dice.day()}", *DIRTY_DATES),
        "amount": dice.mostly(float(amount), f"{amount}", "1,000", 1e12, True),
        "basic_amount": dice.mostly(f"{amount:.2f}1", 5),
        "gst_amount": 0,
        "payment_type": dice.payment_type(),
        "remarks": dice.choice(FREE_TEXT),
        "extra": {"nested": [1, None]},
    }
    payload = json.dumps(
        {name: value for name, value in fields.items() if dice.random() > 0.02}
    )
    return {
        "payload": dice.mostly(
            payload, None, "", "null", f"[{payload}]", payload[:-1], f"{payload} x"
        )
    }


def _generate_template_cells(dice: _MessyRandom) -> dict:
    return {
        "template_name": dice.text(dice.choice(["Rising", " New ", "New", "new"]), 100),
        "instalment_no": dice.mostly(
            f"{dice.randint(0, 16)}th", None, "2.5", "2.0", "3e9", "-1"
        ),
        "milestone_name": dice.text("\tSlab ", 150),
        "percentage": dice.mostly(
            "12.345%", "999.995", "999.994", *DIRTY_NUMBERS, rate=0.3
        ),
    }


def _generate_submissions(dice: _MessyRandom) -> list[dict]:
    cell_generators = {
        CLIENT_SHEET: _generate_client_cells,
        BOOKING_SHEET: _generate_booking_cells,
        PAYMENT_SHEET: _generate_payment_cells,
        PAYLOAD_SHEET: _generate_payload_cells,
        TEMPLATE_SHEET: _generate_template_cells,
    }
    entries = []
    for n, sheet in enumerate(
        dice.choices(list(cell_generators), [2, 4, 9, 3, 2], k=1200)
    ):
        entry = make.entry(
            LARGE_ID_OFFSET + 3 * n, sheet, **cell_generators[sheet](dice)
        )
        entry["submit"] = dice.mostly(
            entry["submit"], "true", "TRUE", "", None, rate=0.06
        )
        entry["sheet_name"] = dice.mostly(
            sheet.name, sheet.name.lower(), None, rate=0.03
        )
        entries.append(entry)
    return entries


def _generate_journal(dice: _MessyRandom) -> list[dict]:
    kinds = [
        "booking",
        "payment",
        "due_date",
        "sweep",
        "booking_status",
        "agreement_status",
        "x",
    ]
    events = []
    for n, kind in enumerate(dice.choices(kinds, [5, 14, 6, 3, 1, 2, 1], k=2400)):
        booking_id = dice.booking_id()
        statuses = (
            Booking.ALL
            if kind == "booking_status"
            else (Agreement.DONE, *Agreement.ALL)
        )
        instalment_no = dice.choice([1, 2, 3, 4, 14, 16])
        event = make.event(
            LARGE_ID_OFFSET + 5 * n,
            booking_id,
            kind,
            event_at=dice.instant(),
            unit_id=dice.mostly(dice.randint(1, NUM_UNITS + 3)),
            booking_price=dice.mostly(
                Decimal(15000) if booking_id == 1 else dice.price()
            ),
            threshold_amount=dice.mostly(Decimal(200), None, Decimal(0), rate=0.3),
            schedule_template=dice.choice(TEMPLATE_NAMES),
            amount=dice.mostly(dice.money(), rate=0.04),
            instalment_no=dice.mostly(
                instalment_no, rate=0.8 if kind == "payment" else 0.05
            ),
            on_date=dice.mostly(dice.day()),
            status=dice.mostly(dice.choice(statuses)),
        )
        events.extend([event] * dice.mostly(1, 2, 3))
    return events


def _generate_blocks(dice: _MessyRandom) -> list[dict]:
    block_keys = [
        (project_id, code)
        for project_id in range(1, NUM_PROJECTS + 2)
        for code in "AaBC"
    ]
    return [
        make.block(
            LARGE_ID_OFFSET + n,
            code,
            project_id=project_id,
            total_floors=dice.mostly(4),
        )
        for n, (project_id, code) in enumerate(block_keys)
        if dice.random() < 0.9
    ]


def _generate_deliveries(
    dice: _MessyRandom, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate three batches with late, duplicate and missing events, plus an unknown ``seq``."""
    journal_seqs = sorted({event["seq"] for event in tables["ledger_events"]})
    deliveries = [(2, LARGE_ID_OFFSET + 1)]
    for rank, seq in enumerate(journal_seqs):
        expected_batch = rank * 3 // len(journal_seqs) + 1
        for _ in range(dice.mostly(1, 0, 2, 3, rate=0.06)):
            deliveries.append(
                (
                    dice.mostly(
                        expected_batch, dice.randint(expected_batch, 3), rate=0.1
                    ),
                    seq,
                )
            )
    deliveries.sort(key=lambda delivery: (delivery[0], dice.random()))
    return [
        {"delivery_no": 2 * n, "batch_no": batch_no, "seq": seq}
        for n, (batch_no, seq) in enumerate(deliveries)
    ]


def _generate_newer_bookings(
    dice: _MessyRandom, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate a later snapshot of bookings and agreements with inserts, updates and deletes."""
    agreements = {row["booking_id"]: row for row in tables["agreements"]}
    sales = []
    for row in [
        *tables["bookings"],
        *(make.booking(NUM_BOOKINGS + n, unit_id=n) for n in (1, 2, 3)),
    ]:
        booking_id = row["booking_id"]
        sale = row | {
            "booking_status": dice.mostly(
                row["booking_status"], None, *Booking.ALL[-2:], rate=0.6
            ),
            "booking_price": dice.mostly(Decimal(row["booking_price"]), dice.price()),
            "unit_id": dice.mostly(row["unit_id"], 1, 2),
        }
        new_agreement = make.agreement(
            booking_id,
            Agreement.PENDING,
            agreement_id=NUM_BOOKINGS + 3 + len(sales) // 2,
        )
        if agreement := dice.mostly(
            agreements.get(booking_id, dice.choice([None, new_agreement]))
        ):
            status = dice.mostly(
                agreement["agreement_status"], None, *Agreement.ALL, rate=0.7
            )
            agreement = agreement | {"agreement_status": status}
            sale |= {
                export_name: agreement.get(name)
                for name, export_name in AGREEMENT_COLUMNS.items()
            }
        else:
            sale |= {
                "agreement_id": None,
                "agreement_status": dice.choice([None, Agreement.DONE]),
            }
        sales += [sale] * dice.mostly(1, 0, rate=0.06)
    return sales


def _generate_newer_payments(
    dice: _MessyRandom, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate a later snapshot of payments with deleted, updated, reassigned and inserted rows."""
    payments = [
        row
        | {
            "amount": dice.mostly(row["amount"], dice.money(), rate=0.04),
            "booking_id": dice.mostly(row["booking_id"], dice.booking_id(), rate=0.03),
            "schedule_id": dice.mostly(row["schedule_id"], None, 101, rate=0.03),
            "payment_date": dice.mostly(row["payment_date"], dice.day()),
        }
        for row in tables["payments"]
        if row["booking_id"] != 7
        and dice.random() > (0.3 if row["booking_id"] > NUM_BOOKINGS else 0.02)
    ]
    inserted_ids = (LARGE_ID_OFFSET + 7 * n + 1 for n in dice.sample(range(800), 40))
    return payments + [
        make.payment(n, dice.booking_id(), dice.money()) for n in inserted_ids
    ]
