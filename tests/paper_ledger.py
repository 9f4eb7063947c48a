"""Pure-Python reference ledger that processes events sequentially to verify the Spark jobs."""

from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

OPEN = ("Pending", "Partially Paid")


@dataclass
class Step:
    """One instalment of a payment plan."""

    due: Decimal
    status: str | None = "Pending"
    due_date: date | None = None
    allocated: Decimal = Decimal(0)


@dataclass
class Account:
    """Ledger state of one booking. Writes its unit's status to the shared ``units`` dict."""

    units: dict
    unit_id: int | None
    price: Decimal
    threshold: Decimal | None
    steps: dict[int, Step]
    status: str | None = "Holding"
    has_agreement: bool = False
    agreement: str | None = None
    received: Decimal = Decimal(0)
    total_paid: Decimal = Decimal(0)
    allocations: list[tuple[int, int, Decimal]] = field(default_factory=list)

    @property
    def allocated(self) -> Decimal:
        return sum(instalment.allocated for instalment in self.steps.values())

    @property
    def open_steps(self) -> int:
        return sum(instalment.status in OPEN for instalment in self.steps.values())

    def pay(self, payment_id: int, amount: Decimal, directed: bool = False) -> None:
        self.received += amount
        if not directed:
            self.total_paid = self.received
            self._spread(payment_id, amount)
        threshold_reached = (
            self.threshold is not None and self.total_paid >= self.threshold
        )
        if threshold_reached and not self.has_agreement:
            self.has_agreement, self.agreement = True, "Pending"
            self._move("Agreement Pending", "Ready for Agreement")
        if not directed and self.total_paid >= self.price:
            self._move("Completed", "Sold")

    def edit_booking(self, status: str) -> None:
        if status == "Cancelled" != self.status:
            self._cancel()
        self.status = status

    def edit_agreement(self, status: str) -> None:
        if not self.has_agreement:
            return
        self.agreement = status
        if status == "Done":
            self._move("Payment Collection", "Payment Collection")
        if status == "Cancelled":
            self._cancel()

    def sweep(self, as_of_date: date) -> None:
        for instalment in self.steps.values():
            if (
                instalment.status in OPEN
                and instalment.due_date
                and instalment.due_date < as_of_date
            ):
                instalment.status = "Overdue"

    def _spread(self, payment_id: int, remaining: Decimal) -> None:
        for instalment_no, instalment in sorted(self.steps.items()):
            allocation = (
                min(remaining, instalment.due - instalment.allocated)
                if instalment.status in OPEN
                else 0
            )
            if allocation > 0:
                remaining -= allocation
                instalment.allocated += allocation
                instalment.status = (
                    "Paid"
                    if instalment.allocated == instalment.due
                    else "Partially Paid"
                )
                self.allocations.append((payment_id, instalment_no, allocation))

    def _move(self, booking_status: str, unit_status: str) -> None:
        self.status, self.units[self.unit_id] = booking_status, unit_status

    def _cancel(self) -> None:
        self._move("Cancelled", "Available")
        self.agreement = "Cancelled" if self.has_agreement else None
        for instalment in self.steps.values():
            instalment.status = "Cancelled"


def build_payment_plan(
    price: Decimal, template_name: str | None, templates: list[dict]
) -> dict[int, Step] | None:
    """Return the instalments for a new booking, or None if its template is unknown or invalid."""
    if not template_name:
        return {}
    rows = [row for row in templates if row["template_name"] == template_name]
    percentages = {row["instalment_no"]: Decimal(row["percentage"]) for row in rows}
    if sum(percentages.values()) != 100 or not set(percentages) <= set(range(1, 16)):
        return None
    precision = Decimal("0.01")
    due_amounts = {
        n: (price * pct / 100).quantize(precision, ROUND_HALF_UP)
        for n, pct in percentages.items()
    }
    due_amounts[max(due_amounts)] += price - sum(due_amounts.values())
    return {
        instalment_no: Step(amount) for instalment_no, amount in due_amounts.items()
    }


def replay_journal(
    journal: list[dict], templates: list[dict]
) -> tuple[dict[int, Account], dict]:
    """Replay deduplicated events in ``seq`` order and return the accounts and unit statuses."""
    accounts, unit_statuses = {}, {}
    for seq, event in sorted({event["seq"]: event for event in journal}.items()):
        account = accounts.get(event["booking_id"])
        kind = event["kind"]
        if account is None:
            price = event["booking_price"]
            unit_id = event["unit_id"]
            can_open_account = kind == "booking" and price is not None
            instalments = (
                build_payment_plan(price, event["schedule_template"], templates)
                if can_open_account
                else None
            )
            if instalments is not None:
                threshold, unit_statuses[unit_id] = event["threshold_amount"], "Hold"
                accounts[event["booking_id"]] = Account(
                    unit_statuses, unit_id, price, threshold, instalments
                )
        elif kind == "payment" and event["amount"] is not None:
            account.pay(
                seq, event["amount"], directed=event["instalment_no"] is not None
            )
        elif kind == "due_date" and event["instalment_no"] in account.steps:
            account.steps[event["instalment_no"]].due_date = event["on_date"]
        elif kind == "sweep" and event["on_date"]:
            account.sweep(event["on_date"])
        elif kind == "booking_status" and event["status"]:
            account.edit_booking(event["status"])
        elif kind == "agreement_status" and event["status"]:
            account.edit_agreement(event["status"])
    return accounts, unit_statuses


def post_receipts(tables: dict[str, list[dict]]) -> tuple[dict[int, Account], dict]:
    """Post all stored payments to their bookings and return the accounts and unit statuses."""
    unit_statuses = {row["unit_id"]: row["status"] for row in tables["units"]}
    agreement_statuses = {
        row["booking_id"]: row["agreement_status"] for row in tables["agreements"]
    }
    accounts = {
        row["booking_id"]: Account(
            unit_statuses,
            row["unit_id"],
            row["booking_price"],
            row["agreement_threshold_amount"],
            steps={
                instalment["instalment_no"]: Step(
                    instalment["due_amount"],
                    instalment["status"],
                    instalment["due_date"],
                )
                for instalment in tables["payment_schedules"]
                if instalment["booking_id"] == row["booking_id"]
            },
            status=row["booking_status"],
            has_agreement=row["booking_id"] in agreement_statuses,
            agreement=agreement_statuses.get(row["booking_id"]),
        )
        for row in tables["bookings"]
    }
    for row in sorted(tables["payments"], key=lambda row: row["payment_id"]):
        if row["booking_id"] in accounts:
            directed = row["schedule_id"] is not None
            accounts[row["booking_id"]].pay(row["payment_id"], row["amount"], directed)
    return accounts, unit_statuses


def edit(accounts: dict[int, Account], journal: list[dict]) -> None:
    """Apply the journal's manual booking and agreement status updates to ``accounts`` in place."""
    for _, event in sorted({event["seq"]: event for event in journal}.items()):
        if (account := accounts.get(event["booking_id"])) and event[
            "status"
        ] is not None:
            if event["kind"] == "booking_status":
                account.edit_booking(event["status"])
            if event["kind"] == "agreement_status":
                account.edit_agreement(event["status"])
