"""The receivables ledger: instalment plans, allocation, paid totals and posting."""
