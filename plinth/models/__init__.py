"""Predictions from the ledger: cancellations, selling prices and future collections."""
