"""Plinth: Spark jobs for a property developer's sales ledger and analytics."""

from plinth.session import build_session
from plinth.sources.snapshots import open_tables
from plinth.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "open_tables"]
