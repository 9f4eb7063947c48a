"""Remap retired client ids to their surviving ids after duplicate buyers are merged.

The source system is unaware of these merges and keeps recording sales against the retired ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.sources.schemas import AGREEMENTS, BOOKINGS, Table
from plinth.sources.snapshots import Tables

RETIRED_BUYERS = "retired_buyers"
TABLES_WITH_BUYER = (BOOKINGS, AGREEMENTS)


def with_survivors(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace each ``client_id`` in ``rows`` with its ``survivor_id`` from ``moves``, if any."""
    joined = rows.join(moves.select("client_id", "survivor_id"), "client_id", "left")
    current_id = F.coalesce("survivor_id", "client_id")
    return joined.withColumn("client_id", current_id).select(rows.columns)


def with_current_buyer_ids(
    tables: Tables, table: Table, export: DataFrame
) -> DataFrame:
    """Replace retired buyer ids in an export of ``table`` with their current ledger ids."""
    if table not in TABLES_WITH_BUYER or RETIRED_BUYERS not in tables:
        return export
    return with_survivors(export, tables[RETIRED_BUYERS])
