"""An append-only stream of staff edits, for ledgers too large to update on every batch.

Edits are deduplicated in Spark's state store and then queued, so a batch reads no existing rows
and writes only its own. Arrival order does not matter until the edits are merged. The queue stores
edits rather than their results, so it stays valid when other jobs modify the tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import AS_OF, start_of_day
from plinth.lifecycle.cascade import apply_edits
from plinth.lifecycle.edits import (
    EDIT_LOG,
    QUEUED_EDITS,
    merge_edits,
    get_new_edits,
    filter_status_edits,
)
from plinth.sources.schemas import JOURNAL
from plinth.sources.scratch import get_checkpoint_root
from plinth.sources.snapshots import Snapshot, Transaction
from plinth.streaming.runner import StreamJob


def distinct_edits(journal: DataFrame) -> DataFrame:
    """Return the status edits in a journal stream, deduplicated by ``seq``."""
    return filter_status_edits(journal).dropDuplicates(["seq"])


def queue_edits(tx: Transaction, edits: DataFrame) -> None:
    """Queue a batch of status edits for the next merge without touching existing rows."""
    tx.append(QUEUED_EDITS, edits)


def merge_queued_edits(tx: Transaction) -> None:
    """Merge the queued edits into the stored tables, rewriting each table once."""
    if QUEUED_EDITS in tx:
        merge_edits(tx, tx[QUEUED_EDITS].limit(0))


def with_queued_edits(snapshot: Snapshot) -> Snapshot:
    """Return a merge-on-read view with queued edits applied, for reports. Nothing is committed."""
    if QUEUED_EDITS not in snapshot or snapshot[QUEUED_EDITS].isEmpty():
        return snapshot
    preview = Transaction(
        snapshot, get_checkpoint_root(snapshot.spark), start_of_day(AS_OF)
    )
    edits = get_new_edits(snapshot[QUEUED_EDITS], snapshot.get(EDIT_LOG))
    apply_edits(preview, preview.stage(edits.filter(~F.col("late"))))
    return preview


EDIT_QUEUE = StreamJob("queued_edits", JOURNAL, queue_edits, distinct_edits)
