"""Three-way merge of a table's stored rows, old export and newer export.

The old export is the merge base from which both the source system and the jobs have diverged.
Comparing each side with it shows which one made a change, so neither side's edits are lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import is_distinct_from
from plinth.operators.joins import union_all
from plinth.operators.rules import any_null
from plinth.operators.sieve import MIN_PREFILTER_ROWS, sieve
from plinth.sources.schemas import AGREEMENTS, BOOKINGS, PAYMENTS, Table
from plinth.sources.snapshots import Transaction

# Merge outcomes for a row. The last three describe its status, which jobs can also change.
ADDED = "added"
DELETED = "deleted"
MISSING = "missing"
KEPT = "kept"
APPLIED = "applied"
CONFLICT = "conflict"

_SIDES = ("stored", "old", "newer")


def get_match_key(table: Table) -> list[str]:
    """Return the join key columns used to match rows in a merge.

    Agreements use their natural key because both sides create them, one per booking.
    """
    return list(table.natural_key if table is AGREEMENTS else table.identity)


def compare_three_way(
    table: Table, stored: DataFrame, old: DataFrame, newer: DataFrame
) -> DataFrame:
    """Return the ``outcome`` and ``merged`` row for each key in ``stored`` or ``newer``.

    The ``stored``, ``old`` and ``newer`` structs are null where that side has no matching row.
    The outcome is determined by the first matching rule:

    * ``added``: the row is not stored and is new to the export; ``deleted`` if a job removed it.
    * ``missing``: the row is in the old export but not the newer one.
    * ``kept``: the newer status equals the old or stored status. An absent row's status is null.
    * ``applied``: only the export changed the status.
    * ``conflict``: both sides changed the status to different values.

    The merged row keeps the stored status and takes every other value that the export changed.
    """
    key = get_match_key(table)
    ours, base, theirs = (
        df.select(*key, F.struct("*").alias(side))
        for side, df in zip(_SIDES, (stored, old, newer))
    )
    is_stored, in_old, in_newer = (F.col(side).isNotNull() for side in _SIDES)
    outcome = (
        F.when(~is_stored, F.when(in_old, DELETED).otherwise(ADDED))
        .when(in_old & ~in_newer, MISSING)
        .otherwise(status_outcome(*status_columns(table)))
    )
    defaults = {field.name: field.default for field in table.fields}

    def merge_column(name: str) -> Column:
        stored_value, old_value, newer_value = (F.col(side)[name] for side in _SIDES)
        if name not in newer.columns:
            return F.when(is_stored, stored_value).otherwise(F.lit(defaults.get(name)))
        is_edited = in_newer & (~in_old | is_distinct_from(newer_value, old_value))
        return F.when(
            ~is_stored if name == table.status else is_edited, newer_value
        ).otherwise(stored_value)

    merged_row = F.struct(
        *(merge_column(f.name).cast(f.dataType).alias(f.name) for f in stored.schema)
    )
    joined = ours.join(theirs, key, "full").join(base, key, "left")
    return joined.withColumns({"outcome": outcome, "merged": merged_row})


def status_outcome(stored: Column, old: Column, newer: Column) -> Column:
    """Classify a three-way status comparison as ``kept``, ``applied`` or ``conflict``."""
    return (
        F.when(newer.eqNullSafe(old) | newer.eqNullSafe(stored), KEPT)
        .when(stored.eqNullSafe(old), APPLIED)
        .otherwise(CONFLICT)
    )


def status_columns(table: Table) -> list[Column]:
    """Return the stored, old and newer status columns of a ``compare_three_way`` result."""
    null_status = F.lit(None).cast("string")
    return [
        F.col(side)[table.status] if table.status else null_status for side in _SIDES
    ]


def find_changed_keys(
    table: Table, stored: DataFrame, old: DataFrame, newer: DataFrame
) -> DataFrame:
    """Return the keys that are missing from any side or whose row changed in the newer export.

    The merge does not affect other rows. Exported rows are compared by a 64-bit row hash.
    """
    key = get_match_key(table)
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    row_hash = F.xxhash64(
        *(part for name in newer.columns for part in (F.isnull(name), name))
    )
    side_hashes = (stored, F.lit(None)), (old, row_hash), (newer, row_hash)
    sides = (
        df.select(*key, F.lit(1 << side_index).alias("side"), hash_expr.alias("digest"))
        for side_index, (df, hash_expr) in enumerate(side_hashes)
    )
    is_unchanged = (F.bit_count(F.bit_or("side")) == len(_SIDES)) & (
        F.min("digest") == F.max("digest")
    )
    flagged_keys = union_all(sides).groupBy(key).agg(is_unchanged.alias("same"))
    return flagged_keys.filter(~F.col("same") | any_null(*key)).select(key)


def merge_table(
    tx: Transaction, table: Table, old: DataFrame, newer: DataFrame
) -> DataFrame:
    """Step: write the merged rows and return the ``compare_three_way`` rows that show a change.

    Stored statuses are left unchanged; the caller handles the ``applied`` ones. Missing receipts
    are treated as withdrawn and deleted, while other missing rows are kept. Raises ``ValueError``
    if the two sides assigned the same id or unique key to different rows.
    """
    key = get_match_key(table)
    outcome = F.col("outcome")
    is_edited = is_distinct_from("merged", F.col("stored")) & (outcome != DELETED)
    has_changes = (
        is_edited | (outcome != KEPT) | is_distinct_from(*status_columns(table)[1:])
    )
    may_collide = F.col("old").isNull() | F.col("newer").isNull()
    sides = tx[table.name], old, newer
    if old.unionByName(newer).count() >= MIN_PREFILTER_ROWS:
        key_filter = sieve(tx.stage(find_changed_keys(table, *sides)))
        sides = (df.filter(key_filter) for df in sides)
    diff = tx.stage(compare_three_way(table, *sides).filter(has_changes | may_collide))
    if diff.isEmpty():
        return diff
    validate_no_key_collisions(table, diff)

    is_withdrawn = (outcome == MISSING) & F.lit(table is PAYMENTS)
    tx.delete(
        table.name, diff.filter((is_edited & (outcome != ADDED)) | is_withdrawn), *key
    )
    tx.append(table.name, diff.filter(is_edited).select("merged.*"))
    return diff.filter(has_changes)


def validate_no_key_collisions(table: Table, diff: DataFrame) -> None:
    """Raise ``ValueError`` if a ``compare_three_way`` result has an id or unique key collision."""
    if not table.natural_key or get_match_key(table) == list(table.natural_key):
        return

    def unique_key(side: str) -> Column:
        key_columns = (F.col(side)[name].alias(name) for name in table.natural_key)
        return F.struct(*key_columns).alias("unique_key")

    is_new = F.col("old").isNull()
    is_unexported = F.col("newer").isNull()
    added_on_both_sides = is_new & ~is_unexported & F.col("stored").isNotNull()
    id_collisions = diff.filter(
        added_on_both_sides
        & is_distinct_from(unique_key("stored"), unique_key("newer"))
    )
    # The source system may reuse the number of a withdrawn receipt or booking.
    key_owners = diff.filter(
        is_unexported & (is_new | F.lit(table not in (PAYMENTS, BOOKINGS)))
    )
    key_collisions = (
        diff.filter(F.col("outcome") == ADDED)
        .select(table.key, unique_key("newer"))
        .join(key_owners.select(unique_key("stored")), "unique_key", "left_semi")
    )
    if (
        collision := id_collisions.select(table.key)
        .union(key_collisions.select(table.key))
        .first()
    ):
        raise ValueError(
            f"The exported {table.name} clash with stored ones at id {collision[0]}"
        )
