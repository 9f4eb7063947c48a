"""Read-only referential integrity checks that return the rows violating a declared foreign key."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.joins import flag_present, lookup, union_all
from plinth.sources.links import FOREIGN_KEYS, ForeignKey
from plinth.sources.schemas import ALLOCATION_TABLE, BLOCKS, Table
from plinth.sources.snapshots import Source, Tables, open_tables

# Causes of a foreign key violation.
MISSING = "missing"
QUARANTINED = "quarantined"

_BLOCK_FOREIGN_KEYS = tuple(
    fk for fk in FOREIGN_KEYS if BLOCKS in (fk.child, fk.parent)
)


def row_identifier_columns(table: Table) -> list[Column]:
    """Return the ``table_name`` and ``row_key`` columns that identify a row in a report."""
    return [F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key")]


def find_foreign_key_violations(
    tables: Tables, fk: ForeignKey, quarantined: DataFrame | None = None
) -> DataFrame:
    """Return the child rows that violate ``fk``, with ``rule`` and ``cause`` columns.

    A row is in violation if no parent matches, or if every matching parent's key is in
    ``quarantined``. Each distinct value is checked once, so skewed keys add no extra cost.
    """
    columns = list(fk.columns)
    parents = tables[fk.parent.name]
    children = tables[fk.child.name].filter(fk.is_given())
    if quarantined is None:
        parents = parents.withColumn("_lost", F.lit(False))
    else:
        key = fk.parent.key
        parents = flag_present(
            parents, quarantined.select(key).distinct(), key, "_lost"
        )

    references = children.select(*columns, F.lit(True).alias("_named"))
    all_quarantined = F.bool_and("_lost")
    cause = F.when(all_quarantined.isNull(), MISSING).when(all_quarantined, QUARANTINED)
    invalid_keys = (
        references.unionByName(fk.targets(parents, "_lost"), allowMissingColumns=True)
        .groupBy(columns)
        .agg(F.when(F.bool_or("_named"), cause).alias("cause"))
        .filter(F.col("cause").isNotNull())
    )
    return lookup(children, invalid_keys, *columns, how="inner").withColumn(
        "rule", F.lit(fk.rule)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned rows, whose referenced ID or template name matches no parent row.

    All foreign keys to the same parent table share one join, so each parent is shuffled once.
    ``check_block_links`` covers blocks, and ``check_schedule_pair`` covers an instalment's booking.
    """
    tables = open_tables(spark, source)
    refs_by_parent = defaultdict(list)
    for fk in FOREIGN_KEYS:
        if fk not in _BLOCK_FOREIGN_KEYS and fk.child is not ALLOCATION_TABLE:
            column = fk.columns[0]
            fields = (F.lit(column).alias("rule"), F.col(column).alias("parent_key"))
            df = tables[fk.child.name].filter(fk.is_given())
            refs_by_parent[fk.parent].append(
                df.select(*row_identifier_columns(fk.child), *fields)
            )

    def find_orphans(parent: Table) -> DataFrame:
        keys = tables[parent.name].select(F.col(parent.key).alias("parent_key"))
        return (
            union_all(refs_by_parent[parent])
            .join(keys, "parent_key", "anti")
            .drop("parent_key")
        )

    return union_all(map(find_orphans, refs_by_parent))


def check_block_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find blocks with no matching project and units with no matching block.

    These rows do not appear on the floor board.
    """
    tables = open_tables(spark, source)
    return union_all(
        find_foreign_key_violations(tables, fk).select(
            *row_identifier_columns(fk.child), "rule", *BLOCKS.natural_key
        )
        for fk in _BLOCK_FOREIGN_KEYS
    )
