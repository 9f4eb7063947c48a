"""Deduplicate buyers by merging client records that belong to the same person."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.exports.survivors import RETIRED_BUYERS, TABLES_WITH_BUYER, with_survivors
from plinth.functions.text import is_blank
from plinth.maintenance.cascade import remove_rows
from plinth.operators.components import connected_components
from plinth.operators.joins import union_all
from plinth.quality.duplicates import extract_identity_keys, build_identity_edges
from plinth.sources.links import quarantine_table_name
from plinth.sources.schemas import BUYERS
from plinth.sources.snapshots import Tables, Transaction
from plinth.warehouse import Warehouse

MOVED_BOOKINGS = "moved_bookings"

# Columns that a surviving record inherits from its duplicates when its own value is missing.
CONTACT_DETAILS = ("phone", "email", "address", "dob")


def _is_missing(column: str) -> Column:
    return is_blank(F.col(column).cast("string"))


def map_duplicates_to_survivors(tables: Tables) -> DataFrame:
    """Map each duplicate ``client_id`` to a ``survivor_id``, the id of that person's first record.

    Retired records still count toward identity key frequencies. Otherwise a merge could make a
    placeholder value look rare, and the next run would use it to match unrelated people.
    """
    records, prior_edges = tables["buyers"], []
    if RETIRED_BUYERS in tables:
        records = records.unionByName(tables[RETIRED_BUYERS].drop("survivor_id"))
        prior_edges = [
            tables[RETIRED_BUYERS].select("survivor_id", "client_id").toDF("a", "b")
        ]
    clusters = connected_components(
        union_all([build_identity_edges(extract_identity_keys(records)), *prior_edges])
    )
    duplicates = clusters.filter("node != component").select("node", "component")
    return duplicates.toDF("client_id", "survivor_id")


def get_inherited_details(buyers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return, per survivor, the first non-blank value in its ``duplicates`` for each missing detail."""
    first_values = (
        F.min_by(name, F.when(~_is_missing(name), F.col("client_id"))).alias(name)
        for name in CONTACT_DETAILS
    )
    fallbacks = (
        duplicates.groupBy("survivor_id")
        .agg(F.struct(*first_values))
        .toDF("client_id", "offer")
    )
    inherited_cols = (
        F.when(_is_missing(name), F.col("offer")[name]).alias(name)
        for name in CONTACT_DETAILS
    )
    return buyers.join(fallbacks, "client_id").select("client_id", *inherited_cols)


def merge_buyers(tx: Transaction) -> None:
    """Step: keep each person's first record and reassign their bookings and agreements to it.

    Quarantined rows are also reassigned, since they could otherwise never be released.
    """
    survivor_map = tx.stage(map_duplicates_to_survivors(tx))
    duplicates = tx.stage(tx["buyers"].join(survivor_map, "client_id"))
    tx.update("buyers", get_inherited_details(tx["buyers"], duplicates))
    remove_rows(tx, {BUYERS: duplicates})
    if RETIRED_BUYERS in tx:
        tx.update(
            RETIRED_BUYERS,
            survivor_map.join(tx[RETIRED_BUYERS], survivor_map.columns, "left_anti"),
        )
    tx.append(RETIRED_BUYERS, duplicates)

    reassigned = tx["bookings"].join(survivor_map, "client_id")
    tx.append(
        MOVED_BOOKINGS,
        reassigned.select("booking_id", F.col("client_id").alias("old_client_id")),
    )
    for table in TABLES_WITH_BUYER:
        reassigned = tx[table.name].join(survivor_map, "client_id")
        tx.update(
            table.name,
            reassigned.select(table.key, F.col("survivor_id").alias("client_id")),
        )
        if (quarantine_name := quarantine_table_name(table)) in tx:
            affected_ids = (
                tx[quarantine_name]
                .join(survivor_map, "client_id", "left_semi")
                .select("client_id")
            )
            tx.edit(
                quarantine_name,
                affected_ids,
                partial(with_survivors, moves=survivor_map),
            )


def merged_buyers(tables: Tables) -> DataFrame:
    """Return each buyer with counts of its source records and of the rows that reference it."""
    buyers = tables["buyers"]
    bookings = tables["bookings"]
    metric_sources = {
        "record_count": buyers.select("client_id").union(
            tables[RETIRED_BUYERS].select("survivor_id")
        ),
        "booking_count": bookings,
        "agreement_count": tables["agreements"],
        "moved_bookings": bookings.join(
            tables[MOVED_BOOKINGS], "booking_id", "left_semi"
        ),
    }
    counts = (
        union_all(
            df.select("client_id", F.lit(name).alias("tally"))
            for name, df in metric_sources.items()
        )
        .groupBy("client_id")
        .agg(
            *(F.count_if(F.col("tally") == name).alias(name) for name in metric_sources)
        )
    )
    buyer_details = buyers.select(
        "client_id", "client_code", "client_name", *CONTACT_DETAILS
    )
    return buyer_details.join(counts, "client_id")


def merge_duplicate_buyers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each person's client records into one and return the deduplicated buyers."""
    return merged_buyers(Warehouse(spark, data_dir, warehouse_dir).run(merge_buyers))
