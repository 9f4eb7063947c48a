"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.joins import lookup
from plinth.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for each node of the undirected ``(a, b)`` edges.

    ``component`` is the lowest node ID in the component. In each iteration, every node merges into
    the node with the lowest hash among itself and its neighbours. The hash is reseeded each time,
    so even a long chain shrinks by a constant factor and the number of iterations is logarithmic.
    A component drops out once it has contracted to a single node.
    """
    edges = materialize(edges.filter("a != b"), "edges")
    merge_maps = []
    for iteration in itertools.count():
        merge_maps.append(materialize(_find_merge_targets(edges, iteration), "merges"))
        edges = materialize(_contract(edges, merge_maps[-1]), "edges")
        if edges.isEmpty():
            break

    # Resolve each node's root by composing the mappings in reverse order, smallest first.
    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        target_roots = roots.select(
            F.col("node").alias("target"), F.col("target").alias("root")
        )
        roots = merge_map.join(target_roots, "target", "left").select(
            "node", F.coalesce("root", "target").alias("target")
        )
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, "target").drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str):
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        .groupBy("node")
        .agg(
            F.min(F.least(build_sort_key("a"), build_sort_key("b")))["node"].alias(
                "target"
            )
        )
    )


def _contract(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return (
        edges.join(merge_map.toDF("a", "x"), "a")
        .join(merge_map.toDF("b", "y"), "b")
        .filter("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
