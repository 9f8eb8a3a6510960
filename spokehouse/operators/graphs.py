"""Connected components and tree roots, each in a number of iterations logarithmic in the longest path.

Every iteration is materialized to shared storage to truncate lineage and let the job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.keyed import lookup_join
from spokehouse.scratch import drop_materialized, materialize

_ITERATIONS_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` of the undirected edges ``(a, b)``, with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each node merges into its lowest-hash neighbour. A new hash seed shrinks any graph by a constant factor, but only
    halves a star, the typical shape of a duplicate cluster. With a fixed seed any star collapses in two iterations,
    so each seed is reused for several.
    """
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = materialize(
            _leaders(edges, seed=len(contractions) // _ITERATIONS_PER_RANKING)
        )
        contractions.append(leaders)
        merged = _relabel(_relabel(edges, "a", leaders), "b", leaders).where(
            col("a") != col("b")
        )
        remaining = materialize(
            merged.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        drop_materialized(edges)
        edges = remaining

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = _relabel(leaders, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank("a"), rank("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_label"))
    return (
        lookup_join(rows, mapping, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def find_tree_roots(links: DataFrame) -> DataFrame:
    """Resolve acyclic ``(node, parent)`` links to one row per ``node`` with its ``root`` and ``depth``.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    """
    ancestors = materialize(
        links.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    )
    stride = 1
    # A node whose depth is less than the stride has already reached its root.
    while not ancestors.where(col("depth") == stride).isEmpty():
        ancestor_lookup = ancestors.toDF("root", "_further_root", "_further_depth")
        next_ancestors = materialize(
            lookup_join(ancestors, ancestor_lookup, ["root"]).select(
                "node",
                coalesce("_further_root", "root").alias("root"),
                (col("depth") + zeroifnull("_further_depth")).alias("depth"),
            )
        )
        drop_materialized(ancestors)
        ancestors, stride = next_ancestors, stride * 2
    return ancestors
