"""Connected components of a graph held as an edge table.

Alternating star contraction: every node hands its larger neighbours, then
its smaller ones, to the smallest node it knows, until each component is a
star around its smallest node. The rounds grow with the logarithm of the
longest path, not with its length. Each round's edges are stored, and the
minima are stored before they are joined back, so that adaptive execution can
split the join rows of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.storage import stored


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Point each ``v`` listed under ``u`` at the smallest node among ``u`` and its list."""
    smallest = stored(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
    moved = pairs.join(smallest, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge, ``component`` being its component's smallest node.

    ``edges`` has two columns of one ordered type. Self-loops, repeated and
    reversed edges are allowed; an edge with a null end is ignored.
    """
    first, second = edges.columns
    loops = edges.where(F.col(first) == F.col(second)).select(F.col(first).alias("u"))
    pairs = stored(
        edges.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen[0] == 0 or seen == before:
            break
        before = seen
        both = pairs.union(pairs.select("v", "u"))
        stars = stored(_to_smallest(both, larger_only=True).distinct(), "components")
        pairs = stored(_to_smallest(stars, larger_only=False).where("u != v").distinct(), "components")
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component")).join(
        pairs.select(F.col("u").alias("node")).union(pairs.select(F.col("v").alias("node"))), "node", "left_anti"
    )
    return members.union(roots.distinct()).union(alone.distinct())
