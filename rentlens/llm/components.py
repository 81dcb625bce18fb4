"""Connected components of an edge table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rentlens.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang a node's larger (or smaller) neighbours on its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; root is the smallest node reachable.

    ``edges`` has columns a and b of one sortable type.  Each round halves long
    paths, counts before it shuffles, and keeps no list of neighbours in one place.
    """
    # Edges point from the larger node to the smaller one.
    edges = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = materialize(_star(_star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.expr("xxhash64(a, b) >> 20"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
