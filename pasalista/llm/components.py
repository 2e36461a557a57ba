"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.sources.workspace import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _point_to_least(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every row of ``neighbours`` to the least node that its centre ``a`` knows of."""
    least = nodes.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each node of the (a, b) links with the least node it can reach.

    Alternates two steps until nothing changes: every node points its larger neighbours to
    the least node it knows, then its smaller ones and itself. Each step keeps components
    whole and at most one link per row, and hubs are aggregated before they are joined. A
    written table ends each round. Nodes without links to others do not appear.
    """
    spark = links.sparkSession
    found = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark)
    before = None
    while True:
        state = found.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                found.select("b", "b").distinct())
        before = state
        around = _both_ways(found)
        outer = _point_to_least(around.where("b > a"), around).distinct()
        inner = _point_to_least(outer, outer).union(
            outer.groupBy("a").agg(F.min("b").alias("b")))
        found = materialize(inner.where("a != b").distinct(), spark)
