"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def _towards_minimum(links: DataFrame, own: bool) -> DataFrame:
    """Point the neighbours ``b`` of every ``a`` at the smallest of them (and at ``a``, if ``own``)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low") if own else F.col("low"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved if own else moved.union(smallest.select("a", F.col("low").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Every pass turns larger neighbourhoods into stars around their smallest node; it ends when a pass
    changes nothing.  Rows grow no faster than the links.  Nulls and self-links are ignored.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, own=True).where("a > b").distinct()
        small = materialize(_towards_minimum(large, own=False).where("a > b").distinct())
        changed = not links.exceptAll(small).isEmpty() or not small.exceptAll(links).isEmpty()
        links = small
        if not changed:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
