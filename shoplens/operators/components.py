"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.sinks import stored


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them: all larger
    neighbours (``both_ways``), or the node and its smaller neighbours."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        down = down.union(down.select("b", "a"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = down.join(smallest, "a")
    if both_ways:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``, both ``long``; the result has
    ``node`` and ``root`` for every node but the roots.  Links are re-hung on
    smaller neighbours in alternating steps until only stars remain, which
    takes a number of rounds logarithmic in the longest path.  Every round is
    written to the shared folder, and no node's links are ever gathered.
    """
    links = stored(links.filter("a <> b").distinct(), "links")
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(seen)
        links = stored(_hook(_hook(links, True), False), "links")
