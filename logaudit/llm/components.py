"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.kept import keep


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of nodes. Each round links every node to the smallest
    neighbour known, first its larger neighbours, then its smaller ones, until all
    links point straight at the smallest node. Rounds grow with the logarithm of
    the longest chain; nodes without a link to another are left out.
    """
    a, b = links.columns
    links = keep(_pointing_down(links.select(F.col(a).alias("node"), F.col(b).alias("to"))), "links")
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()) != before:
        before = now
        links = keep(_small_star(_large_star(links)), "links")
    return links.withColumnRenamed("to", "component")


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.filter("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    return both.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = _pointing_down(links)
    least = down.groupBy("node").agg(F.min("to").alias("least"))
    moved = down.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return _pointing_down(moved.union(least))
