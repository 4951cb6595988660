"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offertally.llm.staging import staged


def _hang(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.withColumn("least", F.least("node", "least")), "node")


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``root``, without the nodes that are their own root.  Rounds alternate
    between hanging larger and smaller neighbours on the smallest one, until
    every component is a star; the number of rounds grows with the logarithm of
    a component's size, each round moves as many rows as there are links, and
    each starts from a table in the shared folder.
    """
    now = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select("node", F.col("other").alias("root"))
        seen = state
        both = now.union(now.select("other", "node"))
        larger = _hang(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = _hang(larger.distinct())
        smaller = (hung.select("other", "least").union(hung.select("node", "least"))
                   .toDF("node", "other").where("node <> other").distinct())
        now = staged(smaller, "links")
