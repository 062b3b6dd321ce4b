"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafold.operators.stored import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link; the root is the smallest node that links lead to.

    ``links`` has two long columns ``a, b``. Each pass ties all larger
    neighbours of a node, then all smaller ones, to its smallest neighbour,
    until every component is a star. Passes grow with the logarithm of the
    longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, before = written(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links"), state
