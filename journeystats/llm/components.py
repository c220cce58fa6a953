"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node`` and ``root``.

    ``links`` has two columns ``a`` and ``b`` of one type, without nulls. In each round every node links its
    neighbours to the smallest node it knows, first the larger ones and then the smaller
    ones, which turns each component into a star around its smallest node in a number of
    rounds that grows with the logarithm of the longest path. Minima are aggregated before
    they are joined back, so a node with very many links is no single task's work.
    """
    def least_neighbour(links: DataFrame) -> DataFrame:
        return materialize(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct(), "links")
    while True:
        # Of every node, the larger neighbours move to the smallest one it knows, or to itself.
        both = links.union(links.select("b", "a"))
        moved = both.where("b > a").join(least_neighbour(both), "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        moved = materialize(moved.distinct(), "links")
        # Then it moves to that smallest one itself, along with its smaller neighbours.
        least = least_neighbour(moved)
        links = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(least)
        links = materialize(links.distinct(), "links")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
