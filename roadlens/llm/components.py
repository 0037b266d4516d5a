"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import kept


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has columns a and b; direction, repeats and self-links don't
    matter, and rows with a null end are ignored. Nodes without links are not
    in the result. Two steps alternate until nothing changes: every node's
    larger neighbours link to its smallest neighbour, then its smaller ones
    do. A node with many neighbours is combined before each shuffle, so no
    task holds the neighbours of one node.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct())
        first = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(first, "a")
        edges = kept(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(first.select("a", F.col("m").alias("b"))).where("a > b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        state = now
