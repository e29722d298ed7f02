"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One row (node, root) per linked node but the roots, the smallest nodes of their components.

    links: columns a and b, in either direction. Works by alternating star steps (Kiveris et al.,
    2014): each node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, until every component is a star around its root. Minima are combined
    before each shuffle, so a node with very many neighbours costs no more than its links.
    """
    stars = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a != b").distinct())
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .union(least).distinct())
        next_stars = scratch.save(small)
        scratch.drop(stars)
        stars = next_stars
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
