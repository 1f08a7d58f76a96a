"""Connected components of links, however large a component or however many links one node has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.sources.scratch import write_scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id but the components' own smallest.

    ``links`` has two integer columns a and b. Each round points all neighbours
    of a node at the smallest among them, first the larger neighbours, then the
    smaller ones (the published alternating-star method), until nothing changes.
    Each round's links, and the smallest neighbours they are joined with, are
    written to shared storage: a join with a written table can split a node that
    has very many links, one with an aggregate of the same rows can't.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = write_scratch(links.filter("a != b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        size = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if size.n == 0 or size == state:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = size
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = write_scratch(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = write_scratch(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = write_scratch(small.union(least).distinct(), "links")
