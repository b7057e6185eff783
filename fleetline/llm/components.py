"""Connected components of a link table, by alternating large-star and small-star steps.

Each round replaces links so that they point to ever smaller nodes until every component is one
star. Rounds grow with the logarithm of a component's length, and each round's links are written
to the shared folder, so no lineage builds up and nothing gathers on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.batches import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. ``a > b`` holds in every row."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked with, over any number of steps) for every linked node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Repeated, reversed and self links change
    nothing; links with a null are ignored; an empty table gives an empty one.
    """
    now = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        after = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if after == state or not after.n:
            break
        state = after
        now = staged(_small_star(_large_star(now).distinct()).distinct(), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
