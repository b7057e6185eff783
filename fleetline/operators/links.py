"""Chains of pages, each naming the next one.

Chains are followed for all slices at once by doubling: a table of links says where each one
leads after 1, 2, 4, ... pages, so the number of joins grows with the logarithm of the longest
chain, and no chain has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet and read it back: what follows starts from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def follow_links(first: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Every link that a chain comes to: ``slice_id``, ``page_no`` (from 2) and ``link``.

    ``first`` has each chain's first link, ``links`` where each ``link`` leads (``next_url``). A chain that comes to a link
    twice is followed no further. Each round's tables are written below ``folder``.
    """
    known = written(first.select("slice_id", F.lit(2).alias("page_no"), "link"), f"{folder}/first")
    jumps = links.select("link", F.col("next_url").alias("to"))
    reach = 1
    while True:
        looped = known.groupBy("slice_id", "link").count().where("count > 1").select("slice_id").distinct()
        further = known.join(looped, "slice_id", "left_anti").join(jumps, "link")
        added = written(further.select("slice_id", (F.col("page_no") + reach).alias("page_no"), F.col("to").alias("link")), f"{folder}/added-{reach}")
        if added.isEmpty():
            return known
        known = known.union(added)
        jumps = written(jumps.join(jumps.select(F.col("link").alias("to"), F.col("to").alias("far")), "to").select("link", F.col("far").alias("to")), f"{folder}/jumps-{reach}")
        reach *= 2
