"""Connected components of a graph of links, as Spark jobs.

Links are contracted towards the smallest node of each neighbourhood, by turns seen from the
smaller and from the larger end, until every node points at the smallest node it can reach.
The number of rounds grows with the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around: those larger than the node, or the others."""
    if larger:
        links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = links.groupBy("src").agg(F.min("dst").alias("least")).withColumn("least", F.least("src", "least"))
    around = links.join(least, "src")
    moved = around.where("dst > src" if larger else "dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    if not larger:
        moved = moved.unionByName(least.select("src", F.col("least").alias("dst")))
    return moved.where("src <> dst").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """From links (`src`, `dst`) the smallest reachable node `root` of every linked `node`.

    Nodes without a link to another node have no row.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = links.where("src <> dst").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = now
