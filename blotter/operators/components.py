"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, directly or not, for every node of a link.

    ``links`` has the columns ``a`` and ``b``, of one type. Each round hangs the larger neighbours of every node
    on its smallest neighbour, then the smaller ones, until each node hangs on the smallest of its component. That
    takes about as many rounds as the longest chain has binary digits. Nothing of the graph passes the driver.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    tree = stored(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "components")
    before = None
    while True:
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tree.select("low", "low").distinct())
        before = now
        near = tree.select(F.col("high").alias("node"), F.col("low").alias("near")).union(tree.select("low", "high"))
        least = near.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("least"))
        larger = near.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        larger = stored(larger, "components")
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tree = stored(smaller.union(least.select("high", "least")).distinct(), "components")
