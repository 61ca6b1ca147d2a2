"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import durable


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours (the larger ones, or the smaller ones and the node) to the smallest around it."""
    ends = links.union(links.select("b", "a")) if larger else links
    smallest = ends.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        smallest = smallest.withColumn("least", F.least("a", "least"))
        moved = ends.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that is not smallest itself.

    ``links`` has two columns of one orderable type. Each pass links nodes to smaller ones around them until only
    stars are left, which takes about as many passes as the logarithm of the longest path. No node's neighbours are
    ever gathered: minima are combined before the shuffle, and the joins can be split where a node has many links.
    """
    a, b = links.columns
    links = durable(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    state = None
    while True:
        links = durable(_towards_smallest(_towards_smallest(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
