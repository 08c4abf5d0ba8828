"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): each node and the smallest node it is connected with.

    Alternates two steps until the links stay the same: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The links end up as stars around the smallest node of each component, after
    a number of rounds that grows with the logarithm of the component's width.
    A node's links are never gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        links = stored(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
