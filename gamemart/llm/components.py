"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamemart.llm.tables import stage


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Alternates two steps that keep components and shrink paths: each node hands its larger
    neighbours (then its smaller ones) to the smallest node it sees. The graph becomes stars after
    about log(n) passes. Minimums combine map-side, and each pass is written to shared storage.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), purpose)
    before = None
    while True:
        # larger neighbours of each node move to the smallest of the node and its neighbours
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # smaller neighbours and the node itself move to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = stage(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), purpose)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
