"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach.

    Each round turns the links of a node towards its smallest neighbour: first
    those to larger nodes, then those to smaller ones. Links never multiply, a
    chain shortens to a fraction in each round, and what remains is one star
    for each component. Rounds end when nothing changes. Returns node and
    component for every node that has a link to another one.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        before = links
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
        links = larger.select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("to"))
        smaller = links.join(least, "a")
        links = smaller.select("a", F.col("to").alias("b")).union(smaller.where("b <> to").select("b", "to")).distinct()
        links = materialize(links, "links")
        discard(before)
        # Stars only: no node has two links, and no centre is linked further.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
