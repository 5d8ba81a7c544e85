"""Connected components of a graph that no task holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) for every node of `edges`, columns a and b.

    Alternates two steps until nothing changes: every node ties its larger neighbours to
    its least one, then its smaller neighbours. The edges never grow in number and the
    steps grow with the logarithm of the nodes. Each round is checkpointed.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = cut(ordered(edges)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("b", "m").union(least)
        edges = cut(ordered(smaller.toDF("a", "b")))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
