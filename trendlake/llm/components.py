"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.session import settled



def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) to (node, root): the smallest node reachable.

    Every round hangs each node's larger neighbours, and then its smaller
    ones, onto its smallest neighbour, which halves distances until all edges
    end at a root.  Rounds are kept in the shared folder."""
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node != `to`").distinct()
    known = None
    while True:
        both = pairs.union(pairs.select("to", "node")).toDF("node", "to")
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.filter("`to` > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        smaller = larger.groupBy("node").agg(F.min("to").alias("least"))
        pairs = settled(larger.join(smaller, "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("least").alias("to")).filter("node != `to`").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == known or not now[0]:
            return pairs.select("node", F.col("to").alias("root"))
        known = now
