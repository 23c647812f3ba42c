"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.sources.tables import stage_to


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is its least node.

    Alternates the large-star and small-star steps, which hang a node's neighbours on its least
    neighbour. Each step moves every edge at most twice, so a node with very many edges costs no
    more than its edges, and aggregation starts before the shuffle. The number of rounds grows
    with the logarithm of the longest chain. Each round is written to the checkpoint folder.
    Null ends and loops are ignored; an empty edge list gives an empty result.
    """
    spark = edges.sparkSession
    edges = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges, _ = stage_to(spark, edges)
    before = None
    while True:
        edges, _ = stage_to(spark, _small_star(_large_star(edges)))
        # Equal fingerprints of two successive edge lists mean that nothing moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hang(pairs: DataFrame, include_larger_only: bool) -> DataFrame:
    """Connect each ``u``'s neighbours ``v`` to the least of ``u`` and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = pairs.join(least, "u")
    if include_larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = (joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return moved.where("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return _hang(both, include_larger_only=True)


def _small_star(edges: DataFrame) -> DataFrame:
    return _hang(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")),
                 include_larger_only=False)
