"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_geo.session import fresh_work_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected to.

    Alternates two steps, each of which hangs neighbours under a smaller one: first
    every node's larger neighbours, then its smaller ones. Paths shrink
    geometrically until every node hangs directly under its component. Each step is
    a written table, so a lost executor costs one step. Minima are summed map-side.
    """
    spark = links.sparkSession
    path, step = fresh_work_dir(spark, "components"), 0

    def written(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        df.write.parquet(f"{path}/{step}")
        return spark.read.parquet(f"{path}/{step}")

    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        large = written(large)
        least = large.groupBy("a").agg(F.min("b").alias("top"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("top").alias("b")), F.struct(F.col("b").alias("a"), F.col("top").alias("b")))).alias("e"))
        edges = written(small.select("e.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
