"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has a single link, to a ``b`` that is no ``a`` itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    each = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return each.where("links + centre > 1").isEmpty()


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``), the component being its smallest node.

    Every round links each node's neighbours to the smallest node around it,
    first the larger neighbours and then the smaller ones, until the links
    form stars. The number of rounds grows with the logarithm of the longest
    path. Each round is written to ``work_dir``, so a lost executor costs no
    earlier round.
    """
    spark = links.sparkSession
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges.distinct().write.parquet(f"{work_dir}/round-0")
    edges, n = spark.read.parquet(f"{work_dir}/round-0"), 0
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # Larger neighbours go to the smallest node around; so does, in the second half, the node itself.
        large = both.join(near, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(lowest.select("a", F.col("least").alias("b"))).where(F.col("a") != F.col("b")).distinct()
        n += 1
        small.write.parquet(f"{work_dir}/round-{n}")
        edges = spark.read.parquet(f"{work_dir}/round-{n}")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
