"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.session import fresh_dir


def _pull(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them and itself.

    With `both_ways`, only larger neighbours move; else edges lead from larger
    to smaller nodes, and those smaller neighbours and the node itself move.
    """
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(least, "a")
    if both_ways:
        return (joined.where(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where(F.col("a") != F.col("b"))
            .union(least.select("a", F.col("low").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (b) of every node (a) that isn't its own smallest.

    `edges` has two columns of one orderable type. Alternating between the two
    ways of pulling neighbours together flattens every component into a star
    around its smallest node, in a number of rounds that grows with the
    logarithm of its size. Each round is written to the shared folder, so a
    lost executor never restarts the loop, and only a count and a checksum of
    the edges reach the driver. Nodes with very many neighbours are
    aggregated on the map side first.
    """
    a, b = edges.columns
    folder, rounds = fresh_dir(edges.sparkSession, "components"), 0

    def written(df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{rounds}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{rounds}")

    current = written(edges.where(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .distinct())
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current
        seen = mark
        rounds += 1
        current = written(_pull(_pull(current, True).distinct(), False).distinct())
