"""Connected components of a graph of any size, by contracting it towards its smallest nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hung_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace edges by ones to the smallest neighbour of each node.

    With ``larger_only`` each node hands its larger neighbours to the smallest one, else each
    node hands over its smaller neighbours and itself.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = edges.union(back) if larger_only else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(smallest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node but the roots.

    ``edges`` has two columns of one sortable type. Rounds go on until nothing changes; their
    number grows with the logarithm of the longest path. Every round is written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        edges = _hung_on_smallest(_hung_on_smallest(edges, larger_only=True), larger_only=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
