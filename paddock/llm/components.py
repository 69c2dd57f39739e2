"""Connected components of a graph whose edges live in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.work import stored


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("low", "high").union(edges.select(F.col("high"), F.col("low"))).toDF("node", "other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = _undirected(edges)
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return both.where("other > node").join(least, "node").select("low", F.col("other").alias("high")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select(F.col("least").alias("low"), "high")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    Alternates the large-star and small-star steps until every component is a
    star around its smallest node; that takes a number of passes that grows with
    the logarithm of the component size.  A node with very many neighbours only
    meets partial aggregates and joins whose other side has one row per node.
    Each pass is written to the shared work folder.  Null ends are ignored, and
    an empty table gives an empty result.
    """
    edges = stored(
        edges.where(f"{left} != {right}")
        .select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select(F.col("low"), F.col("low")).distinct())
