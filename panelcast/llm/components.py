"""Connected components of a large graph by repeated minimum-neighbour joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import materialized


def _both_ways(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(a, b) for each of the column ``pairs`` of every row, in one pass over ``rows``."""
    ends = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    return rows.select(F.explode(ends).alias("edge")).select("edge.a", "edge.b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b); root is the smallest node
    of its component.

    Each round first hangs every larger neighbour of a node on the node's smallest neighbour, then
    every smaller one, which halves paths and leaves a star per component.  Only minima are
    aggregated, so a node with very many neighbours never gathers in one task.  Each round's
    edges are written to the shared folder, which cuts the lineage, and so is the result: callers join it
    several times, and every step that it takes to plan again costs the driver memory."""
    now, seen = materialized(edges.where("a != b").select("a", "b").distinct()), None
    while True:
        both = _both_ways(now, ("a", "b"), ("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        now = materialized(_both_ways(small, ("a", "low"), ("b", "low")).where("a != b").distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return materialized(_both_ways(now, ("a", "b"), ("b", "b")).distinct().select(F.col("a").alias("node"), F.col("b").alias("root")))
