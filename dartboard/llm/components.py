"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dartboard.llm.tables import staged

#: Links that make a node a hub.  There are at most twice as many hubs as this goes into the number of links.
HUB = 100_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that some edge joins to another one.

    ``component`` is the smallest node that can be reached.  Nodes may be of
    any type that can be ordered.  Loops, repeated edges and edges with a null
    end change nothing; no edges give no rows.

    Alternates large-star and small-star steps: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest path and edges never
    multiply.  No task gets all links of a node: minima are aggregated before they are
    shuffled, and those of hubs are sent to their links instead of the other way round.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
    links = staged(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = _signature(links)
    while seen[0]:
        hubs = seen[0] > HUB
        links = staged(_small_star(_large_star(links, hubs), hubs), "links")
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _with_least(links: DataFrame, least: DataFrame, hubs: bool) -> DataFrame:
    """``links`` with ``m`` of their node ``u`` from ``least`` (u, m and the number of links n)."""
    if not hubs:
        return links.join(least.select("u", "m"), "u")
    crowded = F.broadcast(least.filter(F.col("n") > HUB).select("u", "m"))
    others = links.join(crowded, "u", "left_anti").join(least.filter(F.col("n") <= HUB).select("u", "m"), "u")
    return links.join(crowded, "u").unionByName(others)


def _large_star(links: DataFrame, hubs: bool = False) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
    return _with_least(both, least, hubs).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame, hubs: bool = False) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    moved = _with_least(links, least, hubs).filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
