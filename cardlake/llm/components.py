"""Connected components of a large graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as ``node`` and ``root``.

    ``edges`` has columns ``a`` and ``b``; nodes without an edge to another
    node are left out. Alternates two steps until nothing changes: every node
    hands its smallest neighbour to its larger neighbours, then to its smaller
    ones. The number of edges never grows, and the rounds grow with the
    logarithm of the longest chain. Each round is cut off by a checkpoint in
    the shared folder, so a lost executor costs one round at most.
    """
    shared_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = links.distinct().checkpoint()
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _star(links: DataFrame, *, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the
    smallest node around it. Every link has ``a`` greater than ``b``."""
    if larger:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.toDF("node", "other")
    smallest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    found = around.join(smallest, "node")
    if larger:
        found = found.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        found = found.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            smallest.select("node", "low"))
    return found.where("a > b").distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
