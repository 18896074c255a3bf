"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import saved


def _toward_smallest(links: DataFrame, of_larger: bool) -> DataFrame:
    """One step of rewiring ``links (a, b)`` with ``a > b``.

    Every node links its larger neighbours to the smallest node around it, or,
    if not ``of_larger``, itself and its smaller neighbours.
    """
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if of_larger else links
    # saved, so that the join can split a node with very many links
    least = saved(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    moved = around.where("b > a" if of_larger else "true").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not of_larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Links are rewired toward smaller nodes until each points to the smallest
    one of its component, which takes few steps also for long chains.  Links
    of a node to itself are left out.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    sign = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            break
        sign = now
        links = saved(_toward_smallest(_toward_smallest(links, True), False), "links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
