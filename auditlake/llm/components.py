"""Connected components of graphs whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.work_tables import stored


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least node among the node and its neighbours.

    With ``both_ways`` all neighbours count and the greater ones are linked; otherwise only
    the lesser ones count, and the node is linked too.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        ends = ends.union(ends.select("other", "node"))
    least = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = ends.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def least_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a long, b long), the least node it can reach, as (node, least).

    Links count both ways; links of a node to itself and links with a null end are ignored, so
    nodes with no other links are missing from the result. Each step replaces the links by ones that
    lead to lesser nodes, until every component is a star around its least node; the number of
    steps grows with the logarithm of the longest path. Links are joined, never gathered, so a
    node with very many of them is split like any skewed key.
    """
    before = None
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    while True:
        links = stored(_toward_least(_toward_least(links, both_ways=True), both_ways=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("least")).union(links.select("b", "b").distinct())
        before = now
