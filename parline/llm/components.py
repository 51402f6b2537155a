"""Connected components of a large graph, computed with joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parline.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    The component is the smallest node that links lead to.  The method
    alternates two rewirings until nothing changes: every node first ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each halves the way to the smallest node, so a chain of n nodes takes about
    log n rounds.  Minimums are aggregated before the shuffle and joined back,
    so a node with very many links is never gathered in one task."""

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges (a > b) after one step; ``larger`` says which neighbours move."""
        if larger:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        # Links are written compactly, so the planner takes them for small and would send them to every worker, through the driver.
        moved = both.join(least.hint("merge"), "a")
        if larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b"))
            )
        return moved.filter("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = materialise(ordered, "links")
    before, now = None, state(edges)
    while now != before:
        edges = materialise(rewire(rewire(edges, larger=True), larger=False), "links")
        before, now = now, state(edges)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
