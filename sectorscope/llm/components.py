"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the smallest node names a component.

    Every node points at a parent. In each round a node and its parent move to the smallest
    grandparent among the node's neighbours, then each node moves to its own grandparent, so
    long chains halve per round. Rounds run until nothing changes. All steps are aggregations and
    equi-joins in which one side has one row per node, so a node with very many links is
    reduced before the shuffle or split as a skewed join.
    """
    both = written(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct())
    state = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent")))
    while True:
        up = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        seen = state.select("node", "parent").join(up, "parent")
        near = both.join(seen.select(F.col("node").alias("b"), "grand"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("grand").alias("near")
        )
        moved = seen.join(near, "node").select("node", "parent", F.least("grand", "near").alias("to"))
        proposals = moved.select("node", "to", F.col("parent").alias("was")).union(
            moved.select("parent", "to", F.lit(None).cast(moved.schema["parent"].dataType))
        )
        state = written(proposals.groupBy("node").agg(F.min("to").alias("parent"), F.max("was").alias("was")))
        if state.where("parent != was").isEmpty():
            return state.select("node", F.col("parent").alias("component"))
