"""Connected components by alternating star operations.

Edges are rewired towards the smallest node of each neighbourhood in two steps
per round: first every node hands its larger neighbours to its smallest one,
then its smaller neighbours. The number of edges never grows, and chains shrink
by a constant factor per round, so the number of rounds grows with the logarithm
of the longest chain. A round is grouped minima (combined map-side, so a node
with a huge number of links is no hot spot) and equi-joins. The edges are
checkpointed every round so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_dir


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _merge_smaller(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct()


def components_of_links(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose two columns name linked nodes.

    ``component`` is the smallest node reachable (code-point order for strings).
    Repeated links are harmless; links with a NULL end are ignored. A node that
    is linked only with itself is its own component.
    """
    checkpoint_dir(links.sparkSession)
    left, right = links.columns
    links = links.dropna().select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = links.distinct().checkpoint()
    edges, loops = links.where("a != b"), links.where("a = b")
    while True:
        edges = _merge_smaller(_towards_smallest(edges)).checkpoint()
        # Done when every node has one link and that leads to a node without one.
        centres = edges.select(F.col("b").alias("a")).distinct()
        twice = edges.groupBy("a").count().where("count > 1").select("a")
        if edges.select("a").join(centres, "a", "left_semi").unionAll(twice).isEmpty():
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = edges.select(F.col("b").alias("node")).unionAll(loops.select(F.col("a").alias("node"))).distinct()
    alone = alone.join(members, "node", "left_anti")
    return members.unionAll(alone.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for left nodes linked through shared right-hand values.

    For example customer ids linked through e-mail addresses. ``component`` is
    the smallest left id of the node's component. ``edges`` must have no NULLs;
    repeats are harmless.
    """
    first = edges.groupBy(right).agg(F.min(left).alias("_first"))
    links = edges.join(first, right).select(left, "_first")
    return components_of_links(links).withColumnRenamed("node", left)
