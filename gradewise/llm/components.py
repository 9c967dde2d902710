"""Connected components of a graph held as a table of edges.

Every round replaces the edges by edges towards smaller neighbours (alternating large and small
stars), until each node points at the smallest node of its component. Only tables of edges are
moved; a node with very many neighbours is aggregated before the shuffle, and its join partition
may be split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.texts import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: the larger neighbours (and leave
    the rest to the next half round), or the node itself and its smaller ones."""
    if large:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = ends.groupBy("a").agg(F.min("b").alias("least"))
        linked = (ends.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.withColumnRenamed("least", "b")))
    return linked.where("a != b").distinct()


def least_reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the least row that it reaches by links.

    ``linked`` says which of the rows ``left`` is linked with which of the rows ``right``; links
    have no direction. Rows and what they reach make a forest with the same components.
    """
    size = max([0, *left + 1, *right + 1])
    least = np.arange(size)
    while len(left) and len(right):
        before = least.copy()
        least[left] = np.minimum(least[left],
                                 np.where(linked, least[right], size).min(axis=1))
        least[right] = np.minimum(least[right],
                                  np.where(linked, least[left][:, None], size).min(axis=0))
        least = least[least]
        if (least == before).all():
            break
    return least


def components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    Edges have no direction; repeated edges, loops and edges with a null end do no harm. Nodes
    without an edge to another node are absent.
    """
    now = stored(edges.select(F.col(first).alias("a"), F.col(second).alias("b"))
                 .where("a != b").distinct(), "edges")
    mark = None
    while True:
        now = stored(_star(_star(now, large=True), large=False), "edges")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = seen
