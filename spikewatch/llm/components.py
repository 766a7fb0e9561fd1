"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames


def forest_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node number reachable from each of ``n`` nodes by links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while (new != (new := new[new])).any():
            pass
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), the component being its smallest node.

    Links of a node with itself are left out, repeated ones count once.  Each
    round moves the links of a node to its smallest neighbour, first from
    above and then from below, until every component is a star.  The number
    of links never grows, the longest path halves or better, and no node's
    links have to meet in one task: their minimum is taken in parts, and the
    join that hands it back can be split.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        now = frames.written(now, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = state
        both = now.union(now.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.where("low < a")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        moved = above.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = moved.union(low).distinct()
