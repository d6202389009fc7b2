"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its lowest node.

    Alternating star contraction: neighbours are re-linked to the lowest node
    near them until every node links straight to its component's lowest. The
    number of rounds grows with the logarithm of the longest chain. Every round
    is stored, so a lost executor costs a re-read. Links may repeat, point
    either way or join a node with itself.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")
    alone = links.select(high, low).where("node = low").select("node").distinct()
    stars = checkpointed(links.select(high, low).where("node != low").distinct())
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("root"))
        outward = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        nearest = outward.groupBy("node").agg(F.min("low").alias("root"))
        inward = outward.join(nearest, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        stars = checkpointed(inward.unionAll(nearest.select("node", F.col("root").alias("low"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("low").alias("node")).unionAll(alone).distinct()
    named = stars.select("node", F.col("low").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
    return named.groupBy("node").agg(F.min("component").alias("component"))


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The lowest of ``size`` items that each one reaches over the links ``a, b``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if (root == before).all():
            return root
