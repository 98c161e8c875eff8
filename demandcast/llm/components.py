"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.common import save
from demandcast.session import cut_lineage, fresh_work_path


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node of a batch of links to the smallest node it
    reaches within the batch: the same components with at most one link a node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every linked node.

    ``links`` has two long columns ``a`` and ``b``.  Each step aggregates and
    joins the links by node, so no component is held by one task; the number
    of steps grows with the logarithm of the longest chain.
    """
    def smallest(links: DataFrame) -> DataFrame:
        """node and low, its smallest neighbour.  Saved, so that both sides of the
        join are shuffled for it alone and Spark can split a node with many links."""
        return save(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")),
                    fresh_work_path(links.sparkSession, "smallest-neighbours"))

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = smallest(both).select("node", F.least("node", "low").alias("low"))
        # Larger neighbours move to the smallest node of the neighbourhood ...
        large = both.join(lows, both["a"] == lows["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        # ... then smaller neighbours do, with the node itself.
        joined = large.join(smallest(large), F.col("a") == F.col("node"))
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            joined.select("a", F.col("low").alias("b")))
        links = cut_lineage(small.where("a != b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
