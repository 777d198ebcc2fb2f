"""Connected components, inside one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exchange_analytics.llm.staging import materialize


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the given links."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the links ``(a, b)``.

    The component is its smallest id. Each round hangs the neighbours of every
    node on their smallest one, first the larger neighbours and then the
    smaller, until only stars are left. A round moves no more rows than there
    are links; hot nodes are pre-aggregated or split by the joins.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_hang(both, both.where("b > a"), keep_center=False), "links")
        links = materialize(_hang(links, links, keep_center=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _hang(neighbours: DataFrame, moved: DataFrame, keep_center: bool) -> DataFrame:
    """Link each moved neighbour ``b`` of ``a`` (and ``a`` itself) to the smallest of them all."""
    lowest = materialize(neighbours.groupBy("a").agg(F.min("b").alias("lowest")), "lowest")
    lowest = lowest.select("a", F.least("a", "lowest").alias("lowest"))
    new = moved.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    if keep_center:
        new = new.unionByName(lowest.select("a", F.col("lowest").alias("b")))
    return new.where("a <> b").distinct()
