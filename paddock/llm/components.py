"""Connected components of a link table, without ever gathering it in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between numbers by at most one link per node, to the smallest node it is joined with."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (src, dst)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Both are grouped minima and joins. A node with very
    many links is combined before the exchange of a minimum, and as minima are stored, Spark can split
    it in the joins too. The number of rounds grows with the logarithm of the longest chain. Nodes without links, null
    ends and an empty table give no rows.
    """
    src, dst = F.col("src"), F.col("dst")
    pairs = stored(
        links.where(src != dst).select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")).distinct(),
        "links",
    )
    before = _signature(pairs)
    while True:
        both = pairs.unionByName(pairs.select(dst.alias("src"), src.alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        low = stored(low, "minima")
        large = both.join(low, "src").where(dst > src).select(dst.alias("src"), F.col("low").alias("dst"))
        large = stored(large.distinct(), "links")
        least = stored(large.groupBy("src").agg(F.min("dst").alias("low")), "minima")
        small = (
            large.join(least, "src")
            .select(F.explode(F.array(F.struct("dst", "low"), F.struct(F.col("src").alias("dst"), "low"))).alias("x"))
            .select(F.col("x.dst").alias("src"), F.col("x.low").alias("dst"))
            .where(src != dst)
            .distinct()
        )
        pairs = stored(small, "links")
        now = _signature(pairs)
        if now == before:
            return pairs.select(src.alias("node"), dst.alias("component")).unionByName(
                pairs.select(dst.alias("node"), dst.alias("component")).distinct()
            )
        before = now
