"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.session import checkpoint


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``a``-``b`` reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], low)
        np.minimum.at(lower, root[b], low)
        while not np.array_equal(further := lower[lower], lower):
            lower = further
        if np.array_equal(lower, root):
            return root
        root = lower


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots themselves.

    Each round points the larger neighbours of a node at the smallest one it
    knows, then does the same for the smaller ones; the number of rounds grows
    with the logarithm of the longest chain.  Minima are combined before the
    shuffle, and joins can split a node with very many links.  Every round is
    checkpointed, so a lost executor repeats one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = links.transform(checkpoint), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("low"))
        links = (stars.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least).distinct().transform(checkpoint))
